"""Pre-filter raw tables for a subset of orders so that downstream work scales with the size of the subset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import lookup_join
from tillworks.scratch import checkpointed, written


def select_trimmed_ids(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.trim(id_column).alias(id_column))


def rows_matching(raw_table: DataFrame, others: DataFrame, id_column: str) -> DataFrame:
    """Semi-join ``raw_table`` with ``others`` on the trimmed ID and materialise the result.

    The table is scanned once and is only shuffled if the set of IDs is too large to broadcast.
    """
    ids = checkpointed(select_trimmed_ids(others, id_column).toDF("_id").distinct())
    return written(
        lookup_join(
            raw_table.withColumn("_id", F.trim(id_column)), ids, ["_id"], "semi"
        ).drop("_id")
    )
