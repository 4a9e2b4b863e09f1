"""Weighted rows that represent duplicates, and aggregates that account for their weights.

A customer row duplicated a thousand times fans out each of that customer's orders into a thousand staged rows.
Reports must count them all but need not materialize them: one row with ``copies = 1000`` gives the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import shuffle_partitions

WEIGHT_COLUMN = "copies"
CHUNK_SIZE = 4096


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Assign each row a weight of 1."""
    return df.withColumn(WEIGHT_COLUMN, F.lit(1).cast("bigint"))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one row weighted by their count."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(WEIGHT_COLUMN))


def expand_duplicates(
    df: DataFrame, spread: bool = False, number: str | None = None
) -> DataFrame:
    """Explode weighted rows into duplicates, in bounded chunks. ``spread`` repartitions the chunks first.

    ``number`` names an optional output column holding the 0-based index of each copy of a row.
    """
    chunks = df.withColumn(
        "_remaining", F.expr(f"explode(sequence({WEIGHT_COLUMN}, 1, -{CHUNK_SIZE}))")
    )
    if spread:
        # An explicit partition count stops AQE from coalescing the partitions, which are still small here.
        # Including the source partition ID keeps identical rows from all hashing to the same partition.
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), F.spark_partition_id(), *chunks.columns
        )
    expanded = chunks.withColumn(
        "_copy", F.expr(f"explode(sequence(1, least(_remaining, {CHUNK_SIZE})))")
    )
    if number:
        expanded = expanded.withColumn(number, F.expr("_remaining - _copy"))
    return expanded.drop(WEIGHT_COLUMN, "_remaining", "_copy")


def count(condition: Column | None = None) -> Column:
    """Return the weighted row count, optionally restricted to rows matching ``condition``."""
    return F.coalesce(
        F.sum(
            WEIGHT_COLUMN
            if condition is None
            else F.when(condition, F.col(WEIGHT_COLUMN))
        ),
        F.lit(0),
    )


def total(value: Column) -> Column:
    """Return the weighted sum of ``value``."""
    return F.sum(value * F.col(WEIGHT_COLUMN))


def mean(col_name: str) -> Column:
    """Return the weighted mean of a column's non-null values, or null if there are none."""
    return F.try_divide(total(F.col(col_name)), count(F.isnotnull(col_name)))
