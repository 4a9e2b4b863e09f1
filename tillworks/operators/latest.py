"""Deduplication of records that were ingested more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.schemas import LOADED_AT, SOURCE_FILE


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns in schema order.

    Partial aggregation lets each task reduce its rows to one per key before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    max_rows = df.groupBy(*key_cols).agg(F.max(F.struct(*sort_cols)).alias("_row"))
    return max_rows.select(*key_cols, "_row.*").select(*df.columns)


def latest_rows(raw_df: DataFrame, id_column: str, per_load: bool = False) -> DataFrame:
    """Return the most recently loaded row per trimmed id, or one row per id and load time if ``per_load`` is set.

    Ties within a load are broken by the raw column values, so the result does not depend on input order.
    The returned id is trimmed, and the result is partitioned by it.
    """
    key_cols, order_by = (
        (["_id", LOADED_AT], []) if per_load else (["_id"], [LOADED_AT])
    )
    deduplicated = max_row_per_key(
        raw_df.drop(SOURCE_FILE).withColumn("_id", F.trim(id_column)),
        key_cols,
        order_by,
    )
    return deduplicated.withColumn(id_column, F.col("_id")).drop("_id")
