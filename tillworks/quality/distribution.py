"""Data skew and hot key detection for the raw tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.schemas import DATASETS
from tillworks.sources.tables import read_table

DISTRIBUTION_KEYS = {
    dataset.table: dataset.distribute_by
    for dataset in DATASETS
    if dataset.distribute_by
}
MONITORED_KEYS = {
    **{table: [key] for table, key in DISTRIBUTION_KEYS.items()},
    "raw_order_items": ["seller_id", "product_id"],
}

_HEAVY_HITTER_MIN_SHARE = 0.0075


def measure_skew(keys_by_table: Mapping[str, DataFrame], slices: int) -> DataFrame:
    """Return the row counts of each table's largest and smallest non-empty slice, most skewed table first.

    ``keys_by_table`` maps each table name to a single-column DataFrame of its keys.
    """
    if slices < 1:
        raise ValueError(f"slices must be positive, got {slices}")
    slice_id = F.coalesce(F.crc32(F.col("key").cast("binary")) % slices, F.lit(0))
    slice_assignments = [
        df.toDF("key").select(F.lit(name).alias("table_name"), slice_id.alias("slice"))
        for name, df in keys_by_table.items()
    ]
    max_rows = F.max("count")
    min_rows = F.min("count")
    return (
        reduce(DataFrame.unionByName, slice_assignments)
        .groupBy("table_name", "slice")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("total_rows"),
            F.count("*").alias("node_slices"),
            max_rows.alias("max_rows_per_slice"),
            min_rows.alias("min_rows_per_slice"),
            money.percent(max_rows - min_rows, max_rows).alias("skew_pct"),
        )
        .orderBy(F.desc("skew_pct"), "table_name")
    )


def find_heavy_hitters(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns``, including null, that account for at least 0.75% of the rows.

    Values are partially aggregated before the shuffle, and each task processes only its partition of the counts.
    """
    total_rows = df.count()
    counts = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .count()
    )
    return counts.where(F.col("count") >= _HEAVY_HITTER_MIN_SHARE * total_rows).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "key_value",
        F.lit(total_rows).cast("bigint").alias("table_rows"),
        F.col("count").alias("approx_rows"),
    )


def distribution_skew(
    spark: SparkSession, data_dir: str, *, slices: int = 16
) -> DataFrame:
    """Measure the skew of each raw table's distribution key across ``slices`` hash buckets.

    Keys are hashed with CRC-32. Returns one row per table with the row counts of its largest and smallest non-empty
    slice, most skewed table first.
    """
    keys_by_table = {
        table: read_table(spark, data_dir, table).select(key)
        for table, key in DISTRIBUTION_KEYS.items()
    }
    return measure_skew(keys_by_table, slices)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in the raw tables.

    Every value that accounts for at least 1% of its table is reported, with its row count.
    """
    reports = [
        find_heavy_hitters(read_table(spark, data_dir, name), name, columns)
        for name, columns in MONITORED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, reports)
