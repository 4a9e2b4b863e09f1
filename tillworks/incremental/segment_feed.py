"""Customer segment change feed, so marketing tools can avoid a daily full reload."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF, DAY_BEFORE
from tillworks.functions.times import instant
from tillworks.marts.rfm import CUSTOMER_KEY, segment_customers
from tillworks.operators.compare import compare_versions
from tillworks.schemas import LOADED_AT
from tillworks.session import concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import stage_amounts

SEGMENTS_TABLE = "marts.customer_segments"
CHANGES_TABLE = "marts.segment_changes"
SNAPSHOTS_TABLE = "marts.segment_snapshots"

_SCHEMA = ", ".join(f"{name} string" for name in (*CUSTOMER_KEY, "customer_segment"))


def get_segments_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of customer segments with the latest change feed applied."""
    return KeyedTable(warehouse, SEGMENTS_TABLE, CUSTOMER_KEY, _SCHEMA)


def get_or_create_segment_snapshot(
    raw: RawTables, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Return the segment snapshot for ``raw``, cached by date and content hash so the next day's run can reuse it."""
    hashes = reduce(
        DataFrame.union,
        (table.select(F.xxhash64(*table.columns).alias("hash")) for table in raw),
    )
    (digest,) = hashes.agg(
        F.md5(F.expr("string(coalesce(sum(CAST(hash AS DECIMAL(20))), 0))"))
    ).first()
    snapshot = KeyedTable(
        warehouse, f"{SNAPSHOTS_TABLE}.{as_of:%Y%m%d}_{digest}", CUSTOMER_KEY, _SCHEMA
    )
    if snapshot.last_batch is None:
        snapshot.replace(segment_customers(stage_amounts(raw), as_of))
    return snapshot.read()


def diff_segments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows inserted, updated or deleted between two segment snapshots."""
    diff = compare_versions(old, new, CUSTOMER_KEY, {"segment": "customer_segment"})
    return diff.where(F.col("change_kind") != "unchanged")


def segment_change_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    yesterday: datetime = DAY_BEFORE,
    today: datetime = AS_OF,
) -> DataFrame:
    """Return the customers whose segment changed since ``yesterday``, building that day's snapshot if missing.

    Bucket boundaries depend on all customers, so a customer can change segment without a new order. After every run,
    including reruns, the segments table equals yesterday's snapshot with the returned changes applied.
    """
    if yesterday >= today:
        raise ValueError(f"yesterday ({yesterday}) must lie before today ({today})")
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = RawTables.read(spark, data_dir)
    target = get_segments_table(warehouse)
    snapshot_inputs = [
        (raw.where(F.col(LOADED_AT) <= instant(yesterday)), yesterday),
        (raw, today),
    ]
    old, new = concurrently(
        spark,
        lambda args: get_or_create_segment_snapshot(args[0], warehouse, args[1]),
        snapshot_inputs,
    )
    if target.last_batch is None:
        target.replace(old)
    changes = warehouse.replace(CHANGES_TABLE, diff_segments(old, new))
    # Diff against the target: an earlier run for the same day may have merged some of these changes, or stale ones.
    pending = diff_segments(target.read(), new).withColumnRenamed(
        "new_segment", "customer_segment"
    )
    target.merge(
        target.next_batch,
        pending.where(F.col("change_kind") != "deleted"),
        touched=pending,
    )
    return changes
