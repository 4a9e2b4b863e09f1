"""Incremental daily run that propagates new order changes to the mart without a full reload."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import MERGE_RUN_TIMES
from tillworks.functions import money
from tillworks.functions.times import instant
from tillworks.incremental.change_feed import MergedOrders
from tillworks.marts.customer_mart import MART_INPUT_COLUMNS, publish_mart
from tillworks.operators.weighted import WEIGHT_COLUMN
from tillworks.schemas import LOADED_AT
from tillworks.scratch import checkpointed, written
from tillworks.sources.intake import FileWatermarks
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import (
    register_external_sources,
    is_delivered,
    publish_staging_view,
    stage_weighted,
)
from tillworks.staging.subsets import rows_matching, select_trimmed_ids

MART_INPUT_TABLE = "staging.merged_sales"
_MART_INPUT_SCHEMA = (
    "customer_unique_id string, customer_state string, customer_city string, order_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_value double, primary_payment_type string, "
    "delivered_on_time boolean, delivery_days bigint, copies bigint"
)
SUMMARIES_TABLE = "marts.run_summaries"
_SCHEMA = (
    "run_at timestamp_ntz, customer_state string, customer_segment string, customers bigint, total_orders bigint, "
    "revenue double, avg_recency_days double"
)


def run_summaries(warehouse: Warehouse) -> KeyedTable:
    """Return the table of per-run customer counts, order counts and revenue by state and segment."""
    return KeyedTable(warehouse, SUMMARIES_TABLE, ["run_at"], _SCHEMA)


def refresh_mart_input(
    data_dir: str, warehouse: Warehouse, orders: MergedOrders
) -> DataFrame:
    """Incrementally refresh and return the staging table of delivered ``orders``.

    An order is restaged only if it has changed or has a new payment or customer row. Falls back to a full rebuild
    when the affected orders cannot be determined: on the first run, after an interrupted refresh, when a customer or
    payment file has been removed or rewritten, or when the merged orders have been compacted.
    """
    table = KeyedTable(warehouse, MART_INPUT_TABLE, ["order_id"], _MART_INPUT_SCHEMA)
    watermarks = FileWatermarks(
        warehouse,
        MART_INPUT_TABLE,
        data_dir,
        ["raw_customers", "raw_payments"],
        LOADED_AT,
    )
    raw = RawTables.read(warehouse.spark, data_dir)
    last_batches = watermarks.note
    is_consistent = (
        last_batches
        and last_batches["staged"] == table.last_batch
        and not watermarks.has_lost_files()
    )
    changed_ids = (
        orders.ids_changed_after(last_batches["merged"]) if is_consistent else None
    )
    if changed_ids is None:
        table.replace(_build_mart_input(raw._replace(orders=orders.as_raw())))
    elif last_batches["merged"] != orders.last_batch or watermarks.is_behind():
        affected_ids = _get_affected_order_ids(changed_ids, orders, watermarks)
        # Only new payment or customer rows can affect orders outside the latest batches.
        current = written(
            orders.as_raw(affected_ids)
            if watermarks.is_behind()
            else orders.as_raw_after(last_batches["merged"])
        )
        customers = rows_matching(raw.customers, current, "customer_id")
        restaged = _build_mart_input(
            RawTables(
                current, customers, rows_matching(raw.payments, current, "order_id")
            )
        )
        table.merge(table.next_batch, restaged, affected_ids)
    else:
        return table.read()
    watermarks.commit(note={"merged": orders.last_batch, "staged": table.last_batch})
    return table.read()


def _build_mart_input(raw: RawTables) -> DataFrame:
    """Stage one row per delivered order and customer. Merged orders are unique, so only customer columns can vary."""
    group_by = [name for name in MART_INPUT_COLUMNS if name != WEIGHT_COLUMN]
    return (
        stage_weighted(raw)
        .where(is_delivered())
        .groupBy(*group_by)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
    )


def _get_affected_order_ids(
    order_ids: DataFrame, orders: MergedOrders, watermarks: FileWatermarks
) -> DataFrame:
    """Return the changed ``order_ids`` plus the ids of orders with a new payment or customer row."""
    if watermarks.is_behind():
        order_keys = orders.read().select("order_id", "customer_id")
        customer_order_ids = rows_matching(
            order_keys, watermarks.pending("raw_customers"), "customer_id"
        ).select("order_id")
        order_ids = order_ids.union(customer_order_ids).union(
            select_trimmed_ids(watermarks.pending("raw_payments"), "order_id")
        )
    return checkpointed(order_ids.distinct())


def merge_and_publish(
    data_dir: str, warehouse: Warehouse, run_at: datetime, take_all: bool = False
) -> None:
    """Merge the changes received by ``run_at`` (all if ``take_all``) and republish the staging view and the mart.

    Every step is idempotent, so an interrupted run can be retried. The mart is rebuilt from all staged orders
    because scores are relative to all customers.
    """
    orders = MergedOrders(warehouse)
    summaries = run_summaries(warehouse)
    orders.catch_up(data_dir, datetime.max if take_all else run_at)
    publish_staging_view(
        warehouse,
        [orders.as_raw_sql(), *register_external_sources(warehouse, data_dir)[1:]],
    )
    staged = refresh_mart_input(data_dir, warehouse, orders)
    summary = (
        publish_mart(staged, warehouse, run_at, folded=True)
        .groupBy("customer_state", "customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("frequency_orders").alias("total_orders"),
            money.total("monetary_total").alias("revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
        )
    )
    run_ts = instant(run_at).alias("run_at")
    summaries.merge(
        summaries.next_batch,
        summary.select(run_ts, "*"),
        touched=warehouse.spark.range(1).select(run_ts),
    )


def incremental_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    run_times: Sequence[datetime] = MERGE_RUN_TIMES,
) -> DataFrame:
    """Merge the order changes received by each of ``run_times``; the last run merges all remaining changes.

    Returns each run's customer count, order count, revenue and mean recency by state and segment. Runs earlier than
    the warehouse's latest run are skipped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_journal = warehouse.journal("latest_merge_run")
    for run_at in sorted(set(run_times)):
        if run_at.isoformat() >= (run_journal.latest() or ""):
            run_journal.append(run_at.isoformat())
            merge_and_publish(
                data_dir, warehouse, run_at, take_all=run_at == max(run_times)
            )
    return (
        run_summaries(warehouse)
        .read()
        .where(F.col("run_at").isin(list(map(instant, run_times))))
    )
