"""Streaming jobs that ingest payments, aggregate revenue by state and match payments to new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.times import day_number
from tillworks.incremental.change_feed import filter_keyed_changes
from tillworks.ingest.loading import (
    get_rejected_records,
    get_valid_records,
    validate_records,
)
from tillworks.marts.sales import STATE_MONTH_KEY
from tillworks.operators.ordered import next_value, running_total, scan_groups
from tillworks.operators.skew import HotKeys, find_hot_keys, lookup_join
from tillworks.schemas import LOADED_AT, PAYMENTS
from tillworks.scratch import checkpointed, written
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables, stream_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.facts import build_orders_with_location
from tillworks.staging.orders import valid_payments
from tillworks.staging.subsets import rows_matching
from tillworks.streaming.runner import accumulate_totals, catch_up

LOADED_TABLE = "raw.streamed_payments"
QUARANTINE_TABLE = "raw.streamed_payments_rejects"
REVENUE_TABLE = "marts.live_state_revenue"
ARRIVALS_TABLE = "staging.order_payment_arrivals"
MATCHES_TABLE = "marts.order_payment_matches"
PAYMENT_WINDOW_DAYS = 3

_REVENUE_SCHEMA = (
    "customer_state string, order_month timestamp_ntz, payments bigint, revenue double, largest_payment double, "
    "last_load timestamp_ntz"
)


def aggregate_revenue_per_order(
    raw_payments: DataFrame, static_tables: RawTables
) -> DataFrame:
    """Aggregate a batch of payments per order, adding the customer state and order month (null for unknown orders).

    The static tables are pre-filtered to the orders in the batch.
    """
    order_totals = written(
        valid_payments(raw_payments)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            (F.sum("cents") / 100).alias("revenue"),
            (F.max("cents") / 100).alias("largest_payment"),
            F.max(LOADED_AT).alias("last_load"),
        )
    )
    orders = rows_matching(static_tables.orders, order_totals, "order_id")
    customers = rows_matching(static_tables.customers, orders, "customer_id")
    return order_totals.join(
        build_orders_with_location(orders, customers), "order_id", "left"
    )


def build_order_and_payment_events(
    changes: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Union order inserts (with ``change_id``) and valid payments (with ``cents``), using ``at`` as the event time."""
    inserts = filter_keyed_changes(changes.where(F.col("change_type") == "I"))
    payment_events = valid_payments(raw_payments).select(
        "order_id", F.col(LOADED_AT).alias("at"), "cents"
    )
    order_events = inserts.select(
        "order_id", F.col("changed_at").alias("at"), "change_id"
    )
    return order_events.unionByName(payment_events, allowMissingColumns=True)


def match_payments(events: DataFrame, hot_order_ids: HotKeys) -> DataFrame:
    """Aggregate each new order's payments within three days of its creation.

    ``events`` must include a ``payments`` count and their total in ``cents``. To avoid a range join, each order's
    window boundaries are inserted into its payment timeline, and the window totals are computed as the difference
    between the running totals at the two boundaries.
    """
    start_kind, payment_kind, end_kind = 0, 1, 2
    order_events = (
        events.where(F.col("change_id").isNotNull())
        .select("order_id", "change_id", "at")
        .distinct()
    )
    bounds_expr = f"stack(2, {start_kind}, at, {end_kind}, at + INTERVAL {PAYMENT_WINDOW_DAYS} DAYS) AS (kind, at)"
    payment_events = (
        events.where(F.col("change_id").isNull())
        .groupBy("order_id", "at", F.lit(payment_kind).alias("kind"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("cents").alias("cents"),
            F.col("at").alias("paid_at"),
        )
    )
    window_bounds = order_events.selectExpr("order_id", "change_id", bounds_expr)
    timeline = window_bounds.unionByName(
        payment_events, allowMissingColumns=True
    ).fillna(0, ["payments", "cents"])
    scans = {
        "payments_so_far": running_total(F.col("payments")),
        "cents_so_far": running_total(F.col("cents")),
        "next_paid_at": next_value("paid_at"),
    }
    cumulative_df = scan_groups(
        timeline, ["order_id"], ["at", "kind", "change_id"], scans, hot_order_ids
    )
    boundary_totals = cumulative_df.where(F.col("kind") != payment_kind)
    sign = F.when(F.col("kind") == start_kind, -1).otherwise(1)
    payment_count = F.sum(sign * F.col("payments_so_far"))
    return boundary_totals.groupBy("change_id", "order_id").agg(
        F.min("at").alias("created_at"),
        payment_count.alias("payments"),
        (F.sum(sign * F.col("cents_so_far")) / 100).alias("paid_value"),
        F.when(payment_count > 0, F.min("next_paid_at")).alias("first_paid_at"),
    )


class PaymentMatcher:
    """Logs each batch of events and recomputes matches for the affected orders, regardless of which stream is ahead.

    Spark's stream-stream outer join requires watermarks, which would drop late rows and delay emitting unpaid orders.
    """

    _LOG_SCHEMA = "order_id string, at timestamp_ntz, change_id bigint, day int, payments bigint, cents bigint, batch bigint"
    _SCHEMA = (
        "change_id bigint, order_id string, created_at timestamp_ntz, payments bigint, paid_value double, "
        "first_paid_at timestamp_ntz"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._log_path = warehouse.path(ARRIVALS_TABLE)
        self._matches = KeyedTable(
            warehouse, MATCHES_TABLE, ["change_id"], self._SCHEMA
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        aggregated_events = events.groupBy("order_id", "at", "change_id").agg(
            day_number("at").alias("day"),
            F.count("cents").alias("payments"),
            F.sum("cents").alias("cents"),
        )
        aggregated_events.write.parquet(
            f"{self._log_path}/batch={batch_id}", mode="overwrite"
        )
        event_log = self._spark.read.schema(self._LOG_SCHEMA).parquet(self._log_path)
        batch_df = event_log.where(F.col("batch") == batch_id)
        # A new event can only affect orders created up to three days earlier, and those orders only need payments
        # from the following three days. Data skipping on file statistics prunes the rest of the log.
        min_day, max_day = batch_df.agg(F.min("day"), F.max("day")).first()
        if min_day is None:
            return
        candidates = event_log.where(
            F.col("day").between(
                min_day - PAYMENT_WINDOW_DAYS, max_day + PAYMENT_WINDOW_DAYS
            )
        )
        candidates = candidates.where(
            F.col("change_id").isNull() | (F.col("day") <= max_day)
        )
        affected_df = lookup_join(
            candidates,
            checkpointed(batch_df.select("order_id").distinct()),
            ["order_id"],
            "semi",
        )
        self._matches.merge(
            batch_id, match_payments(affected_df, find_hot_keys(candidates, "order_id"))
        )

    def read(self) -> DataFrame:
        return self._matches.read()


def stream_payment_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append valid payment records to a typed table as they arrive, and quarantine invalid records.

    No rejection threshold is enforced, because a file may be split across batches.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    validation_results = validate_records(
        stream_table(spark, data_dir, "csv_records"), PAYMENTS
    )
    valid_df = get_valid_records(validation_results).select(
        "file_name", "record_no", *PAYMENTS.columns
    )
    writers = {
        table: df.writeStream.format("parquet").option("path", warehouse.path(table))
        for table, df in (
            (QUARANTINE_TABLE, get_rejected_records(validation_results)),
            (LOADED_TABLE, valid_df),
        )
    }
    catch_up(warehouse, writers)
    return spark.read.schema(valid_df.schema).parquet(warehouse.path(LOADED_TABLE))


def stream_state_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update monthly revenue per state from the payment stream.

    Each payment is attributed to its order's customer state and purchase month; both are null for unknown orders.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    static_tables = RawTables.read(spark, data_dir)
    target = KeyedTable(warehouse, REVENUE_TABLE, STATE_MONTH_KEY, _REVENUE_SCHEMA)
    agg_funcs = {
        "payments": F.sum,
        "revenue": money.total,
        "largest_payment": F.max,
        "last_load": F.max,
    }

    def process_batch(raw_payments: DataFrame, batch_id: int) -> None:
        accumulate_totals(
            target,
            batch_id,
            aggregate_revenue_per_order(raw_payments, static_tables),
            STATE_MONTH_KEY,
            agg_funcs,
        )

    catch_up(
        warehouse,
        {
            REVENUE_TABLE: stream_table(
                spark, data_dir, "raw_payments"
            ).writeStream.foreachBatch(process_batch)
        },
    )
    return target.read()


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match new orders to payments that arrive within three days, to identify unpaid orders.

    Returns one row per insert in the change feed, with its payment count, total paid and first payment time, if any.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    matcher = PaymentMatcher(warehouse)
    changes, payments = (
        stream_table(spark, data_dir, name)
        for name in ("order_changes", "raw_payments")
    )
    events = build_order_and_payment_events(changes, payments)
    catch_up(warehouse, {MATCHES_TABLE: events.writeStream.foreachBatch(matcher.apply)})
    return matcher.read()
