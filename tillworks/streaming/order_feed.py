"""Streaming jobs over the order change feed (CDC): current statuses, hourly counts and overdue alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import has_text, trim_to_null
from tillworks.functions.times import hour_start, instant, parse_timestamp_strict
from tillworks.incremental.change_feed import status_after_change, is_delete
from tillworks.marts.delivery import CANCELED_STATUSES
from tillworks.operators.skew import HotKeys, find_hot_keys
from tillworks.sources.files import Folder
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import read_table, stream_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import clean_order_columns
from tillworks.streaming.runner import (
    deduplicate_stream,
    process_aggregate_updates,
    upsert_aggregate,
)

STATE_TABLE = "staging.live_orders"
COUNTS_TABLE = "marts.hourly_status_counts"
WATCHLIST_TABLE = "staging.watched_deadlines"
ALERTS_TABLE = "marts.overdue_orders"

_CLOSING_STATUSES = ["DELIVERED", *CANCELED_STATUSES]


def get_latest_order_states(changes: DataFrame) -> DataFrame:
    """Return each order's latest state. Deletes are kept as tombstones so older changes cannot restore an order."""
    latest = F.max(
        F.struct(
            "changed_at",
            "change_id",
            "order_status",
            "delivered_on_time",
            is_delete().alias("deleted"),
        )
    )
    return (
        clean_order_columns(changes.where(has_text("order_id")))
        .groupBy("order_id")
        .agg(
            latest["order_status"].alias("order_status"),
            latest["delivered_on_time"].alias("delivered_on_time"),
            F.min("changed_at").alias("first_changed_at"),
            latest["changed_at"].alias("last_changed_at"),
            latest["change_id"].alias("last_change_id"),
            latest["deleted"].alias("deleted"),
        )
    )


def count_hourly_status_changes(
    changes: DataFrame, hot_change_ids: HotKeys
) -> DataFrame:
    """Count distinct changes per hour and status, along with how many were received more than an hour late."""
    is_late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR")
    statuses = changes.select(
        "change_id",
        "changed_at",
        "received_at",
        status_after_change().alias("order_status"),
    )
    return (
        deduplicate_stream(statuses, ["change_id"], hot_change_ids)
        .groupBy(hour_start("changed_at").alias("window_start"), "order_status")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_late).alias("late_changes"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def aggregate_order_deadlines(changes: DataFrame) -> DataFrame:
    """Compute each order's earliest estimated delivery date and earliest close time.

    Changes without an order ID are only used to advance event time through ``seen_until``.
    """
    is_closing_change = is_delete() | status_after_change().isin(_CLOSING_STATUSES)
    return changes.groupBy(trim_to_null("order_id").alias("order_id")).agg(
        F.min(parse_timestamp_strict("order_estimated_delivery_date")).alias(
            "deadline"
        ),
        F.min(F.when(is_closing_change, F.col("changed_at"))).alias("closed_at"),
        F.max("changed_at").alias("seen_until"),
    )


class OverdueAlertManager:
    """Raises and retracts overdue alerts based on updates from :func:`aggregate_order_deadlines`.

    Orders that are still open or closed late are tracked in a watchlist. The clock is the maximum event time seen.
    Each batch raises alerts for watchlist orders whose deadline the clock has just passed, even if they did not change.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = "order_id string, deadline timestamp_ntz, closed_at timestamp_ntz, still_open boolean"
        self._watched = KeyedTable(warehouse, WATCHLIST_TABLE, ["order_id"], schema)
        self._alerts = KeyedTable(warehouse, ALERTS_TABLE, ["order_id"], schema)
        self._clocks = Folder(
            warehouse.spark, f"{warehouse.root}/streams/{ALERTS_TABLE}.clock"
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        prev_event_time = self._clock_after(batch_id - 1)
        event_time = self._advance_clock(updates, batch_id)
        still_open = F.col("closed_at").isNull()
        at_risk_df = (
            updates.dropna(subset=["order_id", "deadline"])
            .where(still_open | (F.col("closed_at") > F.col("deadline")))
            .select("order_id", "deadline", "closed_at", still_open.alias("still_open"))
        )
        self._watched.merge(batch_id, at_risk_df, touched=updates)
        was_overdue = F.col("deadline") < instant(prev_event_time)
        newly_overdue_df = self._watched.read(batch_id).where(
            ~was_overdue & (F.col("deadline") < instant(event_time))
        )
        self._alerts.merge(
            batch_id,
            newly_overdue_df.unionByName(at_risk_df.where(was_overdue)),
            touched=updates,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _clock_after(self, batch_id: int) -> datetime:
        return (
            datetime.fromisoformat(self._clocks.read_json(f"{batch_id}.json"))
            if batch_id >= 0
            else datetime.min
        )

    def _advance_clock(self, updates: DataFrame, batch_id: int) -> datetime:
        if not self._clocks.has(f"{batch_id}.json"):
            max_event_time = updates.agg(F.max("seen_until")).first()[0] or datetime.min
            self._clocks.write_json(
                f"{batch_id}.json",
                max(max_event_time, self._clock_after(batch_id - 1)).isoformat(),
            )
        return self._clock_after(batch_id)


def stream_order_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a table of the current status of every order.

    Returns one row per non-deleted order, reflecting its latest change even when changes arrive out of order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    states = get_latest_order_states(stream_table(spark, data_dir, "order_changes"))
    return upsert_aggregate(
        states, warehouse, STATE_TABLE, ["order_id"], unless=F.col("deleted")
    ).drop("deleted")


def stream_status_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain order change counts per hour and status. Late-arriving changes update previously stored windows.

    Changes are deduplicated by ID. A change is late if it was received more than an hour after its event time.
    """
    hot_change_ids = find_hot_keys(
        read_table(spark, data_dir, "order_changes"), "change_id"
    )
    counts = count_hourly_status_changes(
        stream_table(spark, data_dir, "order_changes"), hot_change_ids
    )
    return upsert_aggregate(
        counts,
        warehouse or Warehouse.scratch(spark),
        COUNTS_TABLE,
        ["window_start", "order_status"],
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an alert for each order that was still open after its estimated delivery time.

    Deadlines are compared with the feed's maximum event time. An alert is retracted if a late-arriving change shows
    that the order closed on time.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    deadlines = aggregate_order_deadlines(
        stream_table(spark, data_dir, "order_changes")
    )
    alert_manager = OverdueAlertManager(warehouse)
    process_aggregate_updates(deadlines, warehouse, ALERTS_TABLE, alert_manager.apply)
    return alert_manager.read()
