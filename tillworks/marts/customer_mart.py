"""Build and publish the customer mart used by dashboards."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.times import instant, month_start
from tillworks.marts.rfm import (
    CUSTOMER_KEY,
    RFM_MEASURES,
    RFM_SCORES,
    in_key_order,
    aggregate_order_metrics,
    with_rfm_scores,
    with_segments,
)
from tillworks.operators.skew import find_hot_keys, lookup_join
from tillworks.operators.weighted import WEIGHT_COLUMN
from tillworks.scratch import checkpointed
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import is_valid_purchase, is_delivered, read_weighted

MART_TABLE = "marts.mart_sales_analytics"

# Segments by campaign priority, highest first.
CAMPAIGN_ORDER = [
    "CHAMPION",
    "CANNOT_LOSE",
    "AT_RISK",
    "LOYAL_CUSTOMER",
    "POTENTIAL_LOYALIST",
    "RECENT_CUSTOMER",
    "PROMISING",
    "NEEDS_ATTENTION",
    "HIBERNATING",
]

MART_INPUT_COLUMNS = [
    *CUSTOMER_KEY,
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "order_value",
    "primary_payment_type",
    "delivered_on_time",
    "delivery_days",
    WEIGHT_COLUMN,
]
# Monthly state metrics reuse the customer aggregations at a different grain.
_STATE_METRICS = {
    "frequency_orders": "state_orders_this_month",
    "monetary_total": "state_revenue_this_month",
    "on_time_delivery_rate": "state_on_time_pct",
}
_GROUP_KEY = [*CUSTOMER_KEY, "of_state"]
_MART_COLUMNS = [
    *CUSTOMER_KEY,
    *RFM_MEASURES,
    "monetary_avg",
    *RFM_SCORES,
    "rfm_total_score",
    "customer_segment",
    "first_order_date",
    "last_order_date",
    "customer_lifespan_days",
    "on_time_delivery_rate",
    "avg_delivery_days",
    "payment_types_used",
    *_STATE_METRICS.values(),
]


def segment_priority() -> Column:
    """Return the 1-based position of the row's segment in ``CAMPAIGN_ORDER``."""
    return F.array_position(F.lit(CAMPAIGN_ORDER), F.col("customer_segment")).cast(
        "int"
    )


def build_mart(staged: DataFrame, as_of: datetime, folded: bool = False) -> DataFrame:
    """Compute RFM values, scores and segments, joined with current-month sales for each customer's state.

    ``staged`` must contain ``MART_INPUT_COLUMNS`` and is scanned once: current-month orders are duplicated and keyed
    by state only, so one aggregation produces both customer and state metrics.

    Set ``folded`` if ``staged`` is a materialized table with at most one row per order and customer. It is then
    scanned several times, in exchange for much smaller shuffles.
    """
    is_state_row = F.col("of_state")
    is_current_month = month_start("order_purchase_timestamp") == month_start(
        instant(as_of)
    )
    orders = (
        staged.where(is_delivered())
        .withColumn("of_state", F.explode(F.lit([False, True])))
        .where(F.when(is_state_row, is_current_month).otherwise(is_valid_purchase()))
        .withColumns(
            {
                name: F.when(~is_state_row, F.col(name))
                for name in ("customer_unique_id", "customer_city")
            }
        )
    )
    metrics = in_key_order(
        _aggregate_collapsed_orders(orders, as_of)
        if folded
        else aggregate_order_metrics(orders, _GROUP_KEY, as_of)
    )
    states = (
        metrics.where(is_state_row)
        .select("customer_state", *_STATE_METRICS)
        .withColumnsRenamed(_STATE_METRICS)
    )
    customers = with_segments(with_rfm_scores(metrics.where(~is_state_row)))
    return lookup_join(customers, checkpointed(states), ["customer_state"]).select(
        *_MART_COLUMNS
    )


def _aggregate_collapsed_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate regular customers in one shuffle, and hot keys and states in a shared scan with map-side aggregation.

    State metrics still count distinct orders, since an order may have several customers in one state.
    """
    is_state_row = F.col("of_state")
    hot_keys = find_hot_keys(orders.where(~is_state_row), *CUSTOMER_KEY)
    is_large_group = (
        (is_state_row | hot_keys.holds(CUSTOMER_KEY)) if hot_keys else is_state_row
    )
    regular_metrics = aggregate_order_metrics(
        orders.where(~is_large_group).repartition(*_GROUP_KEY),
        _GROUP_KEY,
        as_of,
        folded=True,
    )
    return regular_metrics.unionByName(
        aggregate_order_metrics(
            orders.where(is_large_group), _GROUP_KEY, as_of, folded=~is_state_row
        )
    )


def sort_by_campaign_priority(customers: DataFrame) -> DataFrame:
    """Sort by segment priority, then total score descending, then customer key."""
    return customers.orderBy(
        segment_priority(),
        F.desc("rfm_total_score"),
        *map(F.asc_nulls_last, CUSTOMER_KEY)
    )


def publish_mart(
    staged: DataFrame, warehouse: Warehouse, as_of: datetime, folded: bool = False
) -> DataFrame:
    """Rebuild and publish the mart without data quality checks, and return its rows sorted by campaign priority."""
    table = PublishedTable(warehouse, MART_TABLE)
    return sort_by_campaign_priority(
        table.publish(table.write_edition(build_mart(staged, as_of, folded)))
    )


def mart_sales_analytics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild and publish the customer mart. ``as_of`` determines both recency and the current month.

    Returns one row per person and address, sorted by campaign priority: RFM values, scores and segment, delivery
    metrics, and the current month's orders, revenue and on-time rate for the customer's state.
    """
    return publish_mart(
        read_weighted(spark, data_dir), warehouse or Warehouse.scratch(spark), as_of
    )
