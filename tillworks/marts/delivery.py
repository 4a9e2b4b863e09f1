"""Fulfilment reports: delivery times, open order backlog, and the effect of late delivery on review scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import percent
from tillworks.functions.text import has_text
from tillworks.functions.times import days_between
from tillworks.marts.sales import STATE_MONTH_KEY
from tillworks.operators import weighted
from tillworks.operators.latest import latest_rows
from tillworks.schemas import APPROVED_AT, BOUGHT_AT, DELIVERED_AT, DUE_AT, SHIPPED_AT
from tillworks.sources.tables import RawTables, read_table
from tillworks.staging.facts import read_latest_orders, read_orders_with_location
from tillworks.staging.orders import is_delivered, stage_amounts

CANCELED_STATUSES = ["CANCELED", "UNAVAILABLE"]


def summarise_deliveries(staged: DataFrame) -> DataFrame:
    """Compute exact quantiles of delivery days and approval hours, and late delivery metrics, by state and month.

    Spark's ``percentile`` keeps one count per distinct value and combines them before the shuffle. For whole days
    and hours, the aggregation buffer is bounded by the time range rather than the number of orders.
    """
    delivery_percentiles = F.percentile(
        "delivery_days", [0.5, 0.9, 0.99], F.col(weighted.WEIGHT_COLUMN)
    )
    is_late = F.col(DELIVERED_AT) > F.col(DUE_AT)
    return (
        staged.where(is_delivered() & F.col("delivery_days").isNotNull())
        .withColumn("days_late", F.when(is_late, days_between(DUE_AT, DELIVERED_AT)))
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            weighted.count().alias("order_rows"),
            *(
                delivery_percentiles[index].alias(name)
                for index, name in enumerate(["p50_days", "p90_days", "p99_days"])
            ),
            F.percentile(
                "approval_lag_hours", 0.5, F.col(weighted.WEIGHT_COLUMN)
            ).alias("p50_approval_hours"),
            weighted.count(is_late).alias("late_rows"),
            weighted.mean("days_late").alias("avg_days_late"),
        )
    )


def monthly_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean duration of each fulfilment stage by purchase month."""
    return orders.groupBy("order_month").agg(
        F.count("*").alias("total_orders"),
        F.count(APPROVED_AT).alias("approved_orders"),
        F.count(SHIPPED_AT).alias("shipped_orders"),
        F.count(DELIVERED_AT).alias("arrived_orders"),
        F.count_if(F.col("order_status").isin(CANCELED_STATUSES)).alias(
            "called_off_orders"
        ),
        percent(F.count(DELIVERED_AT), F.count("*")).alias("arrived_pct"),
        F.avg("approval_lag_hours").alias("avg_approval_hours"),
        F.avg(days_between(APPROVED_AT, SHIPPED_AT)).alias("avg_handling_days"),
        F.avg(days_between(SHIPPED_AT, DELIVERED_AT)).alias("avg_transit_days"),
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Count orders opened, closed and still open by state and day, using a running total of open and close events."""
    open_date = F.col(BOUGHT_AT).cast("date")
    delivery_date = F.col(DELIVERED_AT).cast("date")
    close_date = F.when(delivery_date.isNotNull(), F.greatest(open_date, delivery_date))
    not_canceled = F.col("order_status").isNull() | ~F.col("order_status").isin(
        CANCELED_STATUSES
    )
    events = orders.where(open_date.isNotNull() & not_canceled).select(
        "customer_state",
        F.posexplode(F.array(open_date, close_date)).alias("event", "backlog_date"),
    )
    daily_counts = (
        events.where(F.col("backlog_date").isNotNull())
        .groupBy("customer_state", "backlog_date")
        .agg(
            F.count_if(F.col("event") == 0).alias("opened"),
            F.count_if(F.col("event") == 1).alias("closed"),
        )
    )
    running_window = Window.partitionBy("customer_state").orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def review_scores_by_punctuality(
    orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Aggregate review scores by state and delivery outcome, using each delivered order's latest valid review."""
    reviews = latest_rows(
        raw_reviews.where(F.col("review_score").between(1, 5)), "order_id"
    ).select(
        "order_id",
        "review_score",
        has_text("review_comment_message").alias("commented"),
    )
    outcome = (
        F.when(F.col(DELIVERED_AT).isNull() | F.col(DUE_AT).isNull(), "unknown")
        .when(F.col("delivered_on_time"), "on_time")
        .otherwise("late")
    )
    return (
        orders.where(is_delivered())
        .join(reviews, "order_id", "left")
        .groupBy("customer_state", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("total_orders"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("avg_score"),
            F.count_if(F.col("review_score") <= 2).alias("low_scores"),
            F.count_if("commented").alias("with_comment"),
        )
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time percentiles, approval lag and late deliveries per state and month.

    Returns the exact median, 90th and 99th percentile of delivery days, and the count and mean delay of late orders.
    """
    return summarise_deliveries(
        stage_amounts(RawTables.read_without_payments(spark, data_dir).by_state())
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where orders stall between purchase and delivery.

    Returns one row per purchase month, using the latest version of each order: the number approved, shipped,
    delivered or canceled, and the mean duration of each stage.
    """
    return monthly_funnel(read_latest_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of orders placed but not yet delivered, per state and day.

    Returns one row for each state and day on which an order opened or closed. Canceled orders are excluded, and an
    order without a delivery timestamp stays open.
    """
    return daily_backlog(read_orders_with_location(spark, data_dir))


def review_scores_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late delivery affects review scores in each state.

    Returns one row per state and outcome (``on_time``, ``late`` or ``unknown``) for delivered orders, using each
    order's latest review with a score from 1 to 5.
    """
    return review_scores_by_punctuality(
        read_orders_with_location(spark, data_dir),
        read_table(spark, data_dir, "raw_reviews"),
    )
