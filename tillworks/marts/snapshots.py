"""Point-in-time customer segment snapshots, rebuilt from the order history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF, QUARTER_BEFORE, SNAPSHOT_DATES
from tillworks.functions import money
from tillworks.functions.times import days_between, instant
from tillworks.marts.rfm import (
    CUSTOMER_KEY,
    in_key_order,
    with_rfm_scores,
    with_segments,
)
from tillworks.scratch import checkpointed
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import is_valid_purchase, read_amounts, revenue_cents

HISTORY_TABLE = "marts.segment_history"


def build_segment_snapshots(staged: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Score and segment customers as of each of the ascending ``cutoffs``, using only orders placed before it.

    ``snapshot`` is the index of the cutoff. Orders are read and customers are sorted once for all cutoffs.
    """
    if not cutoffs or list(cutoffs) != sorted(cutoffs):
        raise ValueError("snapshots need at least one time, in ascending order")
    customer_metrics = in_key_order(
        _cumulative_customer_metrics(staged, cutoffs), [*CUSTOMER_KEY, "since"]
    )
    snapshots = customer_metrics.withColumn(
        "snapshot", F.explode(F.sequence("since", F.col("until") - 1))
    )
    as_of = F.array(*map(instant, cutoffs))[F.col("snapshot")]
    with_recency = snapshots.withColumns(
        {"as_of": as_of, "recency_days": days_between("last_order_date", as_of)}
    )
    return with_segments(with_rfm_scores(with_recency, series="snapshot"))


def _cumulative_customer_metrics(
    staged: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute cumulative metrics per customer. Each row is valid for snapshot indexes in ``[since, until)``."""
    first_snapshot = sum(
        (F.col("order_purchase_timestamp") >= instant(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    orders = (
        staged.where(
            is_valid_purchase()
            & (F.col("order_purchase_timestamp") < instant(cutoffs[-1]))
        )
        .groupBy(*CUSTOMER_KEY, "order_id", first_snapshot.alias("since"))
        .agg(
            revenue_cents().alias("cents"),
            F.max("order_purchase_timestamp").alias("last"),
        )
    )
    # Rows of the same order may have different purchase times. Sum all their values, but count the order once.
    is_first_occurrence = F.col("since") == F.min("since").over(
        Window.partitionBy("order_id", *CUSTOMER_KEY)
    )
    period_totals = (
        orders.withColumn("is_new", is_first_occurrence)
        .groupBy(*CUSTOMER_KEY, "since")
        .agg(
            F.count_if("is_new").alias("orders"),
            F.sum("cents").alias("cents"),
            F.max("last").alias("last"),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("since")
    return period_totals.select(
        *CUSTOMER_KEY,
        "since",
        F.lead("since", default=len(cutoffs)).over(customer_window).alias("until"),
        F.sum("orders").over(customer_window).alias("frequency_orders"),
        (F.sum("cents").over(customer_window) / 100).alias("monetary_total"),
        F.max("last").over(customer_window).alias("last_order_date"),
    )


def count_segment_migrations(
    staged: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Count customers and sum their spend for each segment transition between ``earlier`` and ``later``."""
    state = F.struct("customer_segment", F.col("monetary_cents").alias("cents"))
    customers = (
        build_segment_snapshots(staged, [earlier, later])
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *(
                F.max(F.when(F.col("snapshot") == i, state)).alias(side)
                for i, side in enumerate(["old", "new"])
            )
        )
    )
    spend_cents = F.col("new.cents") - F.coalesce("old.cents", F.lit(0))
    transitions = customers.groupBy(
        F.coalesce("old.customer_segment", F.lit("NEW")).alias("from_segment"),
        F.col("new.customer_segment").alias("to_segment"),
    ).agg(
        F.count("*").alias("customers"),
        (F.sum(spend_cents) / 100).alias("spend_between"),
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "share_of_from", F.col("customers") / from_segment_total
    )


def segment_history(staged: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute customer count, revenue and mean recency per segment as of the start of each day in ``dates``."""
    return (
        build_segment_snapshots(staged, sorted(set(dates)))
        .groupBy(F.col("as_of").cast("date").alias("snapshot_date"), "customer_segment")
        .agg(
            F.count("*").alias("customers"),
            money.total("monetary_total").alias("revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
        )
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: datetime = QUARTER_BEFORE,
    later: datetime = AS_OF
) -> DataFrame:
    """Count customer segment transitions between two points in time.

    Scores are recomputed at both times from the orders placed before each; customers with no orders before ``earlier``
    start in ``NEW``. Returns one row per transition, with its customers' spend between the two times.
    """
    return count_segment_migrations(read_amounts(spark, data_dir), earlier, later)


def segment_monthly_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Overwrite the segment snapshot partitions for ``dates``, leaving other partitions unchanged.

    The daily mart keeps no history, so each snapshot is recomputed from the orders placed before its date. Returns
    the customer count, revenue and mean recency per date and segment.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    history = checkpointed(segment_history(read_amounts(spark, data_dir), dates))
    stored = warehouse.replace_partitions(
        HISTORY_TABLE, history, "snapshot_date", dates
    )
    return stored.where(F.col("snapshot_date").isin(*dates)).select(*history.columns)
