"""Campaign lists and marketing metrics derived from the customer segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.marts.customer_mart import segment_priority
from tillworks.marts.rfm import CUSTOMER_KEY, segment_customers
from tillworks.operators.ordered import SEQ_COLUMN, row_position, scan_slices
from tillworks.operators.selection import exact_quantiles
from tillworks.staging.orders import has_person_id, read_amounts


def rank_campaign_list(segmented: DataFrame) -> DataFrame:
    """Rank and number the rows of :func:`~tillworks.marts.rfm.segment_customers` by campaign priority."""
    rank_keys = ["segment_priority", "rfm_total_score"]
    customers = segmented.select(
        *CUSTOMER_KEY,
        "customer_segment",
        "rfm_total_score",
        segment_priority().alias("segment_priority"),
        SEQ_COLUMN
    )
    # The unpartitioned window sees at most 117 rows (9 segments x 13 total scores).
    running_count = F.sum("count").over(
        Window.orderBy("segment_priority", F.desc("rfm_total_score"))
    )
    ranks = (
        customers.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (running_count - F.col("count") + 1).alias("priority_rank"))
    )
    numbered = scan_slices(
        customers, rank_keys, [SEQ_COLUMN], {"place": row_position()}
    ).join(F.broadcast(ranks), rank_keys)
    list_position = F.col("priority_rank") + F.col("place") - 1
    return numbered.select(
        *customers.drop(SEQ_COLUMN).columns,
        "priority_rank",
        list_position.alias("list_position")
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Compute customer count, revenue, mean recency and frequency, and median spend per segment."""
    totals = segmented.groupBy("customer_segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary_cents").alias("cents"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency_orders").alias("avg_frequency_orders"),
    )
    medians = exact_quantiles(
        segmented, ["customer_segment"], F.col("monetary_cents"), {"median": 0.5}
    )
    all_segments = Window.partitionBy()
    return totals.join(medians, "customer_segment").select(
        "customer_segment",
        "customers",
        (100.0 * F.col("customers") / F.sum("customers").over(all_segments)).alias(
            "customer_pct"
        ),
        (F.col("cents") / 100).alias("revenue"),
        (100.0 * F.col("cents") / F.sum("cents").over(all_segments)).alias(
            "revenue_pct"
        ),
        "avg_recency_days",
        "avg_frequency_orders",
        (F.col("median") / 100).alias("median_monetary_total"),
    )


def top_spenders(segmented: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` highest-spending customers per state and segment, excluding those without a person id.

    Spark applies the row-number limit in each task before the shuffle, so large states remain cheap to rank.
    """
    spend_window = Window.partitionBy("customer_state", "customer_segment").orderBy(
        F.desc("monetary_total"),
        "customer_unique_id",
        F.asc_nulls_last("customer_city"),
    )
    ranked = segmented.where(has_person_id()).select(
        "customer_state",
        "customer_segment",
        F.row_number().over(spend_window).alias("spend_rank"),
        "customer_unique_id",
        "customer_city",
        "monetary_total",
        "recency_days",
    )
    return ranked.where(F.col("spend_rank") <= top)


def campaign_priority_list(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all customers by campaign priority, with champions and at-risk customers first.

    Customers with the same segment and total score share a ``priority_rank``; ``list_position`` is unique.
    """
    return rank_campaign_list(segment_customers(read_amounts(spark, data_dir), as_of))


def segment_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise the size, revenue and purchase behaviour of each segment for the marketing dashboard.

    Returns one row per segment, with its share of customers and revenue, mean recency and frequency, and exact median
    spend.
    """
    return summarise_segments(segment_customers(read_amounts(spark, data_dir), as_of))


def top_customers_per_state(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, top: int = 10
) -> DataFrame:
    """Select the highest-spending customers per state and segment for regional campaigns.

    Returns up to ``top`` ranked rows per state and segment. Customers without a person id are excluded.
    """
    return top_spenders(segment_customers(read_amounts(spark, data_dir), as_of), top)
