"""Recency, frequency and monetary (RFM) metrics, scores and marketing segments.

A customer is keyed by person and address, so someone who has moved has two rows. Mart functions that take
``staged`` expect the weighted orders from :func:`~tillworks.staging.orders.stage_weighted`.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions import money
from tillworks.functions.times import days_between, instant
from tillworks.operators import weighted
from tillworks.operators.ordered import sort_with_sequence
from tillworks.operators.selection import with_ntiles
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import (
    has_person_id,
    is_valid_purchase,
    read_amounts,
    read_weighted,
    revenue_cents,
)

CUSTOMER_KEY = ["customer_unique_id", "customer_state", "customer_city"]
RFM_MEASURES = ["recency_days", "frequency_orders", "monetary_total"]
RFM_SCORES = ["recency_score", "frequency_score", "monetary_score"]
TOP_SCORE = 5

# Inclusive recency, frequency and monetary score ranges for each marketing segment. The first matching rule applies.
SEGMENT_RULES = {
    "CHAMPION": ((4, 5), (4, 5), (4, 5)),
    "LOYAL_CUSTOMER": ((1, 5), (4, 5), (3, 5)),
    "POTENTIAL_LOYALIST": ((4, 5), (2, 3), (1, 5)),
    "RECENT_CUSTOMER": ((4, 5), (1, 2), (1, 5)),
    "AT_RISK": ((1, 2), (3, 5), (1, 5)),
    "CANNOT_LOSE": ((1, 2), (1, 5), (4, 5)),
    "HIBERNATING": ((1, 2), (1, 2), (1, 5)),
    "PROMISING": ((3, 5), (1, 5), (1, 2)),
    "NEEDS_ATTENTION": ((1, 5), (1, 5), (1, 5)),
}


def basic_values(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Compute only the three RFM metrics per customer, avoiding the payment type and delivery aggregations."""
    return (
        staged.where(is_valid_purchase())
        .groupBy(*CUSTOMER_KEY)
        .agg(
            days_between(F.max("order_purchase_timestamp"), instant(as_of)).alias(
                "recency_days"
            ),
            F.count_distinct("order_id").alias("frequency_orders"),
            (revenue_cents() / 100).alias("monetary_total"),
        )
    )


def aggregate_order_metrics(
    orders: DataFrame,
    group_cols: Sequence[str],
    as_of: datetime,
    folded: bool | Column = False,
) -> DataFrame:
    """Aggregate weighted staged orders into recency, frequency, spend and delivery metrics by ``group_cols``.

    Set ``folded`` if order ids are unique within each group, which avoids shuffling them for a distinct count.
    It can also be a non-null predicate on ``group_cols``, in which case uniqueness is assumed only for matching groups.
    """
    if isinstance(folded, Column):
        order_count = F.count_if(folded) + F.count_distinct(
            F.when(~folded, F.col("order_id"))
        )
    else:
        order_count = F.count("*") if folded else F.count_distinct("order_id")
    # An order has one primary payment type, so order counts are additive across types. Grouping by type first
    # yields both distinct counts; computing them in a single aggregation would make Spark triple the rows.
    by_payment_type = orders.groupBy(*group_cols, "primary_payment_type").agg(
        order_count.alias("orders"),
        weighted.count().alias("rows"),
        revenue_cents().alias("cents"),
        F.min("order_purchase_timestamp").alias("first"),
        F.max("order_purchase_timestamp").alias("last"),
        weighted.count(F.col("delivered_on_time")).alias("on_time"),
        weighted.total(F.col("delivery_days")).alias("days"),
        weighted.count(F.isnotnull("delivery_days")).alias("timed"),
    )
    return by_payment_type.groupBy(*group_cols).agg(
        days_between(F.max("last"), instant(as_of)).alias("recency_days"),
        F.sum("orders").alias("frequency_orders"),
        (F.sum("cents") / 100).alias("monetary_total"),
        (F.sum("cents") / (100 * F.sum("rows"))).alias("monetary_avg"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        days_between(F.min("first"), F.max("last")).alias("customer_lifespan_days"),
        money.percent(F.sum("on_time"), F.sum("rows")).alias("on_time_delivery_rate"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        F.count("primary_payment_type").alias("payment_types_used"),
    )


def in_key_order(
    df: DataFrame, key_cols: Sequence[str] = tuple(CUSTOMER_KEY)
) -> DataFrame:
    """Sort by ``key_cols``, nulls last, and add the sequence number used as a tiebreaker."""
    return sort_with_sequence(df, [F.asc_nulls_last(name) for name in key_cols])


def with_rfm_scores(sorted_df: DataFrame, series: str | None = None) -> DataFrame:
    """Add the three RFM quintile scores to rows numbered by :func:`in_key_order`.

    If ``series`` names a group index column, each group is scored independently.
    """
    measures = dict(
        zip(RFM_SCORES, ["recency_days", "frequency_orders", "monetary_cents"])
    )
    with_cents = sorted_df.withColumn(
        "monetary_cents", money.to_cents("monetary_total")
    )
    bucketed = with_ntiles(with_cents, measures, TOP_SCORE, series)
    return bucketed.withColumn("recency_score", TOP_SCORE + 1 - F.col("recency_score"))


def classify_segment(scores: Sequence[int]) -> str:
    """Return the first segment that matches the given recency, frequency and monetary scores."""
    return next(
        segment
        for segment, ranges in SEGMENT_RULES.items()
        if all(low <= score <= high for score, (low, high) in zip(scores, ranges))
    )


def with_segments(scored: DataFrame) -> DataFrame:
    """Add the total RFM score and the customer segment.

    The segment is looked up in a literal array of all 125 combinations. A CASE WHEN chain would reference each score
    many times, and Spark would inline the full score expression at every reference.
    """
    segments = [
        f"'{classify_segment(scores)}'"
        for scores in product(range(1, TOP_SCORE + 1), repeat=len(RFM_SCORES))
    ]
    recency, frequency, monetary = map(F.col, RFM_SCORES)
    lookup_index = ((recency - 1) * TOP_SCORE + frequency - 1) * TOP_SCORE + monetary
    segment = F.element_at(
        F.expr(f"array({', '.join(segments)})"), lookup_index.cast("int")
    )
    return scored.withColumns(
        {"rfm_total_score": recency + frequency + monetary, "customer_segment": segment}
    )


def segment_customers(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the RFM metrics, scores and segment for each customer."""
    return with_segments(with_rfm_scores(in_key_order(basic_values(staged, as_of))))


def segment_persons(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Score and segment each person across all their orders, using the address from their latest order."""
    latest_order = F.max(
        F.struct(
            "order_purchase_timestamp", "order_id", "customer_state", "customer_city"
        )
    )
    persons = (
        facts.where(is_valid_purchase() & has_person_id())
        .groupBy("customer_unique_id")
        .agg(
            latest_order["customer_state"].alias("customer_state"),
            latest_order["customer_city"].alias("customer_city"),
            days_between(
                latest_order["order_purchase_timestamp"], instant(as_of)
            ).alias("recency_days"),
            F.count("*").alias("frequency_orders"),
            money.total("order_value").alias("monetary_total"),
        )
    )
    segmented = with_segments(
        with_rfm_scores(in_key_order(persons, ["customer_unique_id"]))
    )
    return segmented.select(*persons.columns, *RFM_SCORES, "customer_segment")


def rfm_values(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute recency, frequency, spend and delivery metrics per customer from delivered, paid orders.

    Returns one row per person, state and city. Recency is the number of calendar days from the last order to ``as_of``.
    """
    return aggregate_order_metrics(
        read_weighted(spark, data_dir).where(is_valid_purchase()), CUSTOMER_KEY, as_of
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score all customers deterministically from 1 to 5 on recency, frequency and spend.

    Each score is a quintile, with 5 being the best. Ties are broken by id and address, so customers with equal
    values may fall into different quintiles.
    """
    return segment_customers(read_amounts(spark, data_dir), as_of).select(
        *CUSTOMER_KEY, *RFM_MEASURES, *RFM_SCORES
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each customer to one of nine marketing segments.

    The first rule in ``SEGMENT_RULES`` that matches the customer's RFM scores determines the segment.
    """
    segmented = segment_customers(read_amounts(spark, data_dir), as_of)
    return segmented.select(
        *CUSTOMER_KEY, *RFM_SCORES, "rfm_total_score", "customer_segment"
    )


def rfm_per_person(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score and segment each person once, across all their addresses.

    Reads the order facts, so duplicate source rows do not affect the result. The address comes from the latest order.
    """
    return segment_persons(order_facts(spark, data_dir), as_of)
