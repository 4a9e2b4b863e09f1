"""Cheaper, approximate versions of the exact marts. They shuffle fixed-size sketches instead of ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions import money
from tillworks.functions.times import day_number
from tillworks.marts.rfm import (
    RFM_MEASURES,
    RFM_SCORES,
    TOP_SCORE,
    basic_values,
    with_segments,
)
from tillworks.marts.sales import STATE_MONTH_KEY
from tillworks.operators import weighted
from tillworks.scratch import checkpointed
from tillworks.staging.orders import is_valid_purchase, is_delivered, read_amounts

# 2^14 registers give distinct counts a standard error of 0.8 percent; quantile rank error is at most 0.05 percent.
_HLL_LOG_REGISTERS = 14
_QUANTILE_ACCURACY = 2000
_ACTIVE_DAYS = (30, 90)


def _distinct_sketch(col_name: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_LOG_REGISTERS
    )


def estimate_state_months(staged: DataFrame) -> DataFrame:
    """Aggregate by state and month: exact row count and revenue, and approximate orders, customers and median value."""
    # The quantile sketch does not support weights, so expand weighted rows first. The expanded rows are not shuffled.
    return (
        weighted.expand_duplicates(staged.where(is_delivered()))
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            F.count("*").alias("order_rows"),
            money.total("order_value").alias("total_revenue"),
            F.hll_sketch_estimate(_distinct_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(_distinct_sketch("customer_unique_id")).alias(
                "approx_customers"
            ),
            F.percentile_approx("order_value", 0.5, _QUANTILE_ACCURACY).alias(
                "approx_median_value"
            ),
        )
    )


def estimate_active_customers(staged: DataFrame) -> DataFrame:
    """Estimate distinct customers per state over the trailing 30 and 90 days by merging daily HLL sketches."""
    daily_sketches = (
        staged.where(is_valid_purchase())
        .groupBy("customer_state", "order_date")
        .agg(
            weighted.count().alias("order_rows"),
            _distinct_sketch("customer_unique_id").alias("sketch"),
        )
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        day_number("order_date")
    )
    active_counts = {
        f"active_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(state_window.rangeBetween(1 - days, 0))
        )
        for days in _ACTIVE_DAYS
    }
    return daily_sketches.withColumns(active_counts).drop("sketch")


def score_by_approx_quintiles(rfm_values: DataFrame) -> DataFrame:
    """Score and segment customers using approximate quintile cutoffs, so equal values get equal scores."""
    rfm_values = checkpointed(rfm_values)
    # Subtract an epsilon so that floating-point error cannot shift a cutoff to the next row.
    quantiles = [step / TOP_SCORE - 1e-9 for step in range(1, TOP_SCORE)]
    cutoffs = rfm_values.agg(
        *(
            F.percentile_approx(name, quantiles, _QUANTILE_ACCURACY)
            for name in RFM_MEASURES
        )
    ).first()
    recency, frequency, monetary = (
        sum(
            ((F.col(name) > cutoff).cast("int") for cutoff in measure_cutoffs or []),
            F.lit(1),
        )
        for name, measure_cutoffs in zip(RFM_MEASURES, cutoffs)
    )
    scored = rfm_values.withColumns(
        dict(zip(RFM_SCORES, [TOP_SCORE + 1 - recency, frequency, monetary]))
    )
    return with_segments(scored).drop("rfm_total_score")


def approx_state_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, distinct customers and the median order value per state and month.

    Covers delivered orders. Row counts and revenue are exact, distinct counts are typically within one percent, and
    the median's rank is within 0.05 percent.
    """
    return estimate_state_months(read_amounts(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers active in the trailing 30 and 90 days, per state and day.

    Returns one row for each state and day with a purchase. Estimates are typically within one percent.
    """
    return estimate_active_customers(read_amounts(spark, data_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score customers using approximate quintile cutoffs, without ranking them.

    Equal values always get equal scores, so unlike the exact buckets these may be uneven or empty.
    """
    return score_by_approx_quintiles(basic_values(read_amounts(spark, data_dir), as_of))
