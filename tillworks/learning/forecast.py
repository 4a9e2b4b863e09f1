"""Top-down forecast of weekly revenue per state.

State-level weekly revenue is too noisy to show a trend, so one linear trend is fitted to total revenue and allocated
to states by revenue share. Both the trend and the shares use the full history, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import FORECAST_START
from tillworks.functions import money
from tillworks.functions.times import days_between
from tillworks.operators.skew import join_on
from tillworks.scratch import checkpointed
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import is_delivered

HALF_LIFE_WEEKS = 13.0
OUTLIER_STDDEVS = 3.0


def weekly_revenue(
    facts: DataFrame, start: date, outsize_deviations: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Aggregate delivered revenue by state and ``week``, where week 0 begins at ``start``.

    ``usual_revenue``, used to fit the forecast, caps each order at ``outsize_deviations`` standard deviations above
    the mean on a log scale.
    """
    week = (
        F.floor(days_between(F.lit(start), "order_date") / 7).cast("int").alias("week")
    )
    delivered = facts.where(is_delivered() & F.isnotnull("order_date"))
    orders = checkpointed(delivered.select("customer_state", week, "order_value"))
    log_value = F.log1p("order_value")
    outlier_cap = orders.where(F.col("week") < 0).agg(
        F.expm1(F.avg(log_value) + outsize_deviations * F.stddev_pop(log_value))
    )
    return orders.groupBy("customer_state", "week").agg(
        money.total("order_value").alias("actual_revenue"),
        F.sum(F.least("order_value", F.lit(outlier_cap.first()[0]))).alias(
            "usual_revenue"
        ),
    )


def _fit_market_trend(history: DataFrame, half_life: float) -> Column:
    """Fit a weighted least-squares line to the weekly totals and return it as an expression of ``week``.

    ``history`` holds each week's ``weighted`` revenue. After the first sale, weeks without sales count as 0.
    """
    first_week, weighted_total, first_moment = history.agg(
        F.min("week"), F.sum("weighted"), F.sum(F.expr("weighted * week"))
    ).first()
    if first_week is None:
        return F.lit(0.0)
    weeks = np.arange(first_week, 0)
    weights = 2 ** (weeks / half_life)
    mean_week = float(np.average(weeks, weights=weights))
    slope = (
        (first_moment - mean_week * weighted_total)
        / float(weights @ (weeks - mean_week) ** 2)
        if len(weeks) > 1
        else 0.0
    )
    return F.greatest(
        F.lit(0.0),
        weighted_total / float(weights.sum()) + slope * (F.col("week") - mean_week),
    )


def forecast_revenue(
    facts: DataFrame,
    start: date,
    weeks: int,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    outsize_deviations: float = OUTLIER_STDDEVS,
) -> DataFrame:
    """Return forecast and actual revenue for ``weeks`` weeks from ``start`` (a Monday), per state with prior orders."""
    if start.weekday() != 0 or weeks < 1:
        raise ValueError(
            f"a forecast starts on a Monday and covers at least one week, got {start} and {weeks}"
        )
    weekly = checkpointed(weekly_revenue(facts, start, outsize_deviations))
    decayed_revenue = F.col("usual_revenue") * F.pow(2, F.col("week") / half_life_weeks)
    history = weekly.where(F.col("week") < 0).withColumn("weighted", decayed_revenue)
    weighted_total = F.sum("weighted")
    forecast_grid = history.groupBy("customer_state").agg(
        weighted_total.alias("weight")
    )
    forecast_grid = forecast_grid.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    )
    state_share = F.coalesce(
        F.try_divide(F.col("weight"), history.agg(weighted_total).scalar()), F.lit(0.0)
    )
    return join_on(
        forecast_grid, weekly, ["customer_state", "week"], null_safe=True
    ).select(
        "customer_state",
        F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
        F.coalesce("actual_revenue", F.lit(0.0)).alias("actual_revenue"),
        (state_share * _fit_market_trend(history, half_life_weeks)).alias(
            "forecast_revenue"
        ),
    )


def state_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    weeks: int = 8,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    outsize_deviations: float = OUTLIER_STDDEVS,
) -> DataFrame:
    """Forecast each state's weekly delivered revenue from all orders placed before ``start``.

    Returns one row per state and week with actual and forecast revenue. A past week's weight halves every
    ``half_life_weeks``. Outlier orders are capped for fitting; set ``outsize_deviations`` to inf to disable the cap.
    """
    return forecast_revenue(
        order_facts(spark, data_dir), start, weeks, half_life_weeks, outsize_deviations
    )
