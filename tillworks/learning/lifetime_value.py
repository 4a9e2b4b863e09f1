"""Estimate each person's remaining customer lifetime value (CLV) for setting retention budgets.

CLV is the product of three estimates: next quarter's order count, from a Poisson regression on recency, frequency
and spend; the expected order value, which is the person's average shrunk towards the global average; and a lifetime
multiplier in quarters, derived from the decay rate of existing customers' orders.
"""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.times import instant
from tillworks.learning.classifier import feature_columns
from tillworks.learning.repeat_purchase import (
    QUARTER,
    build_purchase_features,
    read_purchases,
)
from tillworks.marts.customers import PERSON_ID
from tillworks.schemas import BOUGHT_AT
from tillworks.scratch import checkpointed

HORIZON_QUARTERS = 40

_PRIOR_ORDERS = 3


def with_expected_orders(
    current_features: DataFrame, training_data: DataFrame
) -> DataFrame:
    """Add ``expected_orders_90d`` to ``current_features``, using a model fitted on features from a quarter earlier."""
    if training_data.where("bought_again").isEmpty():
        return current_features.withColumn("expected_orders_90d", F.lit(0.0))
    assembler = VectorAssembler(
        inputCols=feature_columns(training_data), outputCol="features"
    )
    # Weight by inverse order count so a shared account, such as the guest checkout, does not dominate the fit.
    examples = assembler.transform(training_data).withColumn(
        "weight", 1 / F.col("frequency_orders")
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="later_orders",
        weightCol="weight",
        predictionCol="expected_orders_90d",
        regParam=1e-3,
        tol=1e-3,
    )
    return regression.fit(examples).transform(assembler.transform(current_features))


def estimate_quarterly_retention(training_data: DataFrame) -> float:
    """Return the quarter-over-quarter order ratio for customers acquired before both quarters.

    As in the regression, each person has equal weight regardless of their order count.
    """
    total_orders = F.col("frequency_orders") + F.col("later_orders")
    later_orders, earlier_orders = (
        F.sum(F.col(name) / total_orders)
        for name in ("later_orders", "last_quarter_orders")
    )
    return (
        training_data.where(F.col("tenure_days") > QUARTER.days)
        .agg(F.try_divide(later_orders, earlier_orders))
        .first()[0]
        or 0.0
    )


def estimate_lifetime_value(
    purchases: DataFrame,
    as_of: datetime,
    yearly_discount: float,
    horizon_quarters: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Estimate lifetime value for each person with a purchase before ``as_of``. Later purchases are ignored."""
    if yearly_discount < 0:
        raise ValueError(f"yearly_discount must not be negative, got {yearly_discount}")
    history = purchases.where(F.col(BOUGHT_AT) < instant(as_of))
    training_data, current_features = (
        checkpointed(build_purchase_features(history, cutoff))
        for cutoff in (as_of - QUARTER, as_of)
    )
    spend = F.col("cents") / 100
    order_count = F.col("frequency_orders")
    global_avg_value = current_features.agg(F.sum(spend) / F.sum(order_count)).scalar()
    discounted_retention = estimate_quarterly_retention(training_data) / (
        1 + yearly_discount
    ) ** (QUARTER.days / 365)
    lifetime_multiplier = sum(
        discounted_retention**quarter for quarter in range(horizon_quarters)
    )
    estimates = with_expected_orders(current_features, training_data).select(
        PERSON_ID,
        "recency_days",
        "frequency_orders",
        spend.alias("monetary_total"),
        "expected_orders_90d",
        (
            (spend + _PRIOR_ORDERS * global_avg_value) / (order_count + _PRIOR_ORDERS)
        ).alias("expected_order_value"),
    )
    next_quarter_spend = F.col("expected_orders_90d") * F.col("expected_order_value")
    return estimates.withColumns(
        {
            "expected_spend_90d": next_quarter_spend,
            "lifetime_value": next_quarter_spend * lifetime_multiplier,
        }
    )


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    yearly_discount: float = 0.1,
    horizon_quarters: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Estimate each person's spend over the next 90 days and discounted spend over the next ``horizon_quarters``.

    Returns one row per person, including the expected order count and order value behind the estimates.
    """
    return estimate_lifetime_value(
        read_purchases(spark, data_dir), as_of, yearly_discount, horizon_quarters
    )
