"""Predict late deliveries from features available at purchase time."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import TRAINING_CUTOFF
from tillworks.functions.times import instant
from tillworks.learning.classifier import (
    feature_columns,
    save_model,
    train_classifier,
    with_probability,
)
from tillworks.schemas import BOUGHT_AT, DELIVERED_AT, DUE_AT
from tillworks.scratch import checkpointed
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import is_delivered


def build_delivery_examples(
    facts: DataFrame, shortest_promise: float, longest_promise: float
) -> DataFrame:
    """Return delivered orders with purchase-time features and the ``late`` label."""
    promised_days = F.timestamp_diff("HOUR", F.col(BOUGHT_AT), F.col(DUE_AT)) / 24
    # Mistyped years produce extreme lead times; clamp them so they do not distort the fit.
    clamped_days = F.greatest(
        F.lit(shortest_promise), F.least(promised_days, F.lit(longest_promise))
    )
    features = {
        "x_promise": F.log2(clamped_days / 20),
        "x_value": F.log1p(F.col("order_value") / 100),
        "x_state": F.col("customer_state"),
        "x_payment": F.lower(F.trim("primary_payment_type")),
        "x_weekday": F.dayofweek(BOUGHT_AT).cast("string"),
        "x_month": F.month(BOUGHT_AT).cast("string"),
    }
    delivered = facts.where(is_delivered()).dropna(
        subset=[BOUGHT_AT, DELIVERED_AT, DUE_AT]
    )
    return delivered.withColumns(features).select(
        "order_id",
        "customer_state",
        BOUGHT_AT,
        DELIVERED_AT,
        (~F.col("delivered_on_time")).alias("late"),
        *features,
    )


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    shortest_promise: float = 1.0,
    longest_promise: float = 120.0,
) -> DataFrame:
    """Train a late-delivery classifier on orders delivered before ``cutoff`` and score orders placed from then on.

    Uses only the promised lead time, purchase date, state and payments. Saves the model and returns each scored
    delivered order with its predicted probability and actual outcome. The promised lead time is clamped between
    ``shortest_promise`` and ``longest_promise`` days.
    """
    if not 0 < shortest_promise <= longest_promise:
        raise ValueError(
            f"promises need 0 < shortest <= longest, got {shortest_promise} and {longest_promise}"
        )
    examples = checkpointed(
        build_delivery_examples(
            order_facts(spark, data_dir), shortest_promise, longest_promise
        )
    )
    encoder = FeatureHasher(
        inputCols=feature_columns(examples), outputCol="features", numFeatures=1 << 12
    )
    model = train_classifier(
        examples.where(F.greatest(BOUGHT_AT, DELIVERED_AT) < instant(cutoff)),
        "late",
        encoder,
        penalty=1.0,
    )
    save_model(model, warehouse or Warehouse.scratch(spark), "late_delivery")
    scored = with_probability(
        examples.where(F.col(BOUGHT_AT) >= instant(cutoff)), model
    )
    return scored.select("order_id", "customer_state", "late", "probability")
