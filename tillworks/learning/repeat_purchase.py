"""Predict repeat purchases within a quarter from each customer's purchase history."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import TRAINING_CUTOFF
from tillworks.functions import money
from tillworks.functions.times import days_between, instant
from tillworks.learning.classifier import (
    feature_columns,
    save_model,
    train_classifier,
    with_probability,
)
from tillworks.marts.customers import PERSON_ID, filter_purchases
from tillworks.schemas import BOUGHT_AT
from tillworks.scratch import checkpointed
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.facts import order_facts

QUARTER = timedelta(days=90)


def build_purchase_features(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Build per-customer features from purchases before ``cutoff``, with a 90-day ``bought_again`` label."""
    is_before_cutoff = F.col(BOUGHT_AT) < instant(cutoff)
    days_ago = F.when(is_before_cutoff, days_between(BOUGHT_AT, instant(cutoff)))
    customer_stats = purchases.groupBy(PERSON_ID).agg(
        F.min(days_ago).alias("recency_days"),
        F.count(days_ago).alias("frequency_orders"),
        F.count_if(days_ago <= QUARTER.days).alias("last_quarter_orders"),
        F.count_if(days_ago <= 2 * QUARTER.days).alias("last_half_year_orders"),
        F.max(days_ago).alias("tenure_days"),
        F.sum(F.when(is_before_cutoff, money.to_cents("order_value"))).alias("cents"),
        F.count_if(
            ~is_before_cutoff & (F.col(BOUGHT_AT) < instant(cutoff + QUARTER))
        ).alias("later_orders"),
    )
    features = {
        "x_recency": F.log1p(F.col("recency_days") / QUARTER.days),
        "x_tenure": F.log1p(F.col("tenure_days") / QUARTER.days),
        "x_frequency": F.log("frequency_orders"),
        "x_repeater": F.col("frequency_orders") > 1,
        "x_recent": F.log1p("last_half_year_orders"),
        "x_basket": F.log(F.col("cents") / F.col("frequency_orders") / 10_000),
    }
    buyers = customer_stats.where(F.col("frequency_orders") > 0)
    return buyers.withColumns({**features, "bought_again": F.col("later_orders") > 0})


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and checkpoint the person ID, timestamp and order value of each purchase in ``data_dir``."""
    return checkpointed(
        filter_purchases(order_facts(spark, data_dir)).select(
            PERSON_ID, BOUGHT_AT, "order_value"
        )
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict repeat purchases within 90 days of ``cutoff``, training on a snapshot from 90 days earlier.

    Saves the model and returns one row per customer who bought before ``cutoff``, with the predicted probability
    and the actual outcome.
    """
    purchases = read_purchases(spark, data_dir)
    train_df = checkpointed(
        build_purchase_features(
            purchases.where(F.col(BOUGHT_AT) < instant(cutoff)), cutoff - QUARTER
        )
    )
    assembler = VectorAssembler(
        inputCols=feature_columns(train_df), outputCol="features"
    )
    model = train_classifier(train_df, "bought_again", assembler, penalty=1.0)
    save_model(model, warehouse or Warehouse.scratch(spark), "repeat_purchase")
    scored = with_probability(build_purchase_features(purchases, cutoff), model)
    return scored.select(
        PERSON_ID, "recency_days", "frequency_orders", "bought_again", "probability"
    )
