"""Classify negative reviews using only their text."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import TRAINING_CUTOFF
from tillworks.functions.text import has_text
from tillworks.functions.times import instant
from tillworks.learning.classifier import save_model, train_classifier, with_probability
from tillworks.operators.latest import latest_rows
from tillworks.schemas import LOADED_AT
from tillworks.scratch import checkpointed
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse

# A run of letters and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def build_review_examples(raw_reviews: DataFrame) -> DataFrame:
    """Return lowercase ``words`` and an ``unhappy`` label for the latest version of each review.

    Reviews without a valid score or a message are dropped.
    """
    latest = latest_rows(raw_reviews.where(has_text("review_id")), "review_id")
    text = F.lower(
        F.upper(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    )
    return latest.where(
        F.col("review_score").between(1, 5) & has_text("review_comment_message")
    ).select(
        "review_id",
        LOADED_AT,
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        (F.col("review_score") <= 2).alias("unhappy"),
    )


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a text classifier on reviews loaded before ``cutoff`` and score those loaded at or after it.

    A review is labelled ``unhappy`` if its score is 1 or 2. Saves the model and returns each later review that has
    a message, with the predicted probability and the actual label.
    """
    reviews = checkpointed(
        build_review_examples(read_table(spark, data_dir, "raw_reviews"))
    )
    is_before_cutoff = F.col(LOADED_AT) < instant(cutoff)
    encoder = HashingTF(
        inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True
    )
    model = train_classifier(
        reviews.where(is_before_cutoff), "unhappy", encoder, penalty=5.0
    )
    save_model(model, warehouse or Warehouse.scratch(spark), "review_text")
    return with_probability(reviews.where(~is_before_cutoff), model).select(
        "review_id", "unhappy", "probability"
    )
