"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory. All stages except
the last preserve the input schema, including any extra columns. Null text is treated as an empty string, text is
never truncated, duplicate rows are evaluated identically, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.language_id import identify_language, train_language_model
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.packing import pack_texts
from tillworks.llm.pieces import load_model
from tillworks.llm.quality_model import MIN_SCORE, quality_score, train_quality_model
from tillworks.llm.secret_scan import redact_documents
from tillworks.scratch import written


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or does not clearly match a corpus language.

    If there are no language labels to train on, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\pL"))
    return docs.where(~identify_language("text", model)["ambiguous"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none has a training label."""
    forest = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        docs.where(quality_score("text", forest) >= MIN_SCORE)
        if len(forest.leaves)
        else docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (5-word shingles, 80% similarity), keeping one lowest-ID row per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Documents without secrets are unchanged."""
    return redact_documents(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence placement of each document, or of each chunk for oversized documents."""
    return pack_texts(docs, load_model())


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
