"""Jobs that each apply one operator to a full corpus table. Each takes a SparkSession and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import lattice, quality_rules, secret_scan, token_counts
from tillworks.llm.class_model import learn_transitions, tag_texts, with_scores
from tillworks.llm.corpus import in_fold, read_corpus_table
from tillworks.llm.language_id import identify_language, train_language_model
from tillworks.llm.minhash import MinHash
from tillworks.llm.near_duplicates import near_duplicate_groups
from tillworks.llm.packing import pack_texts
from tillworks.llm.pieces import load_model
from tillworks.llm.quality_model import MIN_SCORE, quality_score, train_quality_model
from tillworks.llm.top_k import quantize, top_inner_products
from tillworks.llm.word_classes import cluster_words
from tillworks.scratch import written

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return the position of each document, with its end token, in training sequences of 512 to 8192 tokens."""
    return pack_texts(_read_document_texts(spark, data_dir), load_model(model_path))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    model_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and the maximum number of characters within ``limit`` tokens."""
    prefix_counts = F.col("counts")
    n_tokens = token_counts.tokens_in_prefix(F.col("counts"))
    model = load_model(model_path)
    counts_df = _read_document_texts(spark, data_dir).withColumn(
        "counts", token_counts.prefix_token_counts("text", model)
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_counts, limit).alias(
            "chars_within_limit"
        ),
    )


def document_token_ids(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    model = load_model(model_path)
    return lattice.encode(_read_document_texts(spark, data_dir), model).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (lattice.decode("token_ids", model) == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each document's quality. Labels of the ``held_out`` quarter of documents are excluded from training."""
    documents = _read_document_texts(spark, data_dir)
    held_out = in_fold(2, 4)
    forest = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", forest).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the spans matched by generic rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", entries)

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    scanned_df = _read_document_texts(spark, data_dir).withColumn(
        "found", secret_scan.find_secrets("text")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` inner products for each vector whose id is a multiple of ``query_every``.

    Vector components are quantized to units of 1/64.
    """
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions_df = documents.withColumn(
        "found",
        identify_language("text", train_language_model(documents.where(~held_out))),
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def document_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and boilerplate metrics, and whether it passes both checks."""
    cleaned_df = quality_rules.remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents").withColumn(
            "measures", quality_rules.text_metrics("text")
        )
    )
    failed = quality_rules.is_short_or_repetitive(F.col("measures"))
    flag_columns = [
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
    ]
    return cleaned_df.select(
        "doc_id", "measures.*", *flag_columns, "lines_removed", "words_removed"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class trigram model and a unigram model (``base_score``).

    A seventh of the documents are ``held_out`` from training.
    """
    documents = _read_document_texts(spark, data_dir)
    held_out = in_fold(2, 7)
    classes = cluster_words(documents.where(~held_out))
    tagged_df = written(tag_texts(documents, classes).drop("text"))
    return with_scores(
        tagged_df, learn_transitions(tagged_df.where(~held_out), classes)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(classes.tokens.sum())).cast("bigint").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def document_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), scheme=MinHash(shingle_words)
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
