"""Text scoring with a class-based n-gram model (Brown et al., 1992).

P(word | previous words) = P(class of the word | classes of the previous words) * P(word | its class), and every text
is terminated by an end token. The classes come from ``tillworks.llm.word_classes``.

Texts are first *tagged* with their word classes, which is the only step that needs the full vocabulary. Transitions
are counted and scored on the tags alone, so a corpus used for both training and scoring is tagged only once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import compute_histogram, apply_text_udf
from tillworks.llm.word_classes import END_TOKEN, WordClasses
from tillworks.llm.word_lookup import with_word_lookup
from tillworks.llm.words import (
    EncodedWords,
    to_flat_bytes,
    from_flat_bytes,
    segment_sums,
    split_words,
)

ORDER = 3
PSEUDO_COUNT = 0.5
_TAGS_SCHEMA = "n_tokens bigint, n_known bigint, unigram_log10 double, emission_log10 double, class_tags string"


class ClassModel(NamedTuple):
    """A class-based n-gram model. ``transitions`` has one axis per n-gram position and sums to 1 along the last."""

    classes: WordClasses
    transitions: np.ndarray


def train_class_model(
    documents: DataFrame,
    classes: WordClasses,
    *,
    text: str = "text",
    order: int = ORDER,
) -> ClassModel:
    """Estimate class transition probabilities from all n-grams in ``documents``, which may be empty."""
    return ClassModel(
        classes,
        learn_transitions(tag_texts(documents, classes, text=text), classes, order),
    )


def score_texts(
    documents: DataFrame, model: ClassModel, *, text: str = "text"
) -> DataFrame:
    """Add the columns from ``tag_texts`` and ``with_scores``, overwriting any with the same names."""
    return with_scores(
        tag_texts(documents, model.classes, text=text), model.transitions
    )


def tag_texts(
    documents: DataFrame,
    classes: WordClasses,
    *,
    text: str = "text",
    pseudo_count: float = PSEUDO_COUNT,
) -> DataFrame:
    """Add ``class_tags`` (one character per token) and the ``emission_log10`` of the words in each full text.

    Emissions are smoothed by adding ``pseudo_count`` to every word in a class and to one extra entry for its unknown
    words. Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_log10``, an add-one unigram
    baseline. All rows are kept, including duplicates. A null or blank text yields only the end token.
    """
    vocabulary, fallback, token_counts, type_counts = classes
    end_count = token_counts[END_TOKEN]
    emission_totals = token_counts + pseudo_count * (type_counts + 1)
    unigram_total = token_counts.sum() + type_counts.sum() + (end_count > 0) + 1

    def join_vocabulary(requests: DataFrame) -> DataFrame:
        return requests.drop("occurrences").join(vocabulary, "word", "left").fillna(0)

    def build_tag_columns(
        words: EncodedWords, lookup_results: pa.Table
    ) -> list[pa.Array]:
        counts = lookup_results["count"].to_numpy()
        lengths = words.per_text + 1
        tags = np.where(
            counts > 0,
            lookup_results["class"].to_numpy(),
            fallback.of(words.vocabulary),
        ).astype(np.uint8)
        flat_tags = np.insert(tags.take(words.codes), words.offsets[1:], END_TOKEN)
        return [
            pa.array(lengths),
            pa.array(words.totals(counts > 0) + (end_count > 0)),
            pa.array(
                words.totals(np.log10(counts + 1))
                + np.log10(end_count + 1)
                - lengths * np.log10(unigram_total)
            ),
            pa.array(
                words.totals(np.log10((counts + pseudo_count) / emission_totals[tags]))
            ),
            from_flat_bytes(flat_tags, np.append(0, np.cumsum(lengths))).cast(
                pa.string()
            ),
        ]

    return with_word_lookup(
        documents, text, split_words, join_vocabulary, build_tag_columns, _TAGS_SCHEMA
    )


def learn_transitions(
    tagged: DataFrame, classes: WordClasses, order: int = ORDER
) -> np.ndarray:
    """Estimate the smoothed probability of each class given the previous ``order - 1``, from all tagged n-grams."""
    shape = (len(classes.tokens),) * order
    if order < 1 or np.prod(shape, dtype=float) > 1 << 23:
        raise ValueError(
            f"{len(classes.tokens)} classes allow no table of n-grams of order {order}"
        )
    return _smooth_witten_bell(
        compute_histogram(
            tagged,
            "class_tags",
            lambda tags: _ngram_indices(*to_flat_bytes(tags), shape),
            shape,
        )
    )


def with_scores(tagged: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Add the ``log10_probability`` and per-token ``perplexity`` of each tagged text."""
    log_probs = np.log10(transitions)

    def score_transitions(tags: pa.Array) -> pa.Array:
        flat_tags, offsets = to_flat_bytes(tags)
        return pa.array(
            segment_sums(
                log_probs.take(_ngram_indices(flat_tags, offsets, log_probs.shape)),
                offsets,
            )
        )

    score = F.col("emission_log10") + apply_text_udf(
        "class_tags", lambda: score_transitions, "double"
    )
    perplexity = F.pow(10, -F.col("log10_probability") / F.col("n_tokens"))
    return tagged.withColumn("log10_probability", score).withColumn(
        "perplexity", perplexity
    )


def _ngram_indices(
    flat_tags: np.ndarray, offsets: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the flat index in ``shape`` of the n-gram ending at each tag. Texts are left-padded with end tokens."""
    lagged_tags = flat_tags
    indices = flat_tags.astype(np.int64)
    for lag in range(1, len(shape)):
        lagged_tags = np.roll(lagged_tags, 1)
        lagged_tags[offsets[:-1]] = END_TOKEN
        indices += lagged_tags * np.int64(shape[0] ** lag)
    return indices


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell interpolation: contexts with more distinct successors give the lower order more weight."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
