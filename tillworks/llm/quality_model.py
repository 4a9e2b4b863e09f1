"""Document quality classifier using gradient-boosted trees on full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import apply_text_udf
from tillworks.llm.boosting import BoostingParams, BoostedTrees, fit_forest
from tillworks.llm.corpus import hash_to_unit_interval
from tillworks.llm.words import (
    to_flat_bytes,
    mix64,
    segment_ids,
    segment_sums,
    split_words,
)

MIN_SCORE = 0.7

# Character classes whose fraction of the text is used as a feature. Non-ASCII characters are counted by lead byte.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`|~{}[]",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "words_with_letters",
    "distinct_words",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
    "finished_lines",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 50_000,
    settings: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a classifier for ``label`` (0 or 1) on the statistics of at most ``max_training_rows`` labelled documents.

    Documents are sampled by a hash of the id. Null ids and labels are ignored, and multiple labels for one document
    are averaged. With no labelled documents, the model always predicts 0.5.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("target")
    ).dropna()
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Sample slightly more rows than needed so that the sort stays small regardless of table size.
    sampled_labels = valid_labels.where(
        hash_to_unit_interval("id")
        < 1.2 * max_training_rows / max(valid_labels.count(), 1)
    )
    targets = (
        sampled_labels.groupBy("id")
        .agg(F.avg("target").alias("target"))
        .orderBy(hash_to_unit_interval("id"))
        .limit(max_training_rows)
    )
    statistics = apply_text_udf(
        "text", lambda: _statistics_list_array, "array<double>"
    ).alias("statistics")
    examples = (
        texts.join(F.broadcast(targets), "id")
        .select("id", statistics, "target")
        .distinct()
    )
    sample = (
        examples.orderBy(hash_to_unit_interval("id", "statistics"))
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, sample["target"].to_numpy().clip(0, 1), settings)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Predict the probability of label 1 from the text alone. Null text is scored as an empty string."""
    return apply_text_udf(
        text,
        lambda: lambda texts: pa.array(model.probabilities(text_statistics(texts))),
        "double",
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Most are ratios, which are zero when the denominator is zero."""
    data, offsets = to_flat_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    num_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    features = {
        name: byte_counts[:, list(members)].sum(axis=1) / num_chars
        for name, members in _CHARACTER_CLASSES.items()
    }
    features |= _word_statistics(texts) | _line_statistics(texts)
    return np.column_stack([features[name] for name in STATISTICS])


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    text_ids = segment_ids(words.offsets)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    codes = words.codes.astype(np.uint64)
    within_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix64(mix64(codes[:-2] << 32 | codes[1:-1]) + codes[2:]) >> 20
    counts = {
        "mean_word_length": words.totals(lengths),
        "short_words": words.totals(lengths <= 3),
        "long_words": words.totals(lengths > 20),
        "words_with_letters": words.totals(has_letter),
        "distinct_words": words.per_text
        - _count_duplicates(codes, text_ids, len(texts)),
        "stuttered_words": np.bincount(
            text_ids[1:][is_consecutive_repeat], minlength=len(texts)
        ),
        "repeated_trigrams": _count_duplicates(
            trigrams[within_text], text_ids[2:][within_text], len(texts)
        ),
    }
    ratios = {
        name: count / np.maximum(words.per_text, 1) for name, count in counts.items()
    }
    return {"log_words": np.log1p(words.per_text), **ratios}


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    offsets = lines_by_text.offsets.to_numpy()
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    has_terminal_punctuation = pc.match_substring_regex(lines, r'[.?"]$').to_numpy(
        zero_copy_only=False
    )
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    num_lines = np.maximum(segment_sums(is_nonempty, offsets), 1)
    return {
        "repeated_lines": _count_duplicates(
            codes[is_nonempty], segment_ids(offsets)[is_nonempty], len(texts)
        )
        / num_lines,
        "finished_lines": segment_sums(has_terminal_punctuation, offsets) / num_lines,
    }


def _count_duplicates(
    values: np.ndarray, text_ids: np.ndarray, texts: int
) -> np.ndarray:
    """Count duplicate ``values`` per text, excluding first occurrences. Values must fit in 44 bits."""
    keys = np.sort(text_ids.astype(np.uint64) << 44 | values)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 44).astype(np.intp), minlength=texts
    )


def _statistics_list_array(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS), text_statistics(texts).ravel()
    )
