"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1/-1 bits. Each bit has a binary naive Bayes classifier over hashed byte
n-grams of words, which separates the positive languages from the negative ones. A text is assigned the language
with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010): each bit's loss is
weighted by its classifier's accuracy on that language.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import sanitize_utf8, split_batches, apply_text_udf
from tillworks.llm.corpus import hash_to_unit_interval
from tillworks.llm.words import to_flat_bytes, segment_sums, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = (2, 3, 4)
_UNSEEN_SHARE = 0.01
_SHRINKAGE_NGRAMS = 12
_TYPICAL_MARGIN = 6.0


class LanguageModel(NamedTuple):
    """A language classifier. ``codes`` and ``reliability`` are (languages, bits); ``weights`` is (buckets, bits)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each classifier's mean n-gram score, shrunk for short texts, and a mask of texts with a letter."""
        words = split_words(texts)
        buckets, offsets = _ngram_buckets(words.vocabulary)
        word_scores = segment_sums(
            sum(self.weights.take(bucket_ids, axis=0) for bucket_ids in buckets),
            offsets,
        )
        ngram_counts = words.totals(
            segment_sums((buckets < _BUCKETS).sum(axis=0), offsets)
        )
        return (
            words.totals(word_scores) / (ngram_counts + _SHRINKAGE_NGRAMS)[:, None],
            ngram_counts > 0,
        )

    def beliefs(self, margins: np.ndarray) -> np.ndarray:
        """Return language scores per text: a softmax over the codewords' negative weighted logistic losses."""
        loss_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        distances = sum(
            np.logaddexp(0, -sign * margins) @ (loss_weights * (self.codes == sign)).T
            for sign in (1, -1)
        )
        exp_scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to seven languages, otherwise the best separated of 100 random codes."""
    if n_languages <= 7:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_codes = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = [rng.permuted(balanced_codes, axis=0) for _ in range(100)]
    return min(candidates, key=lambda codes: np.triu(codes @ codes.T + n_bits, 1).max())


def train_language_model(
    documents: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = 20_000,
) -> LanguageModel:
    """Train on up to roughly ``rows_per_language`` documents per language, sampled by a hash of the text.

    Ignores rows with a null language and languages whose texts contain no letters. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` labels, to bound the model size.
    """
    labelled = documents.select(
        F.col(language).alias("lang"), F.col(text).alias("text")
    ).where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"the column {language} holds more than {MAX_LANGUAGES} languages"
        )
    fractions = F.create_map(
        *(
            F.lit(part)
            for name, size in sizes
            for part in (name, rows_per_language / size)
        )
    )
    is_sampled = (
        hash_to_unit_interval("text")
        < fractions.cast("map<string, double>")[F.col("lang")]
    )
    sample = labelled.where(is_sampled).withColumn("text", sanitize_utf8("text"))

    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    codes = generate_codewords(len(languages))
    model = LanguageModel(
        languages, codes, _compute_bit_weights(counts, codes), np.ones(codes.shape)
    )
    return (
        model._replace(reliability=_estimate_bit_reliability(sample, model))
        if len(languages) > 1
        else model
    )


def identify_language(
    text: Column | str, model: LanguageModel, min_score_gap: float = 0.5
) -> Column:
    """Return a struct with the predicted ``lang`` of the full text, its ``score`` in [0, 1] and an ``ambiguous`` flag.

    A text is ambiguous if the top two scores differ by less than ``min_score_gap``; ties are broken alphabetically.
    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and is
    flagged as ambiguous.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(labels) + 1))
        if model.languages:
            margins, has_letter = model.margins(texts)
            scores[has_letter, :-2] = model.beliefs(margins[has_letter])
        second, best = np.sort(scores)[:, -2:].T
        predicted = labels.take(
            np.where(best > 0, scores.argmax(axis=1), len(model.languages))
        )
        return pa.StructArray.from_arrays(
            [predicted, best, (best - second < min_score_gap) | (best == 0)], fields
        )

    fields = ["lang", "score", "ambiguous"]
    return apply_text_udf(
        text, lambda: predict, "struct<lang string, score double, ambiguous boolean>"
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram order and byte position in the words' letters, plus the word offsets.

    Words are padded with a space on each side. N-grams that cross a word boundary go to a final sentinel bucket.
    """
    letters = pc.ascii_trim(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", " "), " "
    )
    padding = pc.if_else(pc.equal(letters, ""), "", " ")
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(padding, letters, padding, "")
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,))
    # Shifting drops the bytes beyond the n-gram order; the odd multiplier then mixes the rest into the top bits.
    hashed = [
        (windows << 8 * (4 - order) >> 8 * (4 - order)) * 0x9E3779B1
        >> 32 - _BUCKET_BITS
        for order in _NGRAM_ORDERS
    ]
    return (
        np.where(remaining_bytes >= np.array(_NGRAM_ORDERS)[:, None], hashed, _BUCKETS),
        offsets,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            buckets, offsets = _ngram_buckets(words.vocabulary)
            occurrences = np.repeat(words.frequencies().astype(float), np.diff(offsets))
            for bucket_ids in buckets:
                counts[language.as_py()] += np.bincount(
                    bucket_ids, occurrences, _BUCKETS + 1
                )[:_BUCKETS]
    for name, bucket_counts in counts.items():
        if len(nonzero := np.flatnonzero(bucket_counts)):
            yield pa.record_batch(
                {
                    "lang": pa.repeat(name, len(nonzero)),
                    "bucket": nonzero,
                    "count": bucket_counts[nonzero],
                }
            )


def _compute_bit_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute per-bucket log odds between each bit's positive and negative classes, weighting languages equally.

    Each classifier is then centred between the closest positive and negative languages, and scaled so that a typical
    text in those languages has the same margin for every bit.
    """
    weights = np.zeros((_BUCKETS + 1, codes.shape[1]), np.float32)
    if len(counts) > 1:
        probs = (1 - _UNSEEN_SHARE) * counts / counts.sum(
            axis=1, keepdims=True
        ) + _UNSEEN_SHARE / _BUCKETS
        for bit, is_positive in enumerate(codes.T > 0):
            log_odds = np.log(
                probs[is_positive].mean(axis=0) / probs[~is_positive].mean(axis=0)
            )
            min_positive = (probs[is_positive] @ log_odds).min()
            max_negative = (probs[~is_positive] @ log_odds).max()
            centred = np.where(
                counts.any(axis=0), log_odds - (min_positive + max_negative) / 2, 0
            )
            weights[:-1, bit] = (
                centred * 2 * _TYPICAL_MARGIN / max(min_positive - max_negative, 1)
            )
    return weights


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit classifier's training accuracy per language, with add-one smoothing."""

    def predict_signs(texts: pa.Array) -> pa.Array:
        margins, _ = model.margins(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * margins.shape[1], np.sign(margins).ravel()
        )

    predictions = sample.select(
        "lang",
        apply_text_udf("text", lambda: predict_signs, "array<double>").alias("signs"),
    )
    sign_counts = (
        predictions.select("lang", F.posexplode("signs").alias("bit", "sign"))
        .groupBy("lang", "bit", "sign")
        .count()
    )
    correct = np.ones(model.codes.shape)
    total = np.full(model.codes.shape, 2.0)
    for name, bit, sign, count in sign_counts.where("sign != 0").collect():
        index = model.languages.index(name), bit
        total[index] += count
        correct[index] += count * (sign == model.codes[index])
    return correct / total
