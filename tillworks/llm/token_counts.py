"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a text can change how its end is tokenized, so a prefix's token count cannot be derived from the encoding
of the full text. ``prefix_token_counts`` stores the count for every prefix. Truncation and token budget queries then
run on that column with built-in functions, without calling the tokenizer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.batches import apply_text_udf
from tillworks.llm.pieces import SPACE_MARK, PieceModel, Segmenter
from tillworks.llm.words import EncodedWords, as_list, segment_sums

_UTF8_LIMITS = (0x7F, 0x7FF, 0xFFFF)
_CACHE_BYTES = 64 << 20
_CACHE_BYTES_PER_WORD = 140


def prefix_token_counts(text: Column | str, model: PieceModel) -> Column:
    """Return an array whose element ``i`` is the token count of the first ``i`` characters, encoded independently.

    The array has one more element than the text has characters, and is ``[0]`` for empty or null text. BOS and EOS
    tokens are not counted.
    """
    pieces = model.pieces
    return apply_text_udf(text, lambda: _PrefixCounter(pieces).tables, "array<int>")


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Return only the total token count, equal to the last element of ``prefix_token_counts``."""
    pieces = model.pieces
    return apply_text_udf(text, lambda: _PrefixCounter(pieces).totals, "bigint")


def tokens_in_prefix(counts: Column, n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text by default."""
    text_length = F.size(counts) - 1
    prefix_length = (
        text_length
        if n_chars is None
        else F.greatest(F.least(F.lit(n_chars), text_length), F.lit(0))
    )
    return F.get(counts, prefix_length.cast("int")).cast("bigint")


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null for a negative budget.

    Counts are not monotonic, which rules out binary search: one more character can complete a piece and lower them.
    """
    valid_lengths = F.transform(
        counts, lambda count, n_chars: F.when(count <= budget, n_chars)
    )
    return (
        F.when(tokens_in_prefix(counts) <= budget, F.size(counts) - 1)
        .otherwise(F.array_max(valid_lengths))
        .cast("bigint")
    )


def truncate_to_token_budget(
    text: Column | str, counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens, given its prefix ``counts``."""
    return F.left(text, longest_prefix_within(counts, budget).cast("int"))


class _PrefixCounter:
    """Computes prefix token counts once per distinct word and stores them in a size-bounded cache."""

    def __init__(self, pieces: pa.Table) -> None:
        self._segmenter = Segmenter(pieces)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def totals(self, texts: pa.Array) -> pa.Array:
        words = self._segmenter.words(texts)
        return pa.array(words.totals(segment_sums(*self._steps(words))))

    def tables(self, texts: pa.Array) -> pa.Array:
        words = self._segmenter.words(texts)
        deltas, offsets = self._steps(words)
        running_counts = np.cumsum(
            pa.LargeListArray.from_arrays(offsets, deltas)
            .take(words.codes)
            .flatten()
            .to_numpy()
        )
        totals = words.totals(segment_sums(deltas, offsets))
        text_lengths = words.totals(np.diff(offsets))
        running_counts -= np.repeat(np.cumsum(totals) - totals, text_lengths)
        # Element 0 reuses the slot of the leading space. Empty texts have no such slot, so insert one.
        counts = np.insert(
            running_counts.astype(np.int32),
            (np.cumsum(text_lengths) - text_lengths)[text_lengths == 0],
            0,
        )
        starts = np.append(0, np.cumsum(np.maximum(text_lengths, 1)))
        counts[starts[:-1]] = 0
        return pa.ListArray.from_arrays(starts, counts)

    def _steps(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each character in the vocabulary, and the word offsets."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        vocabulary = as_list(words.vocabulary)
        self._learn([word for word in vocabulary if word not in cache])
        deltas = np.frombuffer(b"".join(map(cache.__getitem__, vocabulary)), np.int32)
        return deltas, np.append(
            0, np.cumsum(pc.utf8_length(words.vocabulary).to_numpy())
        )

    def _learn(self, words: list[str]) -> None:
        """Compute and cache the token count deltas for ``words``.

        A prefix has one more token than the prefix before its last piece. Words never contain ``SPACE_MARK``, so it
        is a safe separator.
        """
        joined = SPACE_MARK + SPACE_MARK.join(words)
        piece_lengths = np.array(self._segmenter.last_piece_lengths(joined), np.int32)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        in_word = code_points != ord(SPACE_MARK)
        byte_lengths = 1 + np.searchsorted(_UTF8_LIMITS, code_points)
        counts = (np.where(piece_lengths > 0, 1, byte_lengths) * in_word).astype(
            np.int32
        )
        backpointers = np.arange(len(joined)) - np.maximum(piece_lengths, 1) * in_word
        while in_word[backpointers].any():
            counts = counts + counts[backpointers]
            backpointers = backpointers[backpointers]
        deltas = np.diff(counts).tobytes()
        for word, start in zip(words, np.flatnonzero(~in_word).tolist()):
            self._known[word] = deltas[4 * start : 4 * (start + len(word))]
        self._known_bytes += _CACHE_BYTES_PER_WORD * len(words) + len(deltas)
