"""Shingling, b-bit MinHash signatures and locality-sensitive hashing (LSH) bucket keys."""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillworks.llm.words import as_list, mix64, split_words


class MinHash(NamedTuple):
    """MinHash scheme matching documents at ``min_percent`` Jaccard similarity over ``shingle_words``-word shingles.

    A signature stores 8 bits of each of ``chunks * chunk_length`` min-hashes. If two signatures differ in at most
    ``guaranteed_distance`` positions, then by the pigeonhole principle some chunk differs in at most
    ``chunk_errors``, and they share the bucket key that omits those positions. Pairs that share a key are verified on
    their full shingle sets unless their Hamming distance exceeds ``max_distance``. With the defaults, the false
    negative rate is about 1 in 70,000 at exactly 80% similarity and 1 in 25 million at 85%. A lower ``min_percent``
    requires more, shorter chunks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunks: int = 16
    chunk_length: int = 8
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def guaranteed_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def max_distance(self) -> int:
        """Hamming distance cutoff: five standard deviations above the mean for a pair at the similarity threshold."""
        mismatch_rate = 1 - self.min_percent / 100
        expected = self.length * mismatch_rate
        return max(
            self.guaranteed_distance,
            int(expected + 5 * (expected * (1 - mismatch_rate)) ** 0.5),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle width yields one shingle, and a text with no words yields none.
        """
        words = split_words(texts)
        width = self.shingle_words
        vocab_bytes = as_list(words.vocabulary.cast(pa.binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
        padded = np.insert(
            hashes.take(words.codes), np.repeat(words.offsets[1:], width - 1), 0
        )
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for position in range(width):
            shingles = (shingles ^ shingles >> 32) * 0x9E3779B97F4A7C15 + padded[
                position : position + len(shingles)
            ]
        starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
        counts = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
        return [
            _distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a signature of ``length`` bytes for each shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        seeds = (
            mix64(np.arange(1, 2 * self.length + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        min_hashes = np.zeros((len(sets), self.length), np.uint64)
        permuted = np.empty_like(values)
        for position, (multiplier, increment) in enumerate(seeds):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            min_hashes[sizes > 0, position] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's 64-bit bucket keys, one per chunk and set of ``chunk_errors`` omitted positions."""
        positions = np.arange(self.length, dtype=np.uint64) + 1
        terms = mix64(positions << 8 | signatures).reshape(
            len(signatures), self.chunks, self.chunk_length
        )
        subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        return np.hstack(
            [terms[:, :, list(subset)].sum(axis=2) for subset in subsets]
        ).view(np.int64)

    def are_close(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a row-wise mask of the signature pairs that share a bucket key and are within ``max_distance``."""
        mismatches = signatures != others
        is_close = np.count_nonzero(mismatches, axis=1) <= self.max_distance
        chunk_distances = (
            mismatches[is_close].reshape(-1, self.chunks, self.chunk_length).sum(axis=2)
        )
        is_close[is_close] = chunk_distances.min(axis=1) <= self.chunk_errors
        return is_close

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
