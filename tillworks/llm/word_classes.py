"""Assigning every word of a corpus to a class by exchange clustering.

A move changes the gains of the next one, but only a frequent word is heavy enough for that to matter. So the
clustering has two steps, both on counts over all documents:

1. The most frequent words, and the endings of all others, are exchanged one at a time on their bigram table.
2. Every other word starts in the class of its ending. All of them are then exchanged at once, across the cluster,
   each by the classes of its own neighbours. The table of words is never collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import sanitize_utf8, split_batches, compute_histogram
from tillworks.llm.exchange import (
    count_class_bigrams,
    exchange_classes,
    neighbour_gains,
)
from tillworks.llm.words import (
    EncodedWords,
    to_flat_bytes,
    from_flat_bytes,
    segment_ids,
    split_words,
)
from tillworks.scratch import written

END_TOKEN = 0
MAX_CLASSES = 128
_SUFFIX_LENGTH = 3
_COUNT_BATCH_BYTES = 8 << 20
_NEIGHBOUR_DTYPE = np.dtype([("kind", "u1"), ("count", "<u4")])


class ClusterUnits(NamedTuple):
    """What step 1 clusters: the end token, then ``words``, then ``endings``, and last the words of any other ending."""

    words: pa.Array
    endings: pa.Array

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        by_ending = pc.index_in(
            pc.utf8_slice_codeunits(vocabulary, -_SUFFIX_LENGTH), self.endings
        )
        tied = pc.add(by_ending.fill_null(len(self.endings)), len(self.words))
        return 1 + pc.coalesce(pc.index_in(vocabulary, self.words), tied).to_numpy()


class UnitClasses(NamedTuple):
    """The outcome of step 1: the class ``assigned`` to each unit, and how often each class follows each."""

    units: ClusterUnits
    assigned: np.ndarray
    pairs: np.ndarray

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        return self.assigned[self.units.of(vocabulary)]


class WordClasses(NamedTuple):
    """``vocabulary`` has the ``count`` and ``class`` of every ``word``; a word never seen takes the ``fallback``.

    ``tokens`` and ``types`` count the words of each class. The class ``END`` has a token per text, and no word.
    """

    vocabulary: DataFrame
    fallback: UnitClasses
    tokens: np.ndarray
    types: np.ndarray


def cluster_words(
    documents: DataFrame,
    *,
    text: str = "text",
    classes: int = 48,
    frequent_words: int = 1500,
    endings: int = 500,
    sweeps: int = 6,
    min_count: int = 3,
) -> WordClasses:
    """Count and classify all words, lowered from A to Z and split at ASCII white space. A null text is an empty one.

    ``frequent_words`` and ``endings`` are the numbers of units, ties going to the alphabetically first; the square of
    their sum bounds what is collected. A word seen fewer than ``min_count`` times has too few neighbours to judge it
    by, and stays with its ending.
    """
    if not 2 <= classes <= MAX_CLASSES:
        raise ValueError(
            f"there can be 2 to {MAX_CLASSES} classes, of which the end token takes one"
        )
    texts = documents.select(sanitize_utf8(text).alias("text"))
    units = _choose_units(texts, frequent_words, endings)
    bigrams = _count_unit_bigrams(texts, units)
    assigned = exchange_classes(bigrams, classes, sweeps)
    start = UnitClasses(
        units, assigned, count_class_bigrams(bigrams, assigned, classes)
    )

    vocabulary = written(
        _reassign_word_classes(_count_neighbours(texts, start), start, min_count)
    )
    tokens, types = np.zeros((2, classes), np.int64)
    for number, *sizes in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        tokens[number], types[number] = sizes
    tokens[END_TOKEN] = bigrams[END_TOKEN].sum()
    return WordClasses(vocabulary, start, tokens, types)


def _choose_units(texts: DataFrame, frequent_words: int, endings: int) -> ClusterUnits:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, limit=_COUNT_BATCH_BYTES):
            words = split_words(rows["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": words.frequencies()}
            )

    counted = texts.mapInArrow(count, "word string, count bigint")
    counts = written(counted.groupBy("word").agg(F.sum("count").alias("count")))
    frequent = (
        counts.orderBy(F.desc("count"), "word")
        .limit(frequent_words)
        .select("word")
        .toArrow()
    )
    others = counts.join(
        F.broadcast(texts.sparkSession.createDataFrame(frequent)), "word", "anti"
    )
    sizes = others.groupBy(F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending")).agg(
        F.sum("count").alias("count")
    )
    tied = sizes.orderBy(F.desc("count"), "ending").limit(endings).toArrow()
    return ClusterUnits(
        frequent["word"].combine_chunks(), tied["ending"].combine_chunks()
    )


def _count_unit_bigrams(texts: DataFrame, units: ClusterUnits) -> np.ndarray:
    """How often each unit is followed by each unit."""

    def cells(some: pa.Array) -> np.ndarray:
        words = split_words(some)
        stream = _labels_with_end_tokens(words, units.of(words.vocabulary))
        return stream[:-1] * units.size + stream[1:]

    return compute_histogram(texts, "text", cells, (units.size, units.size))


def _labels_with_end_tokens(words: EncodedWords, labels: np.ndarray) -> np.ndarray:
    """The label of every word in a row, with ``END`` before, between and after the texts."""
    return np.insert(labels.take(words.codes), words.offsets, END_TOKEN)


def _count_neighbours(texts: DataFrame, start: UnitClasses) -> DataFrame:
    """Partial counts of each word's neighbours. Their kinds are the classes before it, and then those after it."""
    classes = len(start.pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, limit=_COUNT_BATCH_BYTES):
            words = split_words(rows["text"])
            stream = _labels_with_end_tokens(
                words, start.of(words.vocabulary).astype(np.uint8)
            )
            before = np.arange(len(words.codes)) + segment_ids(words.offsets)
            own = words.codes.astype(np.int64) << 8
            seen = np.concatenate(
                [own | stream[before], own | stream[before + 2] + classes]
            )
            cells, counts = np.unique(seen, return_counts=True)
            entries = np.rec.fromarrays([cells & 0xFF, counts], dtype=_NEIGHBOUR_DTYPE)
            offsets = (
                np.searchsorted(cells >> 8, np.arange(len(words.vocabulary) + 1))
                * _NEIGHBOUR_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "word": words.vocabulary,
                    "neighbours": from_flat_bytes(entries, offsets),
                }
            )

    return texts.mapInArrow(count, "word string, neighbours binary")


def _reassign_word_classes(
    neighbours: DataFrame, start: UnitClasses, min_count: int
) -> DataFrame:
    """Move every word that is no unit of its own to the class where the likelihood gains most; on a tie it stays."""
    weights = neighbour_gains(start.pairs)

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seen in _merge_neighbour_counts(batches, len(weights)):
            counts = seen.sum(axis=1).astype(np.int64) // 2
            units = start.units.of(words)
            chosen = start.assigned[units]
            free = np.flatnonzero(
                (counts >= min_count) & (units > len(start.units.words))
            )
            gains = (seen[free] @ weights)[:, 1:]
            moves = gains.max(axis=1) > gains[np.arange(len(free)), chosen[free] - 1]
            chosen[free[moves]] = 1 + gains[moves].argmax(axis=1)
            yield pa.record_batch(
                {"word": words, "count": counts, "class": chosen.astype(np.int8)}
            )

    in_order = neighbours.repartition("word").sortWithinPartitions("word")
    return in_order.mapInArrow(exchange, "word string, count bigint, class tinyint")


def _merge_neighbour_counts(
    batches: Iterator[pa.RecordBatch], kinds: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words with a row of neighbour counts each, from partial counts sorted by word, however many a word has."""
    open_word = pa.array([], pa.string())
    open_row = np.zeros((0, kinds))
    for batch in batches:
        encoded = pa.concat_arrays([open_word, batch["word"]]).dictionary_encode()
        words = encoded.dictionary
        numbers = encoded.indices.to_numpy()[len(open_word) :]
        data, offsets = to_flat_bytes(batch["neighbours"])
        entries = data.view(_NEIGHBOUR_DTYPE)
        cells = (
            np.repeat(numbers, np.diff(offsets) // _NEIGHBOUR_DTYPE.itemsize) * kinds
            + entries["kind"]
        )
        seen = np.bincount(cells, entries["count"], len(words) * kinds).reshape(
            -1, kinds
        )
        seen[: len(open_row)] += open_row
        yield words[:-1], seen[:-1]
        open_word, open_row = words[-1:], seen[-1:]
    yield open_word, open_row
