"""Helpers for running vectorised code over texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 64


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode ``text``."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and length of each run of equal values."""
    if not len(values):
        return []
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return list(zip(starts.tolist(), np.diff(starts, append=len(values)).tolist()))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Return ``(start, length)`` slices of whole texts. Only its last text can push a slice over ``limit`` bytes."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    return find_runs((np.cumsum(sizes) - sizes) // limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of their ``text`` column."""
    for batch in batches:
        for start, length in text_slices(batch[text], limit):
            yield batch.slice(start, length)


def apply_text_udf(
    text: Column | str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a vectorised function to ``text`` as an Arrow UDF. Nulls are passed as empty strings.

    ``func_factory`` creates the function once per task, so it can build lookup tables or keep a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for start, length in text_slices(texts):
                yield func(texts.slice(start, length))

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter that reads its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_utf8(text))


def compute_histogram(
    df: DataFrame,
    text: str,
    to_bin_indices: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices from ``to_bin_indices`` over all texts. ``shape`` bounds what the driver collects."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in split_batches(batches, text):
            np.add.at(counts, to_bin_indices(batch[text]), 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "count": counts[nonzero]})

    partial_counts = df.select(text).mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    histogram = np.zeros(shape)
    histogram.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return histogram


def map_batched_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the numeric ``key``. Group size must be bounded.

    Unlike ``applyInArrow``, each call processes many groups, which cuts overhead when most have two or three rows.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_group_start, _ = find_runs(table[key].to_numpy())[-1]
            buffered = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield from func(table.slice(0, last_group_start)).to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
