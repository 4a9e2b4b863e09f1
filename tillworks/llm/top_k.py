"""Exact top-k inner-product search by histogram selection.

Queries and candidates are partitioned into blocks, and each task scores one pair of blocks as a matrix product. The
score matrix is never stored or shuffled. Instead, each pass aggregates a histogram per query over the range known to
contain its k-th score and narrows that range to one bin. A final pass returns only rows at or above the k-th score.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.scratch import written

_MAX_SCORES_PER_TILE = 1 << 20
_FLOAT_EXACT_INT_LIMIT = 2**52
_NO_SCORE = np.iinfo(np.int64).min
_L2_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"


class _ScoreTile(NamedTuple):
    """A batch of queries, a block of candidate ids in ascending order, and their pairwise scores."""

    queries: pa.Table
    ids: np.ndarray
    scores: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "vector",
    bits_per_pass: int = 8,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates for each query row as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ids and components must be integers. Ties go to the smaller id, and candidates with the query's id are excluded.
    Rows with a null id, vector or component are ignored, duplicate rows count separately, and shorter vectors are
    zero-padded. Raises ``ValueError`` if the vectors are large enough that a score could exceed 2**60.
    """
    if min(k, bits_per_pass) < 1:
        raise ValueError("k and bits_per_pass must be at least 1")
    (indexed_queries, n_queries, max_query_norm), (
        indexed_candidates,
        n_candidates,
        max_candidate_norm,
    ) = (_index_vectors(df, vec_id, vector) for df in (queries, candidates))
    score_bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
    if score_bound > 2**60:
        raise ValueError("the vectors are too large for exact 64-bit inner products")
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(count / block_rows)) for count in (n_queries, n_candidates)
    )
    dtype = np.float64 if score_bound < _FLOAT_EXACT_INT_LIMIT else np.int64

    def map_tiles(
        state_df: DataFrame, tile_fn: Callable[[_ScoreTile], pa.Table], schema: str
    ) -> DataFrame:
        def process_block_pair(
            query_block: pa.Table, candidate_block: pa.Table
        ) -> pa.Table:
            return pa.concat_tables(
                map(tile_fn, _score_tiles(query_block, candidate_block, dtype))
            )

        left = _assign_block_pairs(
            state_df, "query_block", n_query_blocks, "block", n_candidate_blocks
        ).groupBy("query_block", "block")
        right = _assign_block_pairs(
            indexed_candidates,
            "block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        ).groupBy("query_block", "block")
        return left.cogroup(right).applyInArrow(process_block_pair, schema)

    # Invariant: a query's k-th score is the ``needed``-th highest score in the range [low, low + width).
    state_df = indexed_queries.withColumns(
        {"low": F.lit(-score_bound).cast("bigint"), "needed": F.lit(k)}
    )
    width = 1 << (2 * score_bound).bit_length()
    while width > 1:
        bin_width = max(1, width >> bits_per_pass)
        counts_df = map_tiles(
            state_df,
            _make_histogram_fn(width, bin_width),
            "row bigint, bin bigint, count bigint",
        )
        state_df, width = (
            written(_narrow_score_range(state_df, counts_df, bin_width)),
            bin_width,
        )

    top_candidates_df = map_tiles(
        state_df,
        _select_top_candidates,
        "row bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _index_vectors(
    df: DataFrame, vec_id: str, vector: str
) -> tuple[DataFrame, int, float]:
    """Return the valid rows with a unique ``row`` id, along with their count and maximum L2 norm."""
    valid_df = df.select(
        F.col(vec_id).cast("bigint").alias("id"),
        F.col(vector).cast("array<bigint>").alias("vector"),
    )
    valid_df = valid_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    indexed_df = written(valid_df.withColumn("row", F.monotonically_increasing_id()))
    count, max_norm = indexed_df.selectExpr(
        "count(*)", f"coalesce(max({_L2_NORM_SQL}), 0)"
    ).first()
    return indexed_df, count, max_norm


def _assign_block_pairs(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it for every block on the other side."""
    df = df.withColumn(
        block_col, F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int")
    )
    return df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _score_tiles(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[_ScoreTile]:
    """Score queries in batches. Always yields at least one tile, which may be empty."""
    candidates = candidates.sort_by("id")
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, candidates)
    )
    candidate_ids = candidates["id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"], n_dims, dtype)
    batch_size = max(1, _MAX_SCORES_PER_TILE // max(len(candidate_ids), 1))
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (
            _to_matrix(batch["vector"], n_dims, dtype) @ candidate_matrix.T
        ).astype(np.int64)
        scores[batch["id"].to_numpy()[:, None] == candidate_ids] = _NO_SCORE
        yield _ScoreTile(batch, candidate_ids, scores)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _make_histogram_fn(width: int, bin_width: int) -> Callable[[_ScoreTile], pa.Table]:
    """Return a function that counts each query's scores per bin.

    Bins with at least ``needed`` higher scores in the same tile cannot affect the result and are pruned before the
    shuffle.
    """
    n_bins = width // bin_width

    def count_scores(tile: _ScoreTile) -> pa.Table:
        low, needed = (
            tile.queries[name].to_numpy()[:, None] for name in ("low", "needed")
        )
        in_range = (tile.scores >= low) & (tile.scores < low + width)
        flat_indices = np.where(
            in_range, (tile.scores - low) // bin_width, n_bins
        ) + np.arange(len(low))[:, None] * (n_bins + 1)
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(low) * (n_bins + 1)
        ).reshape(-1, n_bins + 1)[:, :n_bins]
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_indices, bin_indices = np.nonzero((counts > 0) & (n_higher < needed))
        return pa.table(
            {
                "row": tile.queries["row"].take(query_indices),
                "bin": bin_indices,
                "count": counts[query_indices, bin_indices],
            }
        )

    return count_scores


def _narrow_score_range(
    state_df: DataFrame, counts_df: DataFrame, bin_width: int
) -> DataFrame:
    """Narrow each query's range to the lowest bin containing a top-k score. Queries with no candidates are dropped."""
    higher_bins_window = (
        Window.partitionBy("row")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = counts_df.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    cumulative_df = totals_df.withColumn(
        "better", F.coalesce(F.sum("count").over(higher_bins_window), F.lit(0))
    )
    top_bins_df = cumulative_df.join(state_df.select("row", "needed"), "row").where(
        "better < needed"
    )
    lowest_bin_df = top_bins_df.groupBy("row").agg(
        F.min("bin").alias("bin"), F.max("better").alias("better")
    )
    updates = {
        "low": F.col("low") + F.col("bin") * bin_width,
        "needed": F.col("needed") - F.col("better"),
    }
    return (
        state_df.join(lowest_bin_df, "row").withColumns(updates).drop("bin", "better")
    )


def _select_top_candidates(tile: _ScoreTile) -> pa.Table:
    """Return all candidates above the k-th score, plus up to ``needed`` ties with the smallest ids."""
    kth_score, needed = (
        tile.queries[name].to_numpy()[:, None] for name in ("low", "needed")
    )
    is_tied = tile.scores == kth_score
    query_indices, candidate_indices = np.nonzero(
        (tile.scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= needed)
    )
    query_keys = tile.queries.select(["row", "id"]).take(query_indices)
    columns = [
        *query_keys.columns,
        tile.ids[candidate_indices],
        tile.scores[query_indices, candidate_indices],
    ]
    return pa.table(columns, ["row", "query_id", "vec_id", "score"])
