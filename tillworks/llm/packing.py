"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Chunks are processed longest first, and each goes into the open sequence, of any length, with the tightest fit. If
none has enough space, a new sequence is opened at the length with the lowest cost per token that fits the chunk.
Finally, each sequence is shrunk to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import salt_for
from tillworks.llm.pieces import PieceModel
from tillworks.llm.token_counts import token_count
from tillworks.operators import weighted
from tillworks.operators.skew import find_hot_keys, salted_join
from tillworks.scratch import written

# Training cost per sequence, in tokens: a fixed overhead, a linear token cost and a quadratic attention cost.
SEQUENCE_COSTS = {
    length: 256 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "sequence_tokens", "sequence_offset")


def pack_texts(
    documents: DataFrame,
    model: PieceModel,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Run ``pack_documents`` on exact token counts plus one EOS token. Null or empty text has only the EOS token."""
    lengths = documents.select(
        F.col(doc_id).alias("doc_id"), (token_count(text, model) + 1).alias("n_tokens")
    )
    return pack_documents(lengths, costs=costs)


def pack_documents(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    tokens: str = "n_tokens",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_chunks: int = 10_000,
) -> DataFrame:
    """Pack all document tokens into sequences. ``costs`` maps each allowed sequence length to its cost.

    A document is split only if it exceeds the maximum length. Returns one row per chunk with ``doc_id``,
    ``doc_offset`` (index of its first token), ``n_tokens`` and its placement: ``sequence_id``, ``capacity``,
    ``sequence_tokens`` (tokens used) and ``sequence_offset``. Chunks are hash-partitioned into shards of about
    ``shard_chunks``, which are packed in parallel. Duplicate rows are packed once per occurrence, null ids are
    treated like any other, and ties are broken by ascending id. A document with a null, zero or negative length
    yields one row with a null placement.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length, length = dict(costs), max(costs), F.col("length")
    clamped_length = F.greatest(F.col(tokens).cast("bigint"), F.lit(0))
    # Number duplicate rows first so that they do not all hash to the same shard.
    collapsed = weighted.collapse_duplicates(
        documents.select(F.col(doc_id).alias("doc_id"), clamped_length.alias("length"))
    )
    lengths = written(weighted.expand_duplicates(collapsed, spread=True, number="copy"))
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))
    )
    chunk_size = F.least(length - F.col("doc_offset"), F.lit(max_length)).alias(
        "n_tokens"
    )
    chunks = lengths.withColumn("doc_offset", chunk_offsets).select(
        "doc_id", "doc_offset", chunk_size, "copy"
    )
    placements = chunks.drop("copy").withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, F.lit(None).cast("bigint"))
    )
    shard = salt_for(F.lit(max(chunks.count(), 1)), shard_chunks, *chunks.columns)

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("doc_offset", "ascending"),
            ]
        )
        bin_ids, offsets, loads, capacities = map(
            np.array, best_fit(rows["n_tokens"].to_pylist(), costs)
        )
        placement_arrays = [
            (rows["shard"][0].as_py() << 32) + bin_ids,
            capacities[bin_ids],
            loads[bin_ids],
            offsets,
        ]
        return pa.table(
            [*rows.columns[:3], *placement_arrays],
            [*rows.column_names[:3], *_PLACEMENT_COLUMNS],
        )

    shards = chunks.where("n_tokens > 0").withColumn("shard", shard).groupBy("shard")
    return shards.applyInArrow(pack_shard, placements.schema).unionByName(
        placements.where("n_tokens = 0")
    )


def fill_sequences(
    placements: DataFrame,
    encoded: DataFrame,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Convert the output of ``pack_texts`` to one row per sequence, with its unpadded ``token_ids``.

    ``doc_ids`` and ``starts`` mark the chunk boundaries for cross-document attention masking. Rows of ``encoded``
    that share an id, including null, must have the same tokens. Null token arrays are treated as empty.
    """
    tokens_with_eos = F.array_append(F.coalesce(token_ids, F.array()), end_id)
    documents = encoded.groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.first(tokens_with_eos).alias("whole")
    )
    joined = salted_join(
        placements,
        documents,
        ["doc_id"],
        find_hot_keys(placements, "doc_id"),
        null_safe=True,
    )
    chunk_tokens = F.slice("whole", F.col("doc_offset") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    chunks = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", chunk_tokens))
    )
    return joined.groupBy("sequence_id", "capacity").agg(
        F.flatten(chunks["tokens"]).alias("token_ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["sequence_offset"].alias("starts"),
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack items in input order. Return the bin id and offset of each item, and the load and capacity of each bin."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bin_ids, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        loads,
        [next(capacity for capacity in by_cost if capacity >= load) for load in loads],
    )
