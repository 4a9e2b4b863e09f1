"""Tests that sequence packing places each token exactly once, respects capacity, and achieves high utilization."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    prose,
    read_rows,
)
from tests.support import collect_sorted_rows
from tillworks.llm import lattice
from tillworks.llm.packing import (
    SEQUENCE_COSTS,
    best_fit,
    fill_sequences,
    pack_documents,
    pack_texts,
)
from tillworks.llm.reports import packed_sequences

SCHEMA = "doc_id bigint, n_tokens bigint"


def assert_valid_packing(placements, lengths, costs):
    """Assert that the placements form a valid packing and return the fraction of capacity used."""
    max_capacity = max(costs)
    sequences = defaultdict(list)
    chunks = [
        (doc_id, start, min(size - start, max_capacity))
        for doc_id, size in lengths
        for start in range(0, size, max_capacity)
    ]
    assert Counter(row[:3] for row in placements) == Counter(chunks)
    for row in sorted(placements, key=lambda row: row.sequence_offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_tokens = accumulate((row.n_tokens for row in rows), initial=0)
        assert [row.sequence_offset for row in rows] == offsets
        assert {(row.sequence_tokens, row.capacity) for row in rows} == {
            (total_tokens, min(c for c in costs if c >= total_tokens))
        }
    return sum(size for _, size in lengths) / max(
        sum(rows[0].capacity for rows in sequences.values()), 1
    )


def test_best_fit_matches_hand_computed_packing():
    # Capacity 8 has the lowest cost per token. The size-3 item best fits the size-16 bin, and the last bin shrinks to 4.
    bins, offsets, loads, capacities = best_fit([13, 6, 4, 3, 2], {4: 5, 8: 8, 16: 20})
    assert (bins, offsets) == ([0, 1, 2, 0, 1], [0, 0, 0, 13, 6])
    assert (loads, capacities) == ([16, 8, 4], [16, 8, 4])


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_linear_scan_of_open_bins(seed):
    rng = random.Random(seed)
    costs = {
        capacity: capacity * rng.uniform(0.8, 1.2) for capacity in (10, 25, 40, 64)
    }
    sizes = sorted((rng.randint(1, 64) for _ in range(200)), reverse=True)
    free_space = []
    expected = []
    for size in sizes:
        if all(free < size for free in free_space):
            free_space.append(
                min(
                    (c for c in costs if c >= size),
                    key=lambda capacity: costs[capacity] / capacity,
                )
            )
        expected.append(
            min(
                (free, bin_index)
                for bin_index, free in enumerate(free_space)
                if free >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert best_fit(sizes, costs)[0] == expected


def test_sharded_packing_has_high_utilization_and_is_independent_of_partitioning(spark):
    rng = random.Random(6)
    lengths = [(doc_id, int(rng.lognormvariate(6, 1.2)) + 1) for doc_id in range(3000)]
    lengths_df = spark.createDataFrame(lengths, SCHEMA).selectExpr(
        "*", "'mine' AS shard", "-1 AS length"
    )
    placements = pack_documents(lengths_df, shard_chunks=500).collect()
    assert assert_valid_packing(placements, lengths, SEQUENCE_COSTS) > 0.99
    assert sorted(placements) == sorted(
        pack_documents(lengths_df.repartition(3), shard_chunks=500).collect()
    )


def test_duplicate_rows_do_not_skew_shards(spark, as_if_large):
    lengths_df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "bigint(NULL) AS doc_id", "700L AS n_tokens"
    )
    placements = pack_documents(lengths_df, shard_chunks=100).collect()
    assert_valid_packing(placements, [(None, 700)] * 1600, SEQUENCE_COSTS)
    assert max(Counter(row.sequence_id >> 32 for row in placements).values()) < 200


def test_documents_without_tokens_have_null_placement(spark):
    lengths_df = spark.createDataFrame([(1, None), (2, 0), (3, -4)], SCHEMA)
    assert collect_sorted_rows(pack_documents(lengths_df)) == [
        (doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(lengths_df, costs={})


def test_packs_untruncated_documents_with_eos_token(spark, corpus_dir, library):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    lengths = [(doc_id, len(library.encode(text or "")) + 1) for doc_id, text in docs]
    assert_valid_packing(
        packed_sequences(spark, corpus_dir).collect(), lengths, SEQUENCE_COSTS
    )


def test_filled_sequences_contain_every_document_chunk(spark, model, library):
    rows = make_numbered_documents(
        [None, "", *(prose(seed, seed) for seed in range(1, 20))]
    )
    rows += [rows[5], make_document(None, "no id")]
    docs_df = make_documents_df(spark, rows, clashing=True)
    eos_id = library.eos_id()
    placements_df = pack_texts(docs_df, model, costs={8: 10, 32: 32})
    sequences = fill_sequences(
        placements_df, lattice.encode(docs_df, model), eos_id
    ).collect()
    actual_chunks = [
        (doc_id, tuple(row.token_ids[start:stop]))
        for row in sequences
        for doc_id, start, stop in zip(row.doc_ids, row.starts, [*row.starts[1:], None])
    ]
    tokenized_docs = [
        (doc_id, (*library.encode(text or ""), eos_id)) for doc_id, text, *_ in rows
    ]
    expected_chunks = [
        (doc_id, ids[start : start + 32])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 32)
    ]
    assert Counter(actual_chunks) == Counter(expected_chunks)
    assert all(len(row.token_ids) <= row.capacity for row in sequences)
