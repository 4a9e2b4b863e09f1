"""Tests comparing near-duplicate grouping to a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_document,
    make_documents_df,
    make_numbered_documents,
    prose,
    read_rows,
    reference_split_words,
)
from tests.support import collect_sorted_rows
from tillworks.llm.crowds import build_candidate_tiles
from tillworks.llm.hamming_join import assign_initial_cells
from tillworks.llm.minhash import MinHash
from tillworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillworks.llm.reports import document_duplicates
from tillworks.scratch import written


def reference_shingles(text, shingle_size):
    words = reference_split_words(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def are_similar(shingles, others):
    passes_length_filter = (
        0 < 4 * max(len(shingles), len(others)) <= 5 * min(len(shingles), len(others))
    )
    return passes_length_filter and 100 * (overlap := len(shingles & others)) >= 80 * (
        len(shingles) + len(others) - overlap
    )


def reference_duplicate_groups(rows, shingle_size):
    shingle_sets = [reference_shingles(text, shingle_size) for _, text, *_ in rows]
    groups = [{i} for i in range(len(rows))]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if are_similar(left_shingles, right_shingles):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(chunks=5, chunk_length=6, chunk_errors=2)]
)
def test_signatures_within_guaranteed_distance_share_lsh_key(scheme):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 256, (300, scheme.length), np.uint8)
    flip_order = rng.permuted(np.tile(np.arange(scheme.length), (300, 1)), axis=1)
    # Worst case: the mismatches are distributed evenly across the chunks.
    flip_order[0] = (
        np.arange(scheme.length).reshape(scheme.chunk_length, scheme.chunks).T.ravel()
    )
    near_signatures = signatures ^ (flip_order < scheme.guaranteed_distance)
    assert (scheme.keys(signatures) == scheme.keys(near_signatures)).any(axis=1).all()
    assert scheme.are_close(signatures, near_signatures).all()
    far_signature = signatures[:1] ^ (flip_order[:1] <= scheme.guaranteed_distance)
    assert not np.intersect1d(
        scheme.keys(signatures[:1]), scheme.keys(far_signature)
    ).size


def test_report_matches_all_pairs_reference(spark, corpus_dir):
    expected = reference_duplicate_groups(
        read_rows(corpus_dir, "documents", "doc_id", "text"), 4
    )
    assert (
        Counter(collect_sorted_rows(document_duplicates(spark, corpus_dir))) == expected
    )


def test_groups_stay_connected_when_split_across_many_cells(spark, as_if_large):
    rng = random.Random(5)
    base_text = prose(1, 150)
    passage = prose(2, 80)
    edit_chain = [prose(3, 150)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    unique_words = [f"n{i}" for i in range(105)]
    texts = [
        *(
            apply_random_edits(base_text, num_edits, rng)
            for num_edits in (1, 2, 3, 4)
            for _ in range(30)
        ),
        *(f"{apply_random_edits(base_text, 1, rng)} {passage}" for _ in range(30)),
        *(f"{passage} {prose(seed, rng.randint(5, 25))}" for seed in range(10, 50)),
        *[base_text] * 20,
        *edit_chain,
        # Threshold boundary: Jaccard similarity is exactly 80% for 80 vs. 100 shingles, and just below for 80 vs. 101.
        *(" ".join(unique_words[:num_words]) for num_words in (84, 104)),
        *(
            " ".join(unique_words[:num_words]).replace("n", "m")
            for num_words in (84, 105)
        ),
        *["Too short", "too\nSHORT ", "too short indeed", "", ""],
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, make_numbered_documents(texts), clashing=True),
        cell_nodes=8,
    )
    assert Counter(collect_sorted_rows(groups_df)) == reference_duplicate_groups(
        make_numbered_documents(texts), 5
    )


def test_long_texts_are_partitioned_into_more_cells(spark):
    nodes_df = spark.range(4000).selectExpr(
        "id AS node", "id % 2 AS key", "1 AS weight", "1 + key * 300000 AS n_shingles"
    )
    home_cells_df = assign_initial_cells(nodes_df, nodes_df, 200).where("at_home")
    assert collect_sorted_rows(
        home_cells_df.groupBy(home_cells_df.node % 2).agg(
            F.count("*"), F.count_distinct("cell")
        )
    ) == [
        (0, 2000, 10),
        (1, 2000, 190),
    ]


def test_candidate_tiles_cover_all_similar_pairs_and_prune_most_others(spark):
    rng = random.Random(7)
    base_words = prose(1, 150).split()
    lengths = rng.choices([120, 145, 150], [1, 1, 30], k=600)
    texts = [
        apply_random_edits(" ".join(base_words[:length]), rng.randint(0, 9), rng)
        for length in lengths
    ]
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    base_shingles = reference_shingles(" ".join(base_words), 5)
    labels = [
        600 if are_similar(shingles, base_shingles) else node
        for node, shingles in enumerate(shingle_sets)
    ]
    nodes_df = written(
        spark.createDataFrame(
            list(zip(range(600), labels, texts)), ["node", "label", "text"]
        )
    )
    tiles = defaultdict(lambda: ([], []))
    for tile, node, is_host in build_candidate_tiles(nodes_df, MinHash(), 16).collect():
        tiles[tile][is_host].append(node)
    candidate_pairs = {
        frozenset(pair) for sides in tiles.values() for pair in product(*sides)
    }
    cross_group_pairs = [
        (left, right)
        for left, right in combinations(range(600), 2)
        if labels[left] != labels[right]
    ]
    similar_pairs = {
        frozenset((left, right))
        for left, right in cross_group_pairs
        if are_similar(shingle_sets[left], shingle_sets[right])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(cross_group_pairs) / 20
    assert max(len(side) for sides in tiles.values() for side in sides) < 40


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b = prose(1, 200), prose(2, 200)
    rows = [
        *[make_document(4, text_a)] * 3,
        make_document(None, text_a),
        make_document(9, f"{text_a} more"),
        make_document(4, f"{text_a} else"),
    ]
    rows += [
        make_document(None, text_b),
        make_document(None, f"{text_b} more"),
        make_document(7, None),
        make_document(8, " "),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", *CONFLICTING_COLUMNS) == [
        (doc_id, *["mine"] * len(CONFLICTING_COLUMNS)) for doc_id in (4, 7, 8, None)
    ]
