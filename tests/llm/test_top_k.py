"""Compare histogram-based top-k selection with a brute-force sort of all scores."""

import random

import duckdb
import pytest

from tests.support import collect_sorted_rows
from tillworks.llm.reports import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tillworks.llm.top_k import top_inner_products

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_report_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = conn.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert collect_sorted_rows(nearest_embeddings(spark, corpus_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("largest", "k", "bits"),
    [(0, 5, 8), (2, 7, 2), (9, 500, 8), (2**28, 3, 15)],
    ids=["zeros", "ties", "few", "huge"],
)
def test_top_k_matches_brute_force_across_blocks_and_passes(spark, largest, k, bits):
    rng = random.Random(largest)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(rng.choice([0, 2, 4, 4, 4]))]
        for _ in range(80)
    ]
    rows = list(enumerate([*vectors, *[[largest] * 4] * 40]))
    rows += rows[:4]
    candidates_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS score", "3 AS block"
    )
    result_df = top_inner_products(
        candidates_df.where("vec_id % 3 = 0"),
        candidates_df,
        k,
        bits_per_pass=bits,
        block_rows=25,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 3 == 0], rows, k
    )


def test_single_vector_has_no_neighbours_and_oversized_values_raise(spark):
    single_df, oversized_df = (
        spark.createDataFrame([(0, [value])], SCHEMA) for value in (3, 2**40)
    )
    assert collect_sorted_rows(top_inner_products(single_df, single_df, 2)) == []
    with pytest.raises(ValueError, match="too large"):
        top_inner_products(oversized_df, oversized_df, 2)
