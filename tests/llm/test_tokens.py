"""Prefix token counts and lattice encoding must match the SentencePiece library exactly."""

import random
import runpy
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillworks.llm import lattice
from tillworks.llm.pieces import load_model
from tillworks.llm.reports import document_token_counts, document_token_ids
from tillworks.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    token_count,
    tokens_in_prefix,
    truncate_to_token_budget,
)


@pytest.fixture(scope="module")
def awkward_texts(library):
    """Return edge-case texts, including randomly joined vocabulary pieces whose merges compete at every boundary."""
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id)
        for piece_id in range(259, library.get_piece_size())
    ]
    joined_pieces = [
        "".join(rng.choices(pieces[: rng.choice([60, 2000, None])], k=12))
        for _ in range(300)
    ]
    char_runs = [
        "".join(rng.choice(" -=ae\r.") * rng.randint(1, 35) for _ in range(4))
        for _ in range(100)
    ]
    return [*EDGE_CASE_TEXTS, *joined_pieces, *char_runs]


def test_prefix_token_counts_match_sentencepiece(spark, model, library, awkward_texts):
    counts_df = make_documents_df(spark, make_numbered_documents(awkward_texts)).select(
        "text", prefix_token_counts("text", model), token_count("text", model)
    )
    for text, counts, total in counts_df.fillna("").collect():
        assert counts == [
            len(library.encode(text[:end])) for end in range(len(text) + 1)
        ], text
        assert total == counts[-1]


def test_truncation_and_budget_lookups_use_precomputed_counts(spark, model, library):
    text = "The international 😀𝔘 understanding"
    expected_counts = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
    assert expected_counts != sorted(expected_counts)
    counts_df = make_documents_df(spark, make_numbered_documents([text])).select(
        prefix_token_counts("text", model).alias("counts")
    )
    queries_df = counts_df.selectExpr("*", "explode(sequence(-1, 40)) AS n")
    counts_col = F.col("counts")
    n_col = F.col("n")
    assert collect_sorted_rows(
        queries_df.select(
            n_col,
            tokens_in_prefix(counts_col, n_col),
            longest_prefix_within(counts_col, n_col),
        )
    ) == [
        (
            n,
            len(library.encode(text[: max(n, 0)])),
            max((i for i, c in enumerate(expected_counts) if c <= n), default=None),
        )
        for n in range(-1, 41)
    ]
    assert collect_sorted_rows(
        counts_df.select(truncate_to_token_budget(F.lit(text), counts_col, 2))
    ) == [("The international",)]


def test_report_counts_tokens_in_full_documents(spark, corpus_dir, library):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            num_tokens := len(library.encode(text or "")),
            num_tokens > 4096,
        )
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert Counter(
        row[:4] for row in document_token_counts(spark, corpus_dir).collect()
    ) == Counter(expected)


def test_lattice_matches_sentencepiece_with_minimum_block_size(
    spark, model, library, awkward_texts
):
    texts = [*awkward_texts, prose(2, 300).replace(" ", ""), " " * 700]
    input_df = make_documents_df(
        spark, make_numbered_documents(texts), clashing=True
    ).withColumn("token_ids", F.lit("stale"))
    encoded_df = lattice.encode(input_df, model, block_bytes=1).withColumn(
        "decoded", lattice.decode("token_ids", model)
    )
    rows = encoded_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row.token_ids == library.encode(row.text or ""), row.text
        assert row.decoded == library.decode(row.token_ids)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_full_document_encoding_round_trips(spark, corpus_dir, library):
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := tuple(library.encode(text or "")), len(ids), True)
        for doc_id, text in documents
    ]
    actual = [
        (doc_id, tuple(ids), *rest)
        for doc_id, ids, *rest in document_token_ids(spark, corpus_dir).collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_decode_handles_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        [1, *word_ids, 2],
        [*word_ids, 0, *word_ids],
        [*word_ids, lead_byte_id],
        [None, -5, *word_ids, 10**6],
        [],
        None,
    ]
    ids_df = spark.createDataFrame(list(enumerate(cases)), "n int, ids array<int>")
    assert [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", lattice.decode("ids", model))
        )
    ] == [
        *library.decode(cases[:3]),
        "word",
        "",
        None,
    ]


def test_load_model_raises_without_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_model()


def test_cli_passes_options_to_job(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        tmp_path, documents=make_numbered_documents(["one two three"])
    )
    output = str(tmp_path / "counts")
    options = ["--data", data_dir, "--limit", "2", "--output", output]
    monkeypatch.setattr(sys, "argv", ["", "document_token_counts", *options])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("tillworks.llm", run_name="__main__")
    assert collect_sorted_rows(spark.read.parquet(output)) == [(0, 13, 3, True, 7)]
