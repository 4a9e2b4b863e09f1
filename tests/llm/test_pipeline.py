"""Integration tests checking that each pipeline stage drops or modifies only the expected rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    make_document,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillworks.scratch import written


def test_chained_stages_each_produce_expected_output(spark, tmp_path, library):
    languages = list(SYLLABLES)
    clean = [
        make_document(n, prose(n, 60 + n, languages[n % 3]), languages[n % 3])
        for n in range(60)
    ]
    low_quality = [
        make_document(n, prose(n).replace(" ", "$$$ ")) for n in range(100, 120)
    ]
    non_alphabetic = [
        make_document(200, None),
        make_document(201, "1 2 3"),
        make_document(None, "", None, None),
    ]
    duplicates = [
        clean[0],
        make_document(300, clean[3][1]),
        make_document(301, f"{clean[57][1]} ka"),
    ]
    # Fake credential for testing.
    secret_doc = make_document(
        400, f"{prose(400, 200)} password=hunter22 {prose(401, 200)}"
    )
    rows = [*clean, *low_quality, *non_alphabetic, *duplicates, secret_doc]
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, *_ in (clean + low_quality)[::2]
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    stage_dfs = [make_documents_df(spark, rows, clashing=True)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written(stage(spark, stage_dfs[-1], data_dir)))
    assert [df.dtypes for df in stage_dfs[1:5]] == [stage_dfs[0].dtypes] * 4
    final_docs = [
        *clean,
        make_document(400, secret_doc[1].replace("hunter22", "[REDACTED]")),
    ]
    expected = [
        [*clean, *low_quality, *duplicates, secret_doc],
        [*clean, *duplicates, secret_doc],
        [*clean, secret_doc],
        final_docs,
    ]
    assert [
        Counter(row[:5] for row in collect_sorted_rows(df)) for df in stage_dfs[1:5]
    ] == list(map(Counter, expected))
    assert collect_sorted_rows(stage_dfs[5], "doc_id", "n_tokens") == [
        (row[0], len(library.encode(row[1])) + 1) for row in final_docs
    ]


@pytest.mark.parametrize(
    ("corpus", "clean"), [("odd_corpus_dir", 45), ("empty_corpus_dir", 0)]
)
def test_end_to_end_run_keeps_clean_documents(spark, request, corpus, clean):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, request.getfixturevalue(corpus)), "doc_id"
        )
    }
    assert packed_ids >= set(range(clean))
    assert not packed_ids & set(range(100, 105))
