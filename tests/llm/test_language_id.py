"""Tests for language identification on held-out texts and for its error-correcting output codes."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_document,
    make_documents_df,
    get_fold,
    make_numbered_documents,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillworks.llm.language_id import (
    LanguageModel,
    generate_codewords,
    identify_language,
    train_language_model,
)
from tillworks.llm.reports import document_languages


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, make_numbered_documents(texts)).select(
        "doc_id", identify_language("text", model)
    )
    return [
        (prediction.lang, prediction.ambiguous)
        for _, prediction in collect_sorted_rows(predictions_df)
    ]


@pytest.mark.parametrize("languages", [4, 7, 8, 60])
def test_decoding_corrects_any_single_classifier_error(languages):
    codes = generate_codewords(languages)
    model = LanguageModel([], codes, np.empty(0), np.ones(codes.shape))
    for flipped_bit in range(codes.shape[1]):
        margins = (
            3.0 * codes * np.where(np.arange(codes.shape[1]) == flipped_bit, -1, 1)
        )
        assert list(model.beliefs(margins).argmax(axis=1)) == list(range(languages))


def test_unreliable_classifier_is_downweighted():
    codes = np.array([[1, 1], [-1, -1]])
    margins = np.array([[-4.0, 3.0]])
    assert (
        LanguageModel([], codes, np.empty(0), np.ones((2, 2))).beliefs(margins).argmax()
        == 1
    )
    assert (
        LanguageModel([], codes, np.empty(0), np.array([[0.5, 1], [0.5, 1]]))
        .beliefs(margins)
        .argmax()
        == 0
    )


def test_flags_mixed_unknown_and_non_alphabetic_texts_as_ambiguous(spark):
    rows = [
        make_document(seed, prose(seed, 50, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    model = train_language_model(
        make_documents_df(spark, rows, clashing=True), rows_per_language=20
    )
    south_text = prose(99, 2000, "south")
    north_text = prose(99, 1950, "north")
    unambiguous_texts = [
        south_text,
        north_text.upper(),
        prose(98, 8, "east"),
        north_text[:300] + " " + south_text,
    ]
    assert predict_languages(spark, model, unambiguous_texts) == [
        ("south", False),
        ("north", False),
        ("east", False),
        ("south", False),
    ]
    assert [
        ambiguous
        for _, ambiguous in predict_languages(
            spark, model, [f"{south_text} {north_text}", "καλημέρα κόσμε"]
        )
    ] == [True, True]
    assert (
        predict_languages(spark, model, [None, "", "12 + 3 = 15 😀"])
        == [("und", True)] * 3
    )


def test_handles_one_or_zero_training_languages(spark):
    monolingual_model, empty_model = (
        train_language_model(
            make_documents_df(spark, [make_document(1, "ka rin", lang)])
        )
        for lang in ("north", None)
    )
    assert predict_languages(spark, monolingual_model, ["ka", "?"]) == [
        ("north", False),
        ("und", True),
    ]
    assert predict_languages(spark, empty_model, ["ka"]) == [("und", True)]


def test_predicts_known_or_undetermined_language_for_every_row(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text", "lang")
    expected = [
        (doc_id, get_fold(doc_id, 3) == 1, any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    ]
    rows = document_languages(spark, corpus_dir).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in rows
    ) == Counter(expected)
    assert {row.lang_pred for row in rows} <= {
        "und",
        *(lang for _, _, lang in docs if lang),
    }
    assert all(0 <= row.score <= 1 for row in rows)


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = sorted(read_rows(sample_dir, "documents", "doc_id", "text", "lang"))
    predictions = collect_sorted_rows(
        document_languages(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert (
        np.mean([row[2] == doc[2] for row, doc in zip(predictions, docs) if row[1]])
        >= 0.98
    )

    mislabeled_docs = [
        (doc_id, text, "wrong" if get_fold(doc_id, 3) == 1 else lang)
        for doc_id, text, lang in docs
    ]
    assert (
        collect_sorted_rows(
            document_languages(
                spark, write_corpus(tmp_path, documents=mislabeled_docs)
            ).drop("ambiguous")
        )
        == predictions
    )
