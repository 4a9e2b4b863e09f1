"""Tests validating the boosted-tree quality classifier against a naive tree traversal and held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    get_fold,
    make_numbered_documents,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillworks.llm import quality_model
from tillworks.llm.boosting import BoostingParams, fit_forest
from tillworks.llm.quality_model import STATISTICS, text_statistics, train_quality_model
from tillworks.llm.reports import document_quality


def test_forest_learns_xor_and_vectorized_predictions_match_naive_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(
        features[:2000],
        targets[:2000],
        BoostingParams(trees=30, depth=3, feature_share=1),
    )
    probabilities = forest.probabilities(features[2000:])
    assert ((probabilities > 0.5) == targets[2000:]).mean() > 0.97
    for row, probability in zip(features[2000:2020], probabilities):
        margin = forest.bias
        for split_features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(split_features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize(
    ("targets", "low", "high"), [([], 0.5, 0.5), ([1.0] * 3, 0.8, 1), ([0.0], 0, 0.3)]
)
def test_forest_handles_single_class_or_empty_training_set(targets, low, high):
    forest = fit_forest(np.zeros((len(targets), 2)), np.array(targets))
    assert low <= forest.probabilities(np.ones((1, 2)))[0] <= high


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = text_statistics(pa.array(["Go go GO!\n#é 42.\n\n#é 42.", ""]))
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, stats)) == pytest.approx(
        {
            **dict.fromkeys(["lower_case", "upper_case", "line_breaks"], 3 / 24),
            **dict.fromkeys(["stops_and_commas", "symbols", "beyond_ascii"], 2 / 24),
            "digits": 4 / 24,
            "exclamations": 1 / 24,
            "log_words": np.log(8),
            "mean_word_length": 17 / 7,
            "short_words": 1,
            "long_words": 0,
            "words_with_letters": 5 / 7,
            "distinct_words": 4 / 7,
            "stuttered_words": 1 / 7,
            "repeated_trigrams": 0,
            "repeated_lines": 1 / 3,
            "finished_lines": 2 / 3,
        }
    )


def test_report_scores_every_row(spark, corpus_dir):
    rows = document_quality(spark, corpus_dir).collect()
    assert Counter(row[:1] for row in rows) == Counter(
        read_rows(corpus_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert 0 <= score <= 1
        assert (held_out, predicted) == (get_fold(doc_id, 4) == 2, score >= 0.7)


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = collect_sorted_rows(document_quality(spark, sample_dir))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [
        (doc_id, label ^ (get_fold(doc_id, 4) == 2), 0)
        for doc_id, label in labels.items()
    ]
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    assert (
        collect_sorted_rows(
            document_quality(
                spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
            )
        )
        == scored
    )


def test_training_collects_at_most_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_model, "fit_forest", lambda features, targets, params: len(features)
    )
    docs_df = make_documents_df(
        spark,
        [
            *make_numbered_documents(map(prose, range(200))),
            *make_numbered_documents(map(prose, range(200, 400))),
        ],
        clashing=True,
    )
    assert (
        train_quality_model(
            docs_df,
            docs_df.selectExpr("doc_id", "1 AS quality").distinct(),
            max_training_rows=50,
        )
        == 50
    )
