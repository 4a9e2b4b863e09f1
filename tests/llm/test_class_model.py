"""Tests comparing the class-based language model to a Python reference, and exchange clustering to brute force."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    get_fold,
    make_numbered_documents,
    read_rows,
    reference_split_words,
)
from tests.support import collect_sorted_rows, session_settings
from tillworks.llm.class_model import score_texts, train_class_model
from tillworks.llm.exchange import count_class_bigrams, exchange_classes
from tillworks.llm.reports import document_likelihoods
from tillworks.llm.word_classes import cluster_words

GRAMMAR = [
    ["the", "a", "some"],
    ["cat", "dog", "fox", "owl"],
    ["sleeping", "running", "eating", "singing"],
]


def reference_log_likelihood(bigrams, assignment, num_classes):
    counts = count_class_bigrams(bigrams, assignment, num_classes)
    return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sum(
        n * math.log(n) for n in counts.sum(axis=0) if n
    )


def interpolated_probability(ngram, train_ngrams):
    if not ngram:
        return 1 / 4
    next_counts = Counter(
        other[-1] for other in train_ngrams if other[-len(ngram) : -1] == ngram[:-1]
    )
    weight = max(len(next_counts), 1)
    return (
        next_counts[ngram[-1]]
        + weight * interpolated_probability(ngram[1:], train_ngrams)
    ) / (next_counts.total() + weight)


def test_exchange_clustering_converges_to_local_optimum():
    tokens = np.random.default_rng(1).zipf(1.4, 4000) % 30
    bigrams = np.zeros((30, 30))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    assignments = [exchange_classes(bigrams, 5, sweeps) for sweeps in (0, 1, 2, 50)]
    scores = [
        reference_log_likelihood(bigrams, assignment, 5) for assignment in assignments
    ]
    assert scores == sorted(scores) and scores[0] < scores[-1]
    for token_id in range(1, 30):
        for class_id in range(1, 5):
            assert (
                reference_log_likelihood(
                    bigrams,
                    np.where(np.arange(30) == token_id, class_id, assignments[-1]),
                    5,
                )
                <= scores[-1] + 1e-6
            )


def test_classes_match_grammar_and_scores_match_reference(spark):
    rng = random.Random(2)
    # "king" shares a suffix with the verbs, so it starts in their class and only its own bigrams can reassign it.
    train_texts = [
        " ".join(rng.choice(category) for category in GRAMMAR * 2) for _ in range(200)
    ] + ["the king eating"] * 3
    train_df = make_documents_df(
        spark, make_numbered_documents(train_texts), clashing=True
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        model = train_class_model(
            train_df, cluster_words(train_df, classes=4, frequent_words=3, endings=9)
        )
    counts = Counter(" ".join(train_texts).split())
    vocabulary = collect_sorted_rows(model.classes.vocabulary)
    assert {word: count for word, count, _ in vocabulary} == counts

    def get_word_class(word):
        (suffix_class,) = model.classes.fallback.of(pa.array([word]))
        return next(
            (class_id for vocab_word, _, class_id in vocabulary if vocab_word == word),
            suffix_class,
        )

    def get_class_trigrams(text):
        class_ids = [
            0,
            0,
            *map(get_word_class, reference_split_words(text, lower=True)),
            0,
        ]
        return list(zip(class_ids, class_ids[1:], class_ids[2:]))

    assert sorted(sorted({*map(get_word_class, category)}) for category in GRAMMAR) == [
        [1],
        [2],
        [3],
    ]
    assert (get_word_class("king"), get_word_class("jumping")) == (
        get_word_class("cat"),
        get_word_class("eating"),
    )
    assert model.transitions.sum(axis=2) == pytest.approx(1)

    train_trigrams = [
        trigram for text in train_texts for trigram in get_class_trigrams(text)
    ]
    texts = ["THE cat eating", "eating cat the", "a owl jumping ?", "", None]
    scored = sorted(
        score_texts(
            make_documents_df(spark, make_numbered_documents(texts), clashing=True),
            model,
        ).collect()
    )
    for row in scored:
        factors = [
            interpolated_probability(trigram, train_trigrams)
            for trigram in get_class_trigrams(row.text)
        ]
        for word in reference_split_words(row.text, lower=True):
            same_class_counts = [
                count + 0.5
                for other, count in counts.items()
                if get_word_class(other) == get_word_class(word)
            ]
            factors.append((counts[word] + 0.5) / (sum(same_class_counts) + 0.5))
        assert row.log10_probability == pytest.approx(math.log10(math.prod(factors)))
        assert row.perplexity == pytest.approx(
            math.prod(factors) ** (-1 / len(get_class_trigrams(row.text)))
        )
        assert {row[column] for column in CONFLICTING_COLUMNS} == {"mine"}
    assert scored[0].perplexity * 50 < scored[1].perplexity


def test_report_token_counts_and_base_scores_match_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    tokenized_docs = [
        (
            doc_id,
            get_fold(doc_id, 7) == 2,
            [*reference_split_words(text, lower=True), None],
        )
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    rows = sorted(
        document_likelihoods(spark, corpus_dir).collect(),
        key=lambda row: (str(row[:5]), row[5]),
    )
    expected.sort(key=lambda row: (str(row[:5]), row[5]))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_class_model_outperforms_unigram_baseline_on_held_out_data(spark, sample_dir):
    base_score, score = (
        document_likelihoods(spark, sample_dir)
        .where("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert score > 0.97 * base_score


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = train_class_model(empty_df, cluster_words(empty_df))
    (row,) = score_texts(
        make_documents_df(spark, make_numbered_documents(["new words"])), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.unigram_log10) == (3, 0, 0)
    assert -math.inf < row.log10_probability < 0
