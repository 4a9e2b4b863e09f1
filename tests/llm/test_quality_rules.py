"""Compare the native Spark quality rules with pure Python reference implementations."""

import random
import re
from collections import Counter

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
from tillworks.llm.quality_rules import (
    BoilerplateThresholds,
    remove_boilerplate,
    text_metrics,
)
from tillworks.llm.reports import document_rule_checks


def reference_text_metrics(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_remove_boilerplate(rows, thresholds):
    """Yield ``(clean_text, lines_removed, words_removed, depleted)`` for each row."""

    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(reference_split_words(line)).lower())

    docs_per_host = Counter(host for _, _, host in set(rows))
    doc_lines = [
        (host, set(map(normalize, (text or "").split("\n"))))
        for _, text, host in set(rows)
    ]
    doc_frequencies = Counter(
        (host, line) for host, lines in doc_lines for line in lines
    )
    for _, text, host in rows:
        lines = (text or "").split("\n")
        counts = [
            doc_frequencies[host, normalize(line)] if reference_split_words(line) else 0
            for line in lines
        ]
        max_count = min(
            thresholds.max_documents,
            max(
                thresholds.min_documents - 1, thresholds.max_share * docs_per_host[host]
            ),
        )
        keep_mask = [count <= max_count for count in counts]
        clean_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        words_before = len(reference_split_words(text))
        words_after = len(reference_split_words(clean_text))
        depleted = words_after < words_before and words_after < max(
            thresholds.min_words_left, thresholds.min_share_left * words_before
        )
        yield clean_text, keep_mask.count(False), words_before - words_after, depleted


def test_report_matches_reference_and_uses_no_python_udfs(spark, corpus_dir, capsys):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text", "source")
    expected = []
    for (doc_id, text, _), (_, *removed_counts, depleted) in zip(
        rows, reference_remove_boilerplate(rows, BoilerplateThresholds())
    ):
        metrics = reference_text_metrics(text)
        failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        expected.append(
            (doc_id, *metrics, failed, not failed and not depleted, *removed_counts)
        )
    report_df = document_rule_checks(spark, corpus_dir)
    assert Counter(collect_sorted_rows(report_df)) == Counter(expected)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "A", "<b>\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        "x " * 5,
        "x " * 6,
        "ab c d e f a bc d e f",
        "one\none\r\none \n\n\n \n \none",
    ]
    for text, metrics in (
        make_documents_df(spark, make_numbered_documents(texts))
        .select("text", text_metrics("text"))
        .collect()
    ):
        assert tuple(metrics) == reference_text_metrics(text), text


def test_boilerplate_detection_uses_document_frequency_per_host(spark, as_if_large):
    def make_page(doc_id, source):
        return make_document(
            doc_id,
            f"{prose(doc_id, 12)}\n\n  PAGE {doc_id} of\tthe shop",
            source=source,
        )

    thresholds = BoilerplateThresholds(max_documents=3, max_share=0.5, min_documents=3)
    rows = [
        *(make_page(doc_id, "busy") for doc_id in range(4)),
        *(
            make_document(doc_id, prose(doc_id), source="busy")
            for doc_id in range(10, 20)
        ),
        make_document(
            20, "page 1 of the shop\nlittle else\npage 2 of the shop", source="busy"
        ),
        *(make_page(doc_id, None) for doc_id in range(30, 33)),
        *[make_page(40, "copied")] * 9,
        make_document(None, None, source="busy"),
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows, clashing=True), limits=thresholds
    )
    assert set(collect_sorted_rows(cleaned_df, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "clean_text", "lines_removed", "words_removed", "depleted"
    ) == [
        *((doc_id, f"{prose(doc_id, 12)}\n", 1, 5, False) for doc_id in range(4)),
        *((doc_id, prose(doc_id), 0, 0, False) for doc_id in range(10, 20)),
        (20, "little else", 2, 10, True),
        *((doc_id, f"{prose(doc_id, 12)}\n", 1, 5, False) for doc_id in range(30, 33)),
        *[(40, make_page(40, "copied")[1], 0, 0, False)] * 9,
        (None, None, 0, 0, False),
    ]
