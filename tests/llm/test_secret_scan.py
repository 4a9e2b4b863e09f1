"""Compare the prefiltered secret scan with a full-text regex scan. All credentials here are fake."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

from tests.llm.support import (
    make_documents_df,
    make_numbered_documents,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillworks.llm.reports import document_secrets
from tillworks.llm.secret_scan import find_secrets, redact_secrets

GENERIC_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            GENERIC_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(s[2] for s in spans)
    return (
        doc_id,
        *(counts[kind] for kind in GENERIC_PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_report_matches_reference(spark, data_dir):
    expected = [
        reference_secret_scan(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert Counter(collect_sorted_rows(document_secrets(spark, data_dir))) == Counter(
        expected
    )


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def with_crc(prefix, body):
    return (
        prefix
        + body
        + encode_base_n(
            zlib.crc32(body.encode()),
            "".join(sorted(string.digits + string.ascii_letters)),
            6,
        )
    )


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_base_n(
        int.from_bytes(payload_with_checksum),
        sorted(set(string.digits + string.ascii_letters) - set("0OIl")),
        111,
    )


def test_report_matches_reference_scan(spark, corpus_dir):
    assert_report_matches_reference(spark, corpus_dir)


def test_overlapping_and_partial_matches_agree_with_reference_scan(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "toKen",
        "AKIA",
        "akia",
    ]
    parts += [
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "ABCDEFGH",
        "0123456789ab",
        "ffffffffffff",
        "abc",
        "-",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1500)]
    assert_report_matches_reference(
        spark,
        write_corpus(
            tmp_path,
            documents=make_numbered_documents(
                [*texts, "eyJ" * 50_000, "AKIA" * 50_000]
            ),
        ),
    )


def test_token_detection_requires_valid_checksum(spark):
    tokens = {
        "github": with_crc("ghp_", "MadeUp" * 5),
        "npm": with_crc("npm_", "NotReal000" * 3),
        "wallet": make_wallet_key(),
        # Bech32 encoding of the letter B repeated 32 times.
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    corrupted_tokens = [token[:20] + "7" + token[21:] for token in tokens.values()]
    documents_df = make_documents_df(
        spark,
        make_numbered_documents(
            f"é {token} x" for token in [*tokens.values(), *corrupted_tokens]
        ),
    )
    assert [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(
            documents_df.select("doc_id", find_secrets("text"))
        )
    ] == [
        *([(kind, 2, 2 + len(token), 2)] for kind, token in tokens.items()),
        *[[]] * len(corrupted_tokens),
    ]


def test_redaction_masks_only_secrets(spark):
    pem_block = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    cases = {
        f'😀 token = "{"ab12" * 10}" stays': '😀 token = "*" stays',
        f"{'f' * 24}AKIA{'X' * 16}, password: hunter22": "*, password: *",
        f"before\n{pem_block}\nafter": "before\n*\nafter",
        f"Bearer eyJ{'x' * 12}.eyJ{'y' * 9}.{'z' * 20} and xoxb-{'1' * 10}-{'q' * 20}": "Bearer * and *",
        "the secret is safe, token=short": None,
        None: None,
    }
    redacted_df = make_documents_df(spark, make_numbered_documents(cases)).select(
        "doc_id", redact_secrets("text", mask="*")
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)] == list(
        cases.values()
    )
