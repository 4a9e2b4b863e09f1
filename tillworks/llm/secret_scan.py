"""Credential detection and redaction.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is evaluated only at its keyword hits,
anchored at the start of the keyword. For formats with an embedded checksum, a match must also pass validation.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import apply_text_udf
from tillworks.llm.corpus import unique_column_name

# Alphabets and constants of the public token formats.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Hex runs have no keyword, so search for this sentinel in a copy of the text with every hex digit mapped to 0x01.
HEX_RUN = "\x01" * 24
_HEX_TRANSLATION_TABLE = bytes(chr(byte) in "0123456789abcdef" for byte in range(256))

_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, secret_start bigint>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)


class SecretRule(NamedTuple):
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords`` (case-insensitive).

    Matches are found left to right and do not overlap. A match rejected by ``accepts`` is dropped but still consumes
    its text. A group named ``secret`` marks where redaction starts; by default the whole match is redacted.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match[str]], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_base62_checksum(match: re.Match[str]) -> bool:
    return zlib.crc32(match[0][-36:-6].encode()) == _decode_base_n(
        match[0][-6:], _BASE62
    )


def _has_base58_checksum(match: re.Match[str]) -> bool:
    data = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_bech32_checksum(match: re.Match[str]) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    prefix_bytes, checksum = prefix.encode(), 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(_BECH32.index, digits),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["secret"]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+"),
)
RULES = (
    *GENERIC_RULES,
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        _has_base62_checksum,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", _has_base62_checksum),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        _has_base58_checksum,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        _has_bech32_checksum,
    ),
    SecretRule(
        "slack", ("xoxa-", "xoxb-", "xoxp-"), r"xox[abp]-[0-9]{8,}-[A-Za-z0-9-]{16,}"
    ),
    SecretRule("jwt", ("eyJ",), r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{4,}+\.[\w-]{16,}"),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=:,\\]|-(?!----))++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return all secret spans as ``kind``, ``start``, ``end`` (exclusive) and ``secret_start``, in code points.

    Spans are sorted by start, then by rule order. Spans of different kinds may overlap. Null or empty text has no
    spans.
    """
    return apply_text_udf(text, lambda: _SecretScanner(rules).find, _SPANS_SCHEMA)


def redact_secrets(
    text: Column | str, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret, or run of overlapping secrets, with ``mask``. Return null if the text has no secrets."""

    def make_redactor() -> Callable[[pa.Array], pa.Array]:
        scanner = _SecretScanner(rules)
        return lambda texts: pa.array(
            [scanner.redacted(text, mask) for text in texts.to_pylist()], pa.string()
        )

    return apply_text_udf(text, make_redactor, "string")


def redact_documents(
    documents: DataFrame,
    *,
    text: str = "text",
    length: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Redact secrets in the ``text`` column and update the ``length`` column, if given.

    All rows and columns are preserved. Rows without secrets, including those with null text, are unchanged.
    """
    masked_col = unique_column_name(documents, "masked")
    updates = {text: F.coalesce(masked_col, text)} | (
        {length: F.coalesce(F.length(masked_col), length)} if length else {}
    )
    return (
        documents.withColumn(masked_col, redact_secrets(text, rules))
        .withColumns(updates)
        .drop(masked_col)
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(str.lower, rule.keywords):
                self._automaton.add_word(
                    keyword,
                    [*self._automaton.get(keyword, []), (len(keyword), rule_index)],
                )
        self._hex_rules = [
            rule_index
            for rule_index, rule in enumerate(rules)
            if HEX_RUN in rule.keywords
        ]
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(self._spans(text)) for text in texts.to_pylist()],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    def redacted(self, text: str, mask: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (secret_start, end) for _, _, end, secret_start in self._spans(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _spans(self, text: str) -> Iterator[tuple[str, int, int, int]]:
        last_match_end = [0] * len(self._rules)
        for start, rule_index in sorted(self._hits(text)):
            if start >= last_match_end[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                if self._rules[rule_index].accepts(match):
                    secret_group = match.re.groupindex.get("secret", 0)
                    yield self._rules[rule_index].kind, start, match.end(), match.start(
                        secret_group
                    )

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each keyword hit. The ASCII copy preserves character offsets."""
        ascii_bytes = text.encode("ascii", "replace")
        for end_index, keywords in self._automaton.iter(ascii_bytes.lower().decode()):
            yield from (
                (end_index + 1 - length, rule_index) for length, rule_index in keywords
            )
        hex_mask, start = ascii_bytes.translate(_HEX_TRANSLATION_TABLE) + b"\0", 0
        while (start := hex_mask.find(HEX_RUN.encode(), start)) >= 0:
            yield from ((start, rule_index) for rule_index in self._hex_rules)
            start = hex_mask.index(0, start)
