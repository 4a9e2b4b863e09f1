"""Rule-based filtering with built-in functions only: repetition within a text, and boilerplate across a host."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import fingerprint, unique_column_name
from tillworks.operators.skew import find_hot_keys, lookup_join, salted_join
from tillworks.scratch import written

_WHITESPACE_CHARS = "\t\x0b\x0c\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 5


class BoilerplateThresholds(NamedTuple):
    """When a line is boilerplate on a host, and when a document has lost too much to be kept.

    A line goes if more than ``max_documents`` documents of the host hold it, or more than ``max_share`` of them and
    at least ``min_documents``. A document is depleted if it is left with fewer than ``min_words_left`` words, or
    less than ``min_share_left`` of its words.
    """

    max_documents: int = 20
    max_share: float = 0.3
    min_documents: int = 5
    min_words_left: int = 10
    min_share_left: float = 0.3


def text_metrics(text: Column | str) -> Column:
    """A struct of counts over the whole text; all zero for a null or blank one. Words are split at ASCII white space.

    They are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(text, "\n"),
        lambda line: F.btrim(line, F.lit(f" {_WHITESPACE_CHARS}")) != "",
    )

    def measure(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _bind_once(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_SIZE,
                _bind_once(_five_gram_hashes(words), _count_words_in_repeated_ngrams),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return _bind_once(
        F.array_remove(
            F.split(_replace_with_spaces(text, f"{_WHITESPACE_CHARS}\n"), " "), ""
        ),
        measure,
    )


def is_short_or_repetitive(
    measures: Column, min_words: int = 10, max_repeat_percent: int = 20
) -> Column:
    """Whether the ``text_measures`` show too few words, or too many of them in repeated windows."""
    words = measures["n_words"]
    return (words < min_words) | (
        100 * measures["n_repeat_words"] > max_repeat_percent * words
    )


def remove_boilerplate(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text`` (without the host's boilerplate lines), ``lines_removed``, ``words_removed`` and ``depleted``.

    Lines are compared in lower case, with all numbers alike and white space collapsed. Blank lines always stay.
    Rows that agree in id, host and text count as one document, and all of them are returned. Null hosts form one
    host. A null text stays null, and a document that loses nothing is never depleted. Existing columns of the four
    names are replaced.
    """
    row = unique_column_name(documents, "row")
    loss = unique_column_name(documents, "loss")
    keyed = documents.withColumn(
        row, fingerprint(F.col(doc_id), F.col(host), F.col(text))
    )
    lines = written(
        _hash_lines(keyed.select(row, host, text).toDF("row", "host", "text"))
    )
    doomed = written(
        lookup_join(
            lines,
            written(_find_boilerplate_lines(lines, limits)),
            ["host", "line"],
            "semi",
        )
    )
    losses = (
        doomed.groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("number", "words", "of"))))
        .toDF(row, loss)
    )

    removed = F.coalesce(loss, F.array())
    lost = F.aggregate(
        removed["words"], F.lit(0).cast("bigint"), lambda total, words: total + words
    )
    had = F.get(removed, 0)["of"]
    too_little = (had - lost < limits.min_words_left) | (
        had - lost < limits.min_share_left * had
    )
    verdict = {
        "clean_text": _remove_lines(F.col(text), removed["number"]),
        "lines_removed": F.size(removed).cast("bigint"),
        "words_removed": lost,
        "depleted": F.coalesce(too_little, F.lit(False)),
    }
    return (
        salted_join(keyed, losses, [row], find_hot_keys(lines, "row"))
        .withColumns(verdict)
        .drop(row, loss)
    )


def _hash_lines(keyed: DataFrame) -> DataFrame:
    """Each line as hashes of its ``host`` and normalised text, its ``number``, and its ``words`` out ``of`` all."""

    def describe(line: Column) -> Column:
        spaces = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit(" "), F.lit(""))
        )
        return F.struct(
            F.xxhash64(line).alias("line"),
            F.when(line == "", 0).otherwise(spaces + 1).alias("words"),
        )

    spaced = F.regexp_replace(
        _replace_with_spaces(F.coalesce("text", F.lit("")), _WHITESPACE_CHARS),
        "  +",
        " ",
    )
    lines = F.split(F.regexp_replace(F.lower(spaced), "[0-9]+", "0"), "\n")
    described = F.transform(F.transform(lines, lambda line: F.trim(line)), describe)
    rows = keyed.select(
        "row", F.xxhash64("host").alias("host"), described.alias("lines")
    )
    rows = rows.withColumn(
        "of", F.aggregate("lines.words", F.lit(0), lambda total, words: total + words)
    )
    exploded = rows.select(
        "row", "host", "of", F.posexplode_outer("lines").alias("number", "described")
    )
    return exploded.select(
        "row", "host", "described.line", "number", "described.words", "of"
    )


def _find_boilerplate_lines(
    lines: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """The ``host`` and ``line`` of all boilerplate. Counting goes by document first, so no task gets a whole host."""
    holders = F.col("holders")
    counted = (
        lines.where("words > 0")
        .groupBy("host", "line")
        .agg(F.count_distinct("row").alias("holders"))
    )
    shared = written(
        counted.where(holders >= min(limits.min_documents, limits.max_documents + 1))
    )
    hosts = written(
        lines.where("number = 0")
        .groupBy("host")
        .agg(F.count_distinct("row").alias("documents"))
    )
    widespread = (holders >= limits.min_documents) & (
        holders > limits.max_share * F.col("documents")
    )
    frequent = lookup_join(shared, hosts, ["host"]).where(
        (holders > limits.max_documents) | widespread
    )
    return frequent.select("host", "line")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.concat_ws(
            "\n", F.transform(staying, lambda number: F.get(lines, number))
        )

    return F.when(
        F.size(numbers) > 0, _bind_once(F.split(text, "\n"), rejoin)
    ).otherwise(text)


def _replace_with_spaces(text: Column, characters: str) -> Column:
    return reduce(
        lambda so_far, character: F.replace(so_far, F.lit(character), F.lit(" ")),
        characters,
        text,
    )


def _five_gram_hashes(words: Column) -> Column:
    """A 64-bit hash of each five-word window, from hashes of two and then of four words."""

    def joined(heads: Column, tails: Column, gap: int) -> Column:
        count = F.size(tails) - gap
        return F.zip_with(
            F.slice(heads, 1, count),
            F.slice(tails, gap + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return joined(
        _bind_once(joined(words, words, 1), lambda pairs: joined(pairs, pairs, 2)),
        words,
        4,
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """How many words lie in windows that occur more than once. Sorting brings equal windows together."""

    def starts_of_twins(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, at - 1)["hash"], F.get(ordered, at + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(_WINDOW_SIZE)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, words: total + words)

    numbered = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    return F.when(
        _count_duplicates(windows) > 0,
        _bind_once(_bind_once(F.sort_array(numbered), starts_of_twins), covered),
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for ``body``. Written inside a lambda, it would be computed again for every element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
