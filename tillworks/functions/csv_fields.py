"""Parse CSV records into fields and validate each field against its column definition.

Spark's CSV reader silently repairs malformed quoting and lets an unclosed quote run into the next record. A load
with a limit on rejected records must detect each malformed record individually, so records are validated against
RFC 4180 here, using only built-in expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import sql_string_literal
from tillworks.functions.times import parse_timestamp_lenient
from tillworks.schemas import Field

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf'\G"?+((?<="){QUOTED_TEXT_PATTERN}|[^",]*+)"?,'
_NUMBER_PATTERNS = {
    "int": r"^[+-]?\d++\z",
    "double": r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``columns`` through a one-row generator, so that each is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that references it. For parsing, that
    repeats the work and produces generated methods too large for the JVM to compile.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def parse_fields_sql(record: str) -> str:
    """Return SQL that splits a record into fields, or evaluates to null if its quoting violates RFC 4180.

    Enclosing quotes are stripped, but embedded quotes stay doubled until :func:`unescaped` is applied.
    """
    is_plain = " AND ".join(
        f"NOT contains({record}, '{char}')" for char in ('"', r"\n", r"\r")
    )
    return f"""CASE WHEN {is_plain} THEN split({record}, ',')
        WHEN {record} RLIKE {sql_string_literal(_RECORD_PATTERN)} THEN regexp_extract_all({record} || ',', {sql_string_literal(_NEXT_FIELD_PATTERN)}) END"""


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by parsing ``record_text`` with :func:`parse_fields_sql`."""
    return with_columns_evaluated_once(
        records_df, {"fields": F.expr(parse_fields_sql("record_text"))}
    )


def unescaped(field: Column) -> Column:
    """Unescape doubled quotes in an element of ``fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def field_at(index: int | str) -> Column:
    """Return the unescaped field at a zero-based ``index`` (integer or SQL expression), or null if missing or empty."""
    return unescaped(F.expr(f"nullif(get(fields, {index}), '')"))


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not in an accepted format."""
    if data_type in _NUMBER_PATTERNS:
        return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return parse_timestamp_lenient(text) if data_type == "timestamp_ntz" else text


def is_finite(number: Column) -> Column:
    """Return whether a number is non-null and finite."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def field_error_conditions(
    text: Column, value: Column, field: Field
) -> dict[str, Column]:
    """Return the error conditions for a non-null ``text`` in ``field``, keyed by reject reason, most severe first.

    ``value`` is the result of applying :func:`try_cast_field` to ``text``.
    """
    if field.type in _NUMBER_PATTERNS:
        return {"bad_number": F.isnotnull(text) & ~is_finite(value)}
    conditions = {"too_long": F.length(text) > field.width}
    if field.type == "timestamp_ntz":
        conditions["bad_time"] = F.isnull(value) & (F.trim(text) != "")
    return conditions
