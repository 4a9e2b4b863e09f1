"""Normalization of ids and codes. Trimming removes leading and trailing spaces only, not tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(name: str) -> Column:
    """Check whether the column contains any non-space character. The result is never null."""
    return F.col(name).isNotNull() & (F.trim(name) != "")


def trim_to_null(name: str) -> Column:
    """Trim the column and convert blank strings to null."""
    return F.nullif(F.trim(name), F.lit(""))


def normalize_code(name: str) -> Column:
    """Trim and uppercase a status or state code."""
    return F.upper(F.trim(name))


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
