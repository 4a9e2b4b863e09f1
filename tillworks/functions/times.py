"""Parsing and truncation of timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d\d\d\d"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP = rf"^{_DATE}(?:[ T]{_TIME_OF_DAY}(?:\.\d{{1,6}})?)?\z"
_MONTH_FIRST_TIMESTAMP = rf"^(\d\d)/(\d\d)/({_YEAR}) ({_TIME_OF_DAY})\z"


def parse_timestamp_strict_sql(text: str) -> str:
    """Return SQL that parses exactly ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid timestamps yield null."""
    return rf"CASE WHEN {text} RLIKE r'^{_DATE} {_TIME_OF_DAY}\z' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def parse_timestamp_strict(name: str) -> Column:
    """Return :func:`parse_timestamp_strict_sql` as a Column expression."""
    return F.expr(parse_timestamp_strict_sql(name))


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse an ISO date or timestamp (fractional seconds optional) or ``MM/dd/yyyy HH:mm:ss``; otherwise null."""
    trimmed = F.trim(text)
    iso_text = F.when(trimmed.rlike(_ISO_TIMESTAMP), trimmed).when(
        trimmed.rlike(_MONTH_FIRST_TIMESTAMP),
        F.regexp_replace(trimmed, _MONTH_FIRST_TIMESTAMP, "$3-$1-$2 $4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def instant(moment: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Truncate a timestamp to midnight on the first day of the month."""
    return F.trunc(moment, "month").cast("timestamp_ntz")


def hour_start(name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.col(name).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(name)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end`` (date boundaries crossed, not 24-hour periods)."""
    return F.datediff(end, start).cast("bigint")


def day_number(name: str) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return F.unix_date(F.col(name).cast("date"))


def month_number(name: str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(name) * 12 + F.month(name)
