"""Exact arithmetic for monetary amounts and percentages.

Published amounts are doubles that represent a whole number of cents, so comparisons are exact to the cent. They are
always summed as integer cents, which makes every total independent of row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_LIMIT = "1e12"


def amount_cents_sql(value: str) -> str:
    """Return SQL that converts a raw double to integer cents, rounding its decimal form half away from zero.

    NaN and magnitudes of 10^12 or more yield null. Nearly all values are already whole cents; only the rest need
    the slower decimal cast.
    """
    return f"""CASE WHEN abs({value}) >= {_AMOUNT_LIMIT} THEN NULL
        WHEN rint({value} * 100) / 100 = {value} THEN bigint(rint({value} * 100))
        ELSE bigint(CAST({value} AS DECIMAL(15, 2)) * 100) END"""


def is_positive_amount_sql(value: str) -> str:
    """Return SQL that checks whether a raw double rounds to at least one cent. Supports predicate pushdown."""
    return f"{value} >= 0.005D AND {value} < {_AMOUNT_LIMIT}"


def amount_cents(name: str) -> Column:
    """Return :func:`amount_cents_sql` as a Column expression."""
    return F.expr(amount_cents_sql(name))


def to_cents(name: str) -> Column:
    """Convert a published amount to integer cents."""
    return F.rint(F.col(name) * 100).cast("bigint")


def total(name: str) -> Column:
    """Sum a published amount column without accumulating floating-point error."""
    return F.sum(to_cents(name)) / 100


def sum_or_zero(column: Column | str) -> Column:
    """Sum cents or counts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to one decimal; null if ``denominator`` is 0."""
    return (
        F.call_function(
            "div", numerator * 2000 + denominator, F.nullif(denominator * 2, F.lit(0))
        )
        / 10
    )
