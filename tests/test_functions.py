"""Tests for column expressions against Python reference implementations and hand-picked edge cases."""

import csv
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.csv_fields import (
    is_finite,
    try_cast_field,
    unescaped,
    with_fields,
)
from tillworks.functions.times import (
    hour_start,
    parse_timestamp_lenient,
    month_start,
    parse_timestamp_strict,
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression on the ``value`` column and return the results in the order of ``values``."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def round_half_up(number, unit):
    return number.quantize(Decimal(unit), ROUND_HALF_UP)


def test_amounts_round_half_up_from_decimal_representation(spark):
    rng = random.Random(1)
    values = [0.0, 0.004, 0.005, -0.005, 1.005, 2.675, 99.995, 999_999_999_999.99, 1e-9]
    values += [
        round(rng.uniform(-900, 900), digits)
        for digits in (1, 2, 3, 9)
        for _ in range(200)
    ]
    expected = [
        int(round_half_up(Decimal(repr(value)), "0.01") * 100) for value in values
    ]
    assert evaluate(spark, money.amount_cents("value"), values, "double") == expected
    is_positive = F.expr(money.is_positive_amount_sql("value"))
    assert evaluate(spark, is_positive, values, "double") == [
        cents > 0 for cents in expected
    ]


def test_invalid_or_out_of_range_amounts_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf, 1e12, -1e12, 1e300]
    assert set(evaluate(spark, money.amount_cents("value"), values, "double")) == {None}


def test_percentages_round_half_up(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 16, 80, 400) for part in range(whole + 1)
    ]
    counts_df = spark.createDataFrame([*pairs, (0, 0)], "part bigint, whole bigint")
    actual = [
        row[0]
        for row in counts_df.select(
            money.percent(counts_df.part, counts_df.whole)
        ).collect()
    ]
    assert actual == [
        *(
            float(round_half_up(Decimal(100 * part) / whole, "0.1"))
            for part, whole in pairs
        ),
        None,
    ]


def test_strict_timestamp_parsing_accepts_only_one_format(spark):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    good = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "0001-01-01 00:00:00"]
    bad = [
        None,
        "",
        "2024-01-05",
        "2023-02-29 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
    ]
    bad += [
        " 2024-01-05 10:00:00",
        "2024-01-05 10:00:00\n",
        "2024-1-5 10:00:00",
        "2024-01-05 10:00:00.5",
    ]
    assert evaluate(
        spark, parse_timestamp_strict("value").cast("string"), good + bad
    ) == good + [None] * len(bad)


def test_lenient_timestamp_parsing_accepts_three_formats(spark):
    expected = {
        " 2024-01-05 ": datetime(2024, 1, 5),
        "2024-01-05T10:00:00.25": datetime(2024, 1, 5, 10, 0, 0, 250_000),
        "2024-01-05 10:00:00.000001": datetime(2024, 1, 5, 10, 0, 0, 1),
        "01/05/2024 10:00:00": datetime(2024, 1, 5, 10),
        **dict.fromkeys(
            [
                "13/05/2024 10:00:00",
                "01/05/2024",
                "2024-01-05 10:00",
                "2024-01-05 10:00:00Z",
            ]
        ),
        **dict.fromkeys(
            ["2024-01-05 10:00:00.1234567", "2024-02-30", "\t2024-01-05", ""]
        ),
    }
    assert evaluate(spark, parse_timestamp_lenient(F.col("value")), expected) == list(
        expected.values()
    )


def test_truncation_ignores_daylight_saving(spark):
    timestamp_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS moment")
    truncated = timestamp_df.select(hour_start("moment"), month_start("moment")).first()
    assert tuple(truncated) == (datetime(2024, 3, 10, 2), datetime(2024, 3, 1))


def parse_rfc_4180_fields(record):
    """Parse a record with Python's csv module, returning None unless the fields round-trip to the same text."""
    try:
        (fields,) = csv.reader([record], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",\r\n') else [field]),
        ]
        for field in fields or [""]
    ]
    return (
        fields or [""] if record in map(",".join, product(*quoting_variants)) else None
    )


def test_csv_parsing_matches_rfc_4180_for_all_short_records(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n', repeat=length)
    ]
    parsed_df = with_fields(
        spark.createDataFrame([(text,) for text in texts], "record_text string")
    )
    actual = dict(
        parsed_df.select("record_text", F.transform("fields", unescaped)).collect()
    )
    assert actual == {text: parse_rfc_4180_fields(text) for text in texts}


def test_long_quoted_field_is_not_truncated(spark):
    message = 'a "b",\\\n' * 50_000
    records_df = spark.createDataFrame(
        [('1,"' + message.replace('"', '""') + '"',)], "record_text string"
    )
    assert (
        with_fields(records_df).select(unescaped(F.col("fields")[1])).first()[0]
        == message
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            ["0", "+7", "-2147483648", "0000000000007"],
            ["2147483648", " 7", "7.0", "1e3", "٣", "-"],
        ),
        (
            "double",
            ["7", "-.5", "5.", "+1E-3"],
            ["1,5", "1e999", "NaN", "Infinity", "1d", " 1", ".", "0x10"],
        ),
    ],
)
def test_numeric_cast_rejects_malformed_and_out_of_range_values(
    spark, data_type, good, bad
):
    accepted = evaluate(
        spark, is_finite(try_cast_field(F.col("value"), data_type)), good + bad
    )
    assert accepted == [True] * len(good) + [False] * len(bad)
