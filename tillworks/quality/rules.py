"""Declarative data quality tests and a runner that evaluates them in a single pass over each table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators import weighted
from tillworks.operators.skew import lookup_join
from tillworks.scratch import checkpointed


@dataclass(frozen=True)
class DataTest:
    """A data quality rule on the values of ``columns``.

    Values that match the ``suspect`` predicate fail. With ``only_if_repeated``, they fail only if duplicated.
    """

    columns: tuple[str, ...]
    rule: str
    suspect: Callable[[Column], Column]
    only_if_repeated: bool = False

    @property
    def column_name(self) -> str:
        return "+".join(self.columns)

    @property
    def label(self) -> str:
        return f"{self.column_name}:{self.rule}"

    def value(self) -> Column:
        """Return the expression under test. Multiple columns are serialized to one JSON value, which is never null."""
        return (
            F.to_json(F.struct(*self.columns))
            if len(self.columns) > 1
            else F.col(self.columns[0])
        )


def not_null(*columns: str) -> list[DataTest]:
    """Build a not-null test for each column. Empty strings and NaN do not count as null."""
    return [DataTest((column,), "not_null", F.isnull) for column in columns]


def unique(*columns: str) -> DataTest:
    """Build a uniqueness test. Nulls are ignored in a single column but treated as equal in a composite key."""
    return DataTest(columns, "unique", F.isnotnull, only_if_repeated=True)


def accepted_values(column: str, values: Sequence[str]) -> DataTest:
    """Build a test that requires every non-null value to be in ``values``."""
    return DataTest((column,), "accepted_values", lambda value: ~value.isin(*values))


def not_negative(column: str) -> DataTest:
    """Build a test that fails on negative values."""
    return DataTest((column,), "not_negative", lambda value: value < 0)


def run_tests(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[DataTest]]
) -> DataFrame:
    """Run each table's suite and return one row per test, with its counts of failing rows and distinct values.

    Tables may be weighted. Each is scanned once; only candidate failures are kept, and they are partially
    aggregated before the shuffle. A failing test never prevents other tests from running.
    """
    table_tests = [(name, test) for name in tables for test in suites[name]]
    candidate_dfs = [
        _candidate_failures(
            df,
            {
                index: test
                for index, (table, test) in enumerate(table_tests)
                if table == name
            },
        )
        for name, df in tables.items()
    ]
    candidates = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("test", "value")
        .agg(weighted.count().alias("count"))
    )

    def lookup_by_test(attributes: list) -> Column:
        return F.lit(attributes)[F.col("test")]

    failures = candidates.where(
        (F.col("count") > 1)
        | ~lookup_by_test([test.only_if_repeated for _, test in table_tests])
    )
    zero_counts = candidates.sparkSession.range(
        0, len(table_tests), numPartitions=1
    ).selectExpr("int(id)", "0")
    totals = (
        failures.select("test", "count")
        .union(zero_counts)
        .groupBy("test")
        .agg(
            F.sum("count").alias("failing_rows"),
            F.count_if(F.col("count") > 0).alias("failing_values"),
        )
    )
    return totals.select(
        lookup_by_test([table for table, _ in table_tests]).alias("table_name"),
        lookup_by_test([test.column_name for _, test in table_tests]).alias(
            "column_name"
        ),
        lookup_by_test([test.rule for _, test in table_tests]).alias("rule"),
        "failing_rows",
        "failing_values",
    )


def _candidate_failures(df: DataFrame, tests: Mapping[int, DataTest]) -> DataFrame:
    """Return one weighted row per candidate failure, with its ``value`` and the index of its ``test``."""
    if weighted.WEIGHT_COLUMN not in df.columns:
        df = weighted.with_unit_weight(df)
    conditions, candidates = [], []
    for index, test in tests.items():
        value = test.value()
        conditions.append(test.suspect(value))
        candidate = F.struct(
            F.lit(index).alias("test"), value.cast("string").alias("value")
        )
        candidates.append(F.when(conditions[-1], candidate))
    if not any(test.only_if_repeated for test in tests.values()):
        # Without uniqueness tests few rows match, so predicate pushdown can skip Parquet row groups that have none.
        df = df.where(reduce(or_, conditions))
    return df.select(weighted.WEIGHT_COLUMN, F.inline(F.array(*candidates))).where(
        F.isnotnull("test")
    )


def with_failed_rules(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Add a ``failed_rules`` column with the sorted, comma-separated labels of the tests that each row fails.

    ``df`` is rescanned for each uniqueness test, so it should be materialized or checkpointed.
    """
    flagged, labels = df, []
    for index, test in enumerate(sorted(tests, key=lambda test: test.label)):
        is_failure = test.suspect(test.value())
        if test.only_if_repeated:
            count_column = f"_copies_{index}"
            counts = (
                df.where(is_failure)
                .groupBy(test.value().alias("_value"))
                .agg(F.count("*").alias(count_column))
            )
            duplicates = checkpointed(counts.where(F.col(count_column) > 1))
            flagged = lookup_join(
                flagged.withColumn("_value", test.value()), duplicates, ["_value"]
            )
            is_failure = F.isnotnull(count_column)
        labels.append(F.when(is_failure, test.label))
    return flagged.select(*df.columns, F.concat_ws(",", *labels).alias("failed_rules"))
