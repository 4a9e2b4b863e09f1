"""Data quality gate for the mart, following the write-audit-publish pattern."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.marts.customer_mart import MART_INPUT_COLUMNS, MART_TABLE, build_mart
from tillworks.quality.rules import run_tests
from tillworks.quality.suites import SUITES
from tillworks.scratch import checkpointed
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import stage_weighted
from tillworks.staging.tiers import load_tiers

REPORT_TABLE = "marts.data_test_report"

log = logging.getLogger(__name__)


class GateClosed(Exception):
    """Data tests failed, so the new mart was not published."""


class QualityGateResult(NamedTuple):
    """The stored data test report and the number of failed tests."""

    report: DataFrame
    failed_tests: int

    def raise_if_closed(self) -> None:
        if self.failed_tests:
            raise GateClosed(
                f"{self.failed_tests} data tests failed; see {REPORT_TABLE}"
            )


def checkpoint_staged(staged: DataFrame) -> DataFrame:
    """Checkpoint the staged columns that the mart and the tests read, so that both see the same rows."""
    required_cols = {
        *MART_INPUT_COLUMNS,
        *(column for test in SUITES["stg_orders"] for column in test.columns),
    }
    return checkpointed(
        staged.select(*(name for name in staged.columns if name in required_cols))
    )


def judge_candidate(
    raw: RawTables, staged: DataFrame, candidate: DataFrame, warehouse: Warehouse
) -> QualityGateResult:
    """Run every declared test on sources, staging and the candidate mart, and store the report."""
    results = run_tests(
        {
            **raw.by_table_name(),
            "stg_orders": staged,
            "mart_sales_analytics": candidate,
        },
        SUITES,
    )
    results = checkpointed(results.withColumn("passed", F.col("failing_rows") == 0))
    failures = results.where(~F.col("passed")).collect()
    for test in failures:
        log.warning(
            "%s.%s fails %s in %d rows",
            test.table_name,
            test.column_name,
            test.rule,
            test.failing_rows,
        )
    report = results.withColumn("published", F.lit(not failures)).coalesce(1)
    return QualityGateResult(warehouse.replace(REPORT_TABLE, report), len(failures))


def build_with_quality_gate(
    raw: RawTables, warehouse: Warehouse, as_of: datetime
) -> QualityGateResult:
    """Build a candidate mart and publish it if all tests pass. Otherwise the published mart is unchanged."""
    staged = checkpoint_staged(stage_weighted(raw, load_tiers(warehouse)))
    mart = PublishedTable(warehouse, MART_TABLE)
    version = mart.write_edition(build_mart(staged, as_of))
    gate_result = judge_candidate(raw, staged, mart.read_edition(version), warehouse)
    if not gate_result.failed_tests:
        mart.publish(version)
    return gate_result


def data_test_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run all data tests and publish the new mart only if they pass.

    The report's ``published`` column shows whether the mart was published. With ``strict``, any test failure
    raises :class:`GateClosed`.
    """
    gate_result = build_with_quality_gate(
        RawTables.read(spark, data_dir), warehouse or Warehouse.scratch(spark), as_of
    )
    if strict:
        gate_result.raise_if_closed()
    return gate_result.report
