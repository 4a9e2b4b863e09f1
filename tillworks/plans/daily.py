"""The daily pipeline from landed files to the validated mart, and an on-demand build that skips the checks."""

import json
import logging
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF, LOAD_TIME
from tillworks.ingest.landing import land
from tillworks.ingest.loading import load_all
from tillworks.ingest.profiling import BYTES_PER_MB, MIN_FILE_MB
from tillworks.ingest.records import explode_header_columns, read_known_records
from tillworks.marts.customer_mart import MART_TABLE, build_mart, publish_mart
from tillworks.operators import weighted
from tillworks.plans.gate import judge_candidate, checkpoint_staged
from tillworks.plans.run_log import Entry, RunLog
from tillworks.quality.audits import audit_tables
from tillworks.schemas import DATASETS, ORDERS
from tillworks.sources.lake import Lake
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.tables import RawTables, table_path
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import (
    STAGING_SOURCES,
    publish_staging_view,
    stage_weighted,
)
from tillworks.staging.tiers import load_tiers

LANDED_COLUMNS_TABLE = "raw.landed_columns"

log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """A step's metric, whether the run may continue, and the identifier of its output."""

    measure: int
    passed: bool = True
    output: str | None = None


class DailyRun:
    """Seven-step pipeline from the latest file delivery in ``source`` to the published mart in ``target``.

    Steps exchange data only through stored tables and overwrite their own output, so each is idempotent.
    A failed check ends the run and leaves the published mart unchanged. If a step raises or the process crashes,
    the next run for the same date resumes at that step, unless new files have been delivered in the meantime.
    The caller is responsible for scheduling and retries.
    """

    def __init__(
        self, source: Lake, target: Warehouse, execution_date: date, fresh: bool = False
    ) -> None:
        self._lake = source
        self._delivery = source.last_delivery()
        self._warehouse = target
        self._as_of = datetime.combine(execution_date, LOAD_TIME)
        self._mart = PublishedTable(target, MART_TABLE)
        self._steps = [
            self.check_files,
            self.catalog,
            self.load,
            self.staging,
            self.mart,
            self.tests,
            self.publish,
        ]
        self._log = RunLog(target, execution_date, len(self._steps), self._input, fresh)

    def run(self) -> DataFrame:
        """Run the pending steps and return the run log."""
        should_run = True
        for step_no, step in enumerate(self._steps, start=1):
            entry = self._log.entry(step_no)
            if entry is None:
                entry = Entry(step_no, step.__name__, "skipped")
                if should_run:
                    measure, passed, output = step()
                    entry = Entry(
                        step_no,
                        step.__name__,
                        "success" if passed else "failed",
                        measure,
                        output,
                    )
                self._log.record(entry)
            log.info(
                "step %d, %s: %s (%s)", step_no, entry.step, entry.status, entry.measure
            )
            should_run = entry.status == "success"
        return self._log.rows()

    def check_files(self) -> Outcome:
        """Check the size in bytes of the delivered orders files to detect a missing or truncated upload."""
        size_bytes = (
            self._lake.size_bytes(ORDERS.name) if ORDERS.name in self._delivery else 0
        )
        return Outcome(
            size_bytes,
            passed=size_bytes / BYTES_PER_MB >= MIN_FILE_MB,
            output=self._input,
        )

    def catalog(self) -> Outcome:
        """Record the columns found in the file headers."""
        columns = explode_header_columns(self._records.where(F.col("part") == 0))
        file_counts = columns.groupBy("dataset", "column_name").agg(
            F.count("*").alias("files")
        )
        return Outcome(
            self._warehouse.replace(LANDED_COLUMNS_TABLE, file_counts).count()
        )

    def load(self) -> Outcome:
        """Reload the raw tables; fail if there are no orders."""
        load_all(self._records, self._warehouse, self._as_of)
        audit = audit_tables(
            {dataset.table: self._warehouse.raw(dataset) for dataset in DATASETS}
        )
        row_counts = {row.table_name: row.row_count for row in audit.collect()}
        return Outcome(sum(row_counts.values()), passed=row_counts[ORDERS.table] > 0)

    def staging(self) -> Outcome:
        """Publish the staging view and stage the orders for the next two steps."""
        publish_staging_view(self._warehouse)
        return Outcome(self._staged.agg(weighted.count()).first()[0])

    def mart(self) -> Outcome:
        """Write a candidate mart version that is not yet visible to readers."""
        version = self._mart.write_edition(build_mart(self._staged, self._as_of))
        return Outcome(self._mart.read_edition(version).count(), output=version)

    def tests(self) -> Outcome:
        """Run all data tests; any failure stops the run."""
        candidate = self._mart.read_edition(self._candidate)
        gate_result = judge_candidate(
            _loaded_tables(self._warehouse), self._staged, candidate, self._warehouse
        )
        return Outcome(gate_result.failed_tests, passed=not gate_result.failed_tests)

    def publish(self) -> Outcome:
        """Replace the published mart with the candidate version."""
        return Outcome(self._mart.publish(self._candidate).count())

    @property
    def _input(self) -> str:
        return json.dumps(self._delivery, sort_keys=True)

    @cached_property
    def _records(self) -> DataFrame:
        return self._lake.records(self._delivery)

    @cached_property
    def _staged(self) -> DataFrame:
        return checkpoint_staged(
            stage_weighted(_loaded_tables(self._warehouse), load_tiers(self._warehouse))
        )

    @property
    def _candidate(self) -> str:
        return self._log.entry(self._steps.index(self.mart) + 1).output


def _loaded_tables(warehouse: Warehouse) -> RawTables:
    return RawTables(*map(warehouse.raw, STAGING_SOURCES))


def build_from_exports(
    records: DataFrame, warehouse: Warehouse, source: str, as_of: datetime
) -> DataFrame:
    """Land, load, stage and score one delivery, then publish the mart without running any checks."""
    land(records, warehouse, source, "exports_to_mart")
    lake = Lake(warehouse.spark, warehouse.root)
    load_all(lake.records(lake.last_delivery()), warehouse, as_of)
    publish_staging_view(warehouse)
    return publish_mart(
        stage_weighted(_loaded_tables(warehouse), load_tiers(warehouse)),
        warehouse,
        as_of,
    )


def daily_sales_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    execution_date: date = AS_OF.date(),
    fresh: bool = False,
) -> DataFrame:
    """Land the source files, run the daily pipeline as of 06:00 on ``execution_date``, and return its log.

    The log has one row per :class:`DailyRun` step, with its status and metric. A date that has already succeeded
    in the warehouse is rerun only if ``fresh`` is set.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    land(
        read_known_records(spark, data_dir),
        warehouse,
        table_path(data_dir, "csv_records"),
        "daily_sales_run",
    )
    return DailyRun(
        Lake(spark, warehouse.root), warehouse, execution_date, fresh=fresh
    ).run()


def exports_to_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the customer mart from source files in one call, skipping the size check and data tests.

    The files are landed, loaded and staged in the warehouse. Returns the published mart.
    """
    records = read_known_records(spark, data_dir)
    source = table_path(data_dir, "csv_records")
    return build_from_exports(
        records, warehouse or Warehouse.scratch(spark), source, as_of
    )
