"""Persistent log of daily runs, used to resume an interrupted run."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.sources.files import Folder
from tillworks.sources.warehouse import Warehouse

_SCHEMA = "step_no int, step string, status string, measure bigint"


class Entry(NamedTuple):
    """The outcome of one step. ``output`` identifies what the step produced, if a downstream step needs it."""

    step_no: int
    step: str
    status: str
    measure: int | None = None
    output: str | None = None


class RunLog:
    """Run log stored as one small JSON file per step in ``<root>/run_log/execution_date=<date>/attempt=<n>``.

    Opening the log resumes the date's latest attempt. If that attempt finished with a failure, the cause is assumed
    to be fixed and a new attempt starts from the first step. A new attempt also starts if ``delivery`` differs from
    the output of the latest attempt's first step, or if ``fresh`` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        execution_date: date,
        num_steps: int,
        delivery: str,
        fresh: bool,
    ) -> None:
        self._spark = warehouse.spark
        date_folder = Folder(
            self._spark, f"{warehouse.root}/run_log/execution_date={execution_date}"
        )
        attempt = max(
            (int(name.removeprefix("attempt=")) for name in date_folder.subfolders()),
            default=1,
        )
        self._folder = Folder(self._spark, f"{date_folder.path}/attempt={attempt}")
        first_entry = self.entry(1)
        last_entry = self.entry(num_steps)
        if (first_entry and (fresh or first_entry.output != delivery)) or (
            last_entry and last_entry.status != "success"
        ):
            self._folder = Folder(
                self._spark, f"{date_folder.path}/attempt={attempt + 1}"
            )

    def entry(self, step_no: int) -> Entry | None:
        """Return a step's entry in this attempt, or ``None`` if the step has not finished."""
        filename = f"step-{step_no}.json"
        return (
            Entry(**self._folder.read_json(filename))
            if self._folder.has(filename)
            else None
        )

    def record(self, entry: Entry) -> None:
        self._folder.write_json(f"step-{entry.step_no}.json", entry._asdict())

    def rows(self) -> DataFrame:
        """Return this attempt's entries in step order."""
        return (
            self._spark.read.schema(_SCHEMA).json(self._folder.path).orderBy("step_no")
        )
