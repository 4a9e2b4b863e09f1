"""Command-line interface. Exits with status 1 if a file, step or data test fails, so that a scheduler can react."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.ingest.landing import land
from tillworks.jobs import JOBS
from tillworks.plans.daily import DailyRun, build_from_exports
from tillworks.plans.gate import GateClosed
from tillworks.schemas import FILE_KEY, READ_ERROR
from tillworks.scratch import checkpointed
from tillworks.session import build_session
from tillworks.sources.csv_files import read_export_folder
from tillworks.sources.lake import Lake
from tillworks.sources.landed_tables import register_lake_views
from tillworks.sources.stored import TableNotPublishedError, read_stored_table
from tillworks.sources.tables import table_path
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.tiers import update_tiers

Job = Callable[..., DataFrame]

_MAX_DISPLAY_ROWS = 40
_SOURCE_HELP = "folder of CSV exports, each in a subfolder named after its dataset or with the dataset in its name"
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    str | None: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return _execute(_build_parser().parse_args(argv))


def run_jobs_cli(
    jobs: Mapping[str, Job], program: str, argv: Sequence[str] | None = None
) -> int:
    """Run a CLI that exposes ``jobs`` as subcommands and return its exit status."""
    parser = argparse.ArgumentParser(prog=program)
    _add_job_commands(parser, jobs)
    return _execute(parser.parse_args(argv))


def _execute(options: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        result_df = options.action(build_session(options.master), options)
    except (FileNotFoundError, GateClosed, TableNotPublishedError) as error:
        log.error("%s", error)
        return 1
    is_failure = None if options.action is _read else _get_failure_condition(result_df)
    if is_failure is not None:
        result_df = checkpointed(result_df)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if is_failure is None or result_df.where(is_failure).isEmpty() else 1


def _get_failure_condition(result_df: DataFrame) -> Column | None:
    """Return the failure predicate for a file, step or data test report, or ``None`` for any other result."""
    if "failing_rows" in result_df.columns:
        return F.col("failing_rows") > 0
    return (
        F.col("status").isin("failed", "too_small")
        if "status" in result_df.columns
        else None
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name, options.buckets)


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate CSV exports and land the valid files in the warehouse's data lake."""
    records_df = read_export_folder(spark, options.source)
    warehouse = _open_warehouse(spark, options)
    summary_df = land(records_df, warehouse, options.source)
    register_lake_views(warehouse)
    return summary_df


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the daily pipeline from landed files to the tested mart, resuming an interrupted run."""
    warehouse = _open_warehouse(spark, options)
    update_tiers(warehouse, options.high, options.medium)
    return DailyRun(
        Lake(spark, options.lake or options.warehouse),
        warehouse,
        options.date,
        options.fresh,
    ).run()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build and publish the mart from CSV exports in one call, without size checks or data tests."""
    records_df = read_export_folder(spark, options.source)
    return build_from_exports(
        records_df, _open_warehouse(spark, options), options.source, options.as_of
    )


def _records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store CSV exports as a new csv_records table, which the profiling and loading jobs read."""
    records_df = read_export_folder(spark, options.source)
    records_df.where(F.isnull(READ_ERROR)).drop(READ_ERROR).write.parquet(
        table_path(options.data, "csv_records")
    )
    files_df = records_df.groupBy(*FILE_KEY, READ_ERROR).agg(
        F.count_if(F.col("record_no") != 0).alias("records")
    )
    return files_df.withColumn(
        "status", F.when(F.isnull(READ_ERROR), "success").otherwise("failed")
    )


def _read(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show or export the current rows of a warehouse table."""
    return read_stored_table(_open_warehouse(spark, options), options.table)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a single job on a folder of Parquet tables."""
    job = options.job
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if getattr(options, "warehouse", None):
        job_kwargs["warehouse"] = _open_warehouse(spark, options)
    return job(spark, options.data, **job_kwargs)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    land_parser = _add_command(subparsers, "land", _land)
    land_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    _add_warehouse_options(land_parser, required=True)

    daily_parser = _add_command(subparsers, "daily", _daily)
    daily_parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="execution date"
    )
    daily_parser.add_argument(
        "--lake", help="root that the files were landed in, if not the warehouse"
    )
    daily_parser.add_argument(
        "--high", type=float, help="least value of a high-value order, from now on"
    )
    daily_parser.add_argument(
        "--medium", type=float, help="least value of a medium-value order, from now on"
    )
    daily_parser.add_argument(
        "--fresh",
        action="store_true",
        help="start from the first step instead of resuming",
    )
    _add_warehouse_options(daily_parser, required=True)

    build_parser = _add_command(subparsers, "build", _build)
    build_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    build_parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="time that the mart describes",
    )
    _add_warehouse_options(build_parser, required=True)

    records_parser = _add_command(subparsers, "records", _records)
    records_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    records_parser.add_argument(
        "--data", required=True, help="folder that gets csv_records.parquet"
    )

    read_parser = _add_command(subparsers, "read", _read)
    read_parser.add_argument(
        "table", help="layer and name, such as marts.mart_sales_analytics"
    )
    _add_warehouse_options(read_parser, required=True)

    _add_job_commands(subparsers.add_parser("run", help=_run.__doc__), JOBS)
    return parser


def _add_command(
    subparsers: Any, name: str, action: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(action)
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")
    command.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing its start",
    )
    command.set_defaults(action=action)
    return command


def _add_job_commands(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]) -> None:
    """Register each job as a subcommand, with one option per keyword-only parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        command = _add_command(subparsers, name, job)
        command.set_defaults(action=_run, job=job)
        command.add_argument(
            "--data",
            required=True,
            help="folder of input tables, stored as <table>.parquet",
        )
        if "warehouse" in inspect.signature(job).parameters:
            _add_warehouse_options(command, required=False)
        for parameter in _get_job_parameters(job):
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            command.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _add_warehouse_options(command: argparse.ArgumentParser, required: bool) -> None:
    help_suffix = (
        "" if required else "; without it, tables are written to scratch space"
    )
    command.add_argument(
        "--warehouse",
        required=required,
        help=f"root folder of the warehouse{help_suffix}",
    )
    command.add_argument(
        "--name",
        default="retail",
        help="prefix of the warehouse's databases in the catalog",
    )
    command.add_argument(
        "--buckets", type=int, help="buckets per raw table, if the warehouse is new"
    )
