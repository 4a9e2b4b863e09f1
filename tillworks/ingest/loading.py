"""Load CSV records into typed raw tables, with a limit on rejected records per file.

Fields map to columns by position, regardless of the header. Each record is parsed once. Invalid records are
quarantined, and valid records are written only for files within the reject limit (``budget``).
"""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.csv_fields import (
    with_columns_evaluated_once,
    field_at,
    field_error_conditions,
    try_cast_field,
    with_fields,
)
from tillworks.functions.times import instant
from tillworks.ingest.records import data_records, read_known_records
from tillworks.operators.skew import lookup_join
from tillworks.schemas import (
    DATASETS,
    FILE_KEY,
    LOADED_AT,
    ORDERS,
    REVIEWS,
    SOURCE_FILE,
    TYPED_ORDERS,
    Dataset,
)
from tillworks.scratch import checkpointed
from tillworks.session import concurrently
from tillworks.sources.warehouse import Warehouse

MAX_REJECTS_PER_FILE = 100
QUARANTINE_TABLE = "raw.rejected_records"

log = logging.getLogger(__name__)


def validate_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the data records of ``dataset`` into typed columns and add the first validation error as ``fault``.

    ``fault`` is ``malformed`` or ``<reason> in <column>``, or null for valid records.
    """
    fields_by_text_col = {f"text_of_{field.name}": field for field in dataset.fields}
    parsed = with_fields(data_records(records).where(F.col("dataset") == dataset.name))
    extracted = with_columns_evaluated_once(
        parsed,
        {
            text_col: field_at(position)
            for position, text_col in enumerate(fields_by_text_col)
        },
    )
    typed = with_columns_evaluated_once(
        extracted,
        {
            field.name: try_cast_field(F.col(text_col), field.type)
            for text_col, field in fields_by_text_col.items()
        },
    )
    first_error = F.when(
        ~F.array_size("fields").eqNullSafe(len(fields_by_text_col)), "malformed"
    )
    for text_col, field in fields_by_text_col.items():
        for reason, condition in field_error_conditions(
            F.col(text_col), F.col(field.name), field
        ).items():
            first_error = first_error.when(condition, f"{reason} in {field.name}")
    return with_columns_evaluated_once(typed, {"fault": first_error}).select(
        *records.columns, "fault", *dataset.columns
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.where(F.isnull("fault"))


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the reason and the first invalid column."""
    reason, column_name = (F.get(F.split("fault", " in "), index) for index in (0, 1))
    return validated.where(F.isnotnull("fault")).select(
        *FILE_KEY,
        "record_no",
        reason.alias("reason"),
        column_name.alias("column_name"),
        "record_text",
    )


def rejects_table(dataset: Dataset) -> str:
    """Return the name of the table holding rejected records from the latest load of ``dataset``."""
    return f"raw.{dataset.table}_rejects"


def failed_files_table(dataset: Dataset) -> str:
    """Return the name of the table listing failed files and their reject counts for the latest load of ``dataset``."""
    return f"raw.{dataset.table}_failed_files"


def load_dataset(
    records: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    loaded_at: datetime,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Overwrite the raw and rejects tables of ``dataset``, and return the loaded rows with both audit columns.

    A file with more than ``budget`` rejected records is skipped entirely and listed in :func:`failed_files_table`.
    """
    validated = validate_records(
        records.select(*FILE_KEY, "record_no", "record_text"), dataset
    )
    validated = checkpointed(
        validated.withColumn(
            "record_text", F.when(F.isnotnull("fault"), F.col("record_text"))
        )
    )
    reject_counts = (
        get_rejected_records(validated)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("bad_records"))
    )

    def load_valid_records() -> None:
        failed_files = warehouse.replace(
            failed_files_table(dataset),
            reject_counts.where(F.col("bad_records") > budget),
        )
        valid_records = get_valid_records(validated)
        if failed_count := failed_files.count():
            log.warning(
                "%d %s files are not loaded, see %s",
                failed_count,
                dataset.name,
                failed_files_table(dataset),
            )
            valid_records = lookup_join(valid_records, failed_files, FILE_KEY, "anti")
        audit_cols = [
            instant(loaded_at).alias(LOADED_AT),
            F.col("file_name").alias(SOURCE_FILE),
        ]
        warehouse.reload(dataset, valid_records.select(*dataset.columns, *audit_cols))

    concurrently(
        warehouse.spark,
        call,
        [
            load_valid_records,
            lambda: warehouse.replace(
                rejects_table(dataset), get_rejected_records(validated)
            ),
        ],
    )
    return warehouse.raw(dataset, traced=True)


def load_all(
    records: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    budget: int = MAX_REJECTS_PER_FILE,
) -> None:
    """Reload all five raw tables concurrently."""

    def load(dataset: Dataset) -> None:
        load_dataset(records, dataset, warehouse, loaded_at, budget)

    concurrently(warehouse.spark, load, DATASETS)


def compute_control_totals(
    records: DataFrame, warehouse: Warehouse, budget: int = MAX_REJECTS_PER_FILE
) -> DataFrame:
    """Return each file's record counts, load status and loaded-row totals for reconciliation with the source."""
    source_counts = records.groupBy(*FILE_KEY).agg(
        F.count_if(F.col("record_no") != 0).alias("records")
    )
    rejects = reduce(
        DataFrame.unionByName,
        (warehouse.read(rejects_table(dataset)) for dataset in DATASETS),
    )
    reject_counts = rejects.groupBy(*FILE_KEY).agg(F.count("*").alias("bad_records"))
    row_metrics = reduce(
        DataFrame.unionByName,
        (_get_row_metrics(warehouse, dataset) for dataset in DATASETS),
    )
    metric_cols = row_metrics.drop(*FILE_KEY).columns
    totals = row_metrics.groupBy(*FILE_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    files = (
        source_counts.join(reject_counts, FILE_KEY, "left")
        .join(totals, FILE_KEY, "left")
        .fillna(0)
    )
    status = F.when(F.col("bad_records") > budget, "failed").otherwise("loaded")
    return files.select(
        *FILE_KEY, "records", "bad_records", status.alias("status"), *metric_cols
    )


def _get_row_metrics(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    def sum_ignoring_nulls(terms: Iterable[Column]) -> Column:
        return sum((F.coalesce(term, F.lit(0)) for term in terms), F.lit(0))

    string_cols = [field.name for field in dataset.fields if field.type == "string"]
    numeric_cols = [name for name in dataset.columns if name not in string_cols]
    return warehouse.raw(dataset, traced=True).select(
        F.lit(dataset.name).alias("dataset"),
        F.col(SOURCE_FILE).alias("file_name"),
        F.lit(1).alias("loaded_rows"),
        sum_ignoring_nulls(
            F.isnull(name).cast("int") for name in dataset.columns
        ).alias("null_fields"),
        sum_ignoring_nulls(F.length(name) for name in string_cols).alias("text_length"),
        sum_ignoring_nulls(F.abs(F.col(name).cast("double")) for name in numeric_cols)
        .cast("double")
        .alias("number_sum"),
    )


def load_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid records with their rejection reason so they can be fixed and resubmitted.

    Returns one row per rejected record. The reason is ``malformed`` if the quoting or field count is wrong;
    otherwise the first invalid field is reported as ``too_long`` or ``bad_number``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_known_records(spark, data_dir)
    rejects = [
        get_rejected_records(validate_records(records, dataset)) for dataset in DATASETS
    ]
    return warehouse.replace(QUARANTINE_TABLE, reduce(DataFrame.unionByName, rejects))


def load_orders_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    loaded_at: datetime = AS_OF,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Overwrite the raw orders table with the contents of the orders files.

    Returns the loaded rows: untrimmed text with load time and source file. Invalid records are quarantined. A file
    with more than ``budget`` of them is skipped entirely and listed in ``raw.raw_orders_failed_files``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_dataset(
        read_known_records(spark, data_dir), ORDERS, warehouse, loaded_at, budget
    )


def load_orders_typed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    loaded_at: datetime = AS_OF,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Load orders into a table with timestamp columns, rejecting records with unparseable timestamps.

    Accepts plain dates, ISO timestamps with optional fractional seconds, and month-first timestamps. Returns the
    loaded rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_dataset(
        read_known_records(spark, data_dir), TYPED_ORDERS, warehouse, loaded_at, budget
    ).drop(LOADED_AT)


def load_reviews_multiline(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    loaded_at: datetime = AS_OF,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Overwrite the raw reviews table, preserving line breaks, quotes and backslashes in free-text fields.

    Returns one row per valid record, including multiline records, from files with at most ``budget`` rejects.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_dataset(
        read_known_records(spark, data_dir), REVIEWS, warehouse, loaded_at, budget
    ).drop(LOADED_AT)


def load_all_datasets(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    loaded_at: datetime = AS_OF,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Reload all five raw tables and return the status and control totals of each file.

    The totals (rows, null fields, text length and the sum of absolute numeric values) are computed from the loaded
    rows, so the sender can verify that nothing was lost or altered.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_known_records(spark, data_dir)
    load_all(records, warehouse, loaded_at, budget)
    return compute_control_totals(records, warehouse, budget)
