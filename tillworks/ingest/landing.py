"""Landing: validate each source file and copy the valid ones, unchanged, into the lake.

Records are scanned twice: once to aggregate the null patterns that all checks are derived from, and once to write.
"""

import logging
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import unescaped, with_fields
from tillworks.functions.times import instant
from tillworks.ingest.records import (
    COLUMN_POSITION_KEY,
    empty_header,
    column_names_by_dataset,
    header_position_columns,
    read_known_records,
)
from tillworks.operators.skew import lookup_join
from tillworks.schemas import DATASET_NAMES, FILE_KEY, READ_ERROR
from tillworks.scratch import checkpointed
from tillworks.session import concurrently
from tillworks.sources.lake import Lake, has_safe_file_name
from tillworks.sources.landed_tables import refresh_landed_table
from tillworks.sources.tables import table_path
from tillworks.sources.warehouse import Warehouse

LINEAGE_TABLE = "raw.landing_lineage"
NULL_WARNING_PCT = 10

_LINEAGE_COLUMNS = (
    "source",
    "uploaded_at",
    "row_count",
    "column_count",
    "job_name",
    "sparse_columns",
    "landed_path",
    "checksum",
    "write_error",
)

log = logging.getLogger(__name__)


def checksum() -> Column:
    """Compute an order-independent checksum by summing the CRC-32 of each record."""
    return F.sum(F.crc32("record_text"))


def count_null_patterns(records: DataFrame) -> DataFrame:
    """Count each file's ``data_records`` per pattern of non-empty (``filled``) fields, plus a ``header`` row."""
    is_header = F.col("record_no") == 0
    read_error = (
        F.col(READ_ERROR)
        if READ_ERROR in records.columns
        else F.lit(None).cast("string")
    )
    grouped = with_fields(records).groupBy(
        *FILE_KEY,
        read_error.alias(READ_ERROR),
        F.when(is_header, F.transform("fields", unescaped)).alias("header"),
        F.transform("fields", lambda field: field != "").alias("filled"),
    )
    multiline = F.bool_or(F.col("record_text").contains("\n")).alias("multiline")
    record_count = F.count_if(~is_header).alias("data_records")
    return checkpointed(
        grouped.agg(record_count, multiline, checksum().alias("checksum"))
    )


def validate_files(null_patterns: DataFrame) -> DataFrame:
    """Return one validation result per file of a declared dataset.

    ``error`` is null if the file is readable, has data records and contains all required columns.
    """
    files = null_patterns.groupBy(*FILE_KEY).agg(
        F.sum("data_records").alias("row_count"),
        F.bool_or("multiline").alias("multiline"),
        F.sum("checksum").alias("checksum"),
        F.max(READ_ERROR).alias(READ_ERROR),
        F.coalesce(F.max("header"), empty_header()).alias("header"),
        column_names_by_dataset(lambda dataset: dataset.required).alias("required"),
    )
    missing = F.array_except("required", "header")
    validation_error = F.when(F.col("row_count") == 0, "empty").when(
        F.size(missing) > 0, "missing_columns"
    )
    return files.withColumns(
        {
            "column_count": F.size("header"),
            "missing_columns": F.array_join(missing, ","),
            "error": F.coalesce(READ_ERROR, validation_error),
        }
    )


def compute_null_rates(null_patterns: DataFrame, files: DataFrame) -> DataFrame:
    """Compute null rates for required columns of valid ``files``. Empty fields and malformed records count as null."""
    fields = null_patterns.select(
        *FILE_KEY,
        "data_records",
        F.size("filled").alias("width"),
        F.posexplode("filled"),
    )
    non_null_counts = (
        fields.where("col")
        .withColumn("position", F.col("pos") + 1)
        .groupBy(*COLUMN_POSITION_KEY)
        .sum("data_records")
    )
    required = files.where(F.isnull("error")).withColumn(
        "column_name", F.explode("required")
    )
    columns = required.select(
        *FILE_KEY, "column_name", "row_count", *header_position_columns()
    )
    null_count = F.col("row_count") - F.coalesce("values", F.lit(0))
    return columns.join(
        non_null_counts.toDF(*COLUMN_POSITION_KEY, "values"),
        COLUMN_POSITION_KEY,
        "left",
    ).select(
        *FILE_KEY,
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        (null_count * 100 / F.col("row_count")).alias("null_pct"),
        (null_count * 100 > F.col("row_count") * NULL_WARNING_PCT).alias("warning"),
    )


def land_delivery(
    records: DataFrame,
    warehouse: Warehouse,
    source: str,
    job_name: str,
    uploaded_at: datetime | None = None,
) -> DataFrame:
    """Land the valid files in the warehouse's lake, record their lineage and return full metadata for every file.

    A delivery is a full export: its valid files overwrite all landed files of their dataset. A dataset with no valid
    file keeps its previous files, but they do not count as part of this delivery. If a dataset cannot be written, its
    files get the error ``write_failed`` with the message in ``write_error``, and the other datasets are still landed.
    """
    records = records.where(F.col("dataset").isin(DATASET_NAMES))
    files = _inspect_files(records)
    is_valid = F.isnull("error")
    valid_records = lookup_join(
        records, files.where(~is_valid).select(*FILE_KEY), FILE_KEY, "anti"
    )
    lake = Lake(warehouse.spark, warehouse.root)
    landed_digests = {}
    errors = {}

    def write_dataset(delivery: Row) -> None:
        try:
            lake.replace(
                delivery.dataset,
                valid_records.where(F.col("dataset") == delivery.dataset),
                delivery.plain,
            )
        except (OSError, Py4JJavaError, PySparkException) as error:
            errors[delivery.dataset] = str(
                getattr(error, "java_exception", error)
            ).partition("\n")[0]
            log.error(
                "dataset %s could not be landed: %s",
                delivery.dataset,
                errors[delivery.dataset],
            )
        else:
            landed_digests[delivery.dataset] = delivery.digest
            refresh_landed_table(warehouse, delivery.dataset)

    # Record an empty delivery first, so previously landed files are not attributed to this one after a crash.
    lake.record_delivery({})
    concurrently(
        warehouse.spark, write_dataset, _summarize_deliveries(files.where(is_valid))
    )
    lake.record_delivery(landed_digests)

    error_map = F.create_map(
        *(F.lit(item) for pair in errors.items() for item in pair)
    ).cast("map<string, string>")
    write_error = F.when(is_valid, error_map[F.col("dataset")])
    is_landed = is_valid & F.isnull(write_error)
    metadata = {
        "source": F.lit(source),
        "job_name": F.lit(job_name),
        "uploaded_at": F.when(
            is_landed, instant(uploaded_at or datetime.now(UTC).replace(tzinfo=None))
        ),
        "landed_path": F.when(is_landed, lake.file_path()),
        "write_error": write_error,
        "error": F.when(F.isnotnull(write_error), "write_failed").otherwise(
            F.col("error")
        ),
    }
    warehouse.append(
        LINEAGE_TABLE,
        files.where(is_valid)
        .withColumns(metadata)
        .select(*FILE_KEY, *_LINEAGE_COLUMNS),
    )
    return files.withColumns(metadata)


def land(
    records: DataFrame,
    warehouse: Warehouse,
    source: str,
    job_name: str = "land_datasets",
) -> DataFrame:
    """Run :func:`land_delivery` and return the status of each file."""
    status = F.when(F.isnull("error"), "success").otherwise("failed").alias("status")
    files = land_delivery(records, warehouse, source, job_name)
    return files.select(
        *FILE_KEY, "row_count", "column_count", "missing_columns", "error", status
    )


def _inspect_files(records: DataFrame) -> DataFrame:
    """Validate each file and add ``sparse_columns``, the required columns above the null rate warning threshold."""
    null_patterns = count_null_patterns(records)
    files = validate_files(null_patterns)
    sparse_columns = F.array_join(
        F.sort_array(F.collect_list("column_name")), ","
    ).alias("sparse_columns")
    warnings = (
        compute_null_rates(null_patterns, files)
        .where("warning")
        .groupBy(*FILE_KEY)
        .agg(sparse_columns)
    )
    return checkpointed(files.join(warnings, FILE_KEY, "left"))


def _summarize_deliveries(valid_files: DataFrame) -> list[Row]:
    """Collect one row per dataset with a valid file (at most five), and log missing datasets and sparse columns."""
    is_plain = F.bool_and(has_safe_file_name() & ~F.col("multiline")).alias("plain")
    digest = F.bit_xor(F.xxhash64("file_name", "checksum")).alias("digest")
    sparse_columns = F.collect_set("sparse_columns").alias("sparse")
    deliveries = (
        valid_files.groupBy("dataset").agg(sparse_columns, is_plain, digest).collect()
    )
    for name in sorted(
        set(DATASET_NAMES) - {delivery.dataset for delivery in deliveries}
    ):
        log.warning("no valid file of dataset %s was delivered; it is skipped", name)
    for name, sparse_column_lists, *_ in deliveries:
        for column in sorted(
            {column for columns in sparse_column_lists for column in columns.split(",")}
        ):
            log.warning(
                "%s.%s is over %d%% null in some files, see %s",
                name,
                column,
                NULL_WARNING_PCT,
                LINEAGE_TABLE,
            )
    return deliveries


def land_datasets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the source files and land the valid ones, with lineage and a status summary.

    Returns one row per file across the five datasets. A file fails and is not landed if it has no data records or its
    header lacks a required column. Write errors also mark files as failed, and the summary is still returned.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return land(
        read_known_records(spark, data_dir),
        warehouse,
        table_path(data_dir, "csv_records"),
    )


def landing_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every required column in each valid source file, flagging rates above 10 percent.

    Returns one row per file and required column. A field counts as null if it is empty or its record is malformed.
    """
    null_patterns = count_null_patterns(read_known_records(spark, data_dir))
    return compute_null_rates(null_patterns, validate_files(null_patterns))
