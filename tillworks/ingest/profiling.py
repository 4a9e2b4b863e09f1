"""Profile CSV files before loading: file sizes, columns, inferred types and schema drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import (
    field_error_conditions,
    is_finite,
    try_cast_field,
    unescaped,
    with_fields,
)
from tillworks.functions.times import parse_timestamp_strict
from tillworks.ingest.records import (
    COLUMN_POSITION_KEY,
    data_records,
    explode_header_columns,
    parse_headers,
    empty_header,
    column_names_by_dataset,
    header_position_columns,
    column_position,
    read_known_records,
)
from tillworks.schemas import DATASETS, FILE_KEY, Field
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse

MIN_FILE_MB = 0.1
BYTES_PER_MB = 1 << 20
CATALOG_TABLE = "raw.column_catalog"

_BIGINT_PATTERN = r"^[+-]?\d{1,18}\z"


def count_matching_values(
    columns: DataFrame, records: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Add to ``columns`` the number of non-empty values matching each check, a predicate on the ``value`` column.

    Only records with valid quoting and the same field count as their header are included. Values are aggregated by
    position before the join to header names, so the records themselves are never shuffled.
    """
    fields = with_fields(data_records(records)).select(
        *FILE_KEY,
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("index", "value"),
    )
    counts = (
        fields.where(F.col("value") != "")
        .withColumns(
            {"value": unescaped(F.col("value")), "position": F.col("index") + 1}
        )
        .groupBy(*COLUMN_POSITION_KEY)
        .agg(
            *(
                F.count(F.when(condition, 1)).alias(name)
                for name, condition in checks.items()
            )
        )
    )
    return columns.join(counts, COLUMN_POSITION_KEY, "left").fillna(0, list(checks))


def measure_file_sizes(records: DataFrame, min_mb: float = MIN_FILE_MB) -> DataFrame:
    """Compute the size of each file and flag those smaller than ``min_mb`` MiB."""
    sizes = records.groupBy(*FILE_KEY).agg(
        F.sum(F.octet_length("record_text") + 1).alias("size_bytes")
    )
    size_mb = F.col("size_bytes") / BYTES_PER_MB
    return sizes.withColumns(
        {
            "size_mb": size_mb,
            "status": F.when(size_mb < min_mb, "too_small").otherwise("valid"),
        }
    )


def find_schema_drift(records: DataFrame) -> DataFrame:
    """Compare each file's header and values with the declared schema of its dataset."""
    column_names = (
        records.select(*FILE_KEY)
        .distinct()
        .join(parse_headers(records), FILE_KEY, "left")
        .withColumn("header", F.coalesce("header", empty_header()))
        .withColumn(
            "declared", column_names_by_dataset(lambda dataset: dataset.columns)
        )
        .withColumn("column_name", F.explode(F.array_union("declared", "header")))
    )
    columns = column_names.select(
        *FILE_KEY,
        "column_name",
        column_position("declared").alias("declared_position"),
        *header_position_columns(),
    )
    status = (
        F.when(F.col("declared_position").isNull(), "added")
        .when(F.col("position").isNull(), "missing")
        .when(F.col("position") != F.col("declared_position"), "moved")
        .otherwise("same")
    )
    mismatch_count = F.coalesce(
        *(
            F.expr(
                f"if(dataset = '{dataset.name}' AND column_name = '{field.name}', {_type_check_name(field)}, NULL)"
            )
            for dataset in DATASETS
            for field in dataset.fields
        )
    )
    return count_matching_values(columns, records, _type_mismatch_checks()).select(
        *FILE_KEY,
        "column_name",
        "declared_position",
        F.col("position").alias("header_position"),
        status.alias("status"),
        F.when(F.col("position").isNotNull(), mismatch_count).alias("misfit_values"),
    )


def _type_check_name(field: Field) -> str:
    return f"not_{field.type}{field.width or ''}"


def _type_mismatch_checks() -> dict[str, Column]:
    """Build one mismatch check per declared type and width, restricted to the datasets that use it."""
    value, checks = F.col("value"), {}
    for check_name, field in {
        _type_check_name(field): field
        for dataset in DATASETS
        for field in dataset.fields
    }.items():
        dataset_names = [
            dataset.name
            for dataset in DATASETS
            if check_name in map(_type_check_name, dataset.fields)
        ]
        (is_mismatch,) = field_error_conditions(
            value, try_cast_field(value, field.type), field
        ).values()
        checks[check_name] = F.col("dataset").isin(dataset_names) & is_mismatch
    return checks


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return one row per dataset and column name, with the narrowest type that fits all its values."""
    checks = {
        "value_count": F.lit(True),
        "integer_values": F.col("value").rlike(_BIGINT_PATTERN),
        "number_values": is_finite(try_cast_field(F.col("value"), "double")),
        "time_values": parse_timestamp_strict("value").isNotNull(),
    }
    column_stats = (
        count_matching_values(explode_header_columns(records), records, checks)
        .groupBy("dataset", "column_name")
        .agg(F.count("*").alias("files"), *(F.sum(name).alias(name) for name in checks))
    )
    value_count = F.col("value_count")
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(value_count == F.col("integer_values"), "bigint")
        .when(value_count == F.col("number_values"), "double")
        .when(value_count == F.col("time_values"), "timestamp")
        .otherwise("string")
    )
    return column_stats.withColumn("inferred_type", inferred_type)


def landing_file_sizes(
    spark: SparkSession, data_dir: str, *, min_mb: float = MIN_FILE_MB
) -> DataFrame:
    """Check every source file against a minimum size to catch empty or truncated uploads.

    Returns one row per file of any dataset, with its size and the status ``valid`` or ``too_small``.
    """
    return measure_file_sizes(read_table(spark, data_dir, "csv_records"), min_mb)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, missing and reordered columns and type mismatches in each source file.

    Loads map fields by position, so undetected drift would silently put values in the wrong columns. Returns one row
    per file and column name found in either the header or the declared schema.
    """
    return find_schema_drift(read_known_records(spark, data_dir))


def catalog_column_types(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Crawl all source files, including undeclared datasets, and write their inferred column types to the catalog.

    Returns one row per dataset and column name, with counts of values that parse as integers, numbers and timestamps.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        CATALOG_TABLE, infer_column_types(read_table(spark, data_dir, "csv_records"))
    )
