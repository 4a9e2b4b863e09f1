"""Helpers for separating CSV headers from data records and resolving column positions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import unescaped, with_fields
from tillworks.schemas import DATASET_NAMES, DATASETS, FILE_KEY, Dataset
from tillworks.sources.tables import read_table

# Join key between a field and its header name: file, field count of the record, and 1-based position.
COLUMN_POSITION_KEY = [*FILE_KEY, "width", "position"]


def read_known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_records``, filtered to the five declared datasets."""
    return read_table(spark, data_dir, "csv_records").where(
        F.col("dataset").isin(DATASET_NAMES)
    )


def data_records(records: DataFrame) -> DataFrame:
    """Filter out the header record of each file."""
    return records.where(F.col("record_no") != 0)


def parse_headers(records: DataFrame) -> DataFrame:
    """Parse each file's column names into a ``header`` array, skipping headers with invalid quoting."""
    parsed = with_fields(records.where(F.col("record_no") == 0))
    return parsed.where(F.isnotnull("fields")).select(
        *FILE_KEY, F.transform("fields", unescaped).alias("header")
    )


def empty_header() -> Column:
    """Return an empty array, the fallback for a header that is missing or has invalid quoting."""
    return F.array().cast("array<string>")


def explode_header_columns(records: DataFrame) -> DataFrame:
    """Return one row per file and header name, with its first 1-based ``position`` and the header's ``width``."""
    exploded = parse_headers(records).withColumn(
        "column_name", F.explode(F.array_distinct("header"))
    )
    return exploded.select(*FILE_KEY, "column_name", *header_position_columns())


def header_position_columns() -> list[Column]:
    """Return expressions for the ``width`` of ``header`` and the first ``position`` of ``column_name`` in it."""
    return [
        F.size("header").alias("width"),
        column_position("header").alias("position"),
    ]


def column_position(array_col: str) -> Column:
    """Return the first 1-based position of ``column_name`` in ``array_col``, or null if it is absent."""
    return F.nullif(F.array_position(array_col, F.col("column_name")), F.lit(0)).cast(
        "int"
    )


def column_names_by_dataset(get_names: Callable[[Dataset], list[str]]) -> Column:
    """Return an array of the column names that ``get_names`` selects for each row's dataset."""
    map_args = [
        F.lit(item)
        for dataset in DATASETS
        for item in (dataset.name, ",".join(get_names(dataset)))
    ]
    return F.split(F.create_map(*map_args)[F.col("dataset")], ",")
