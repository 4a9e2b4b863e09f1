"""Initialise the raw layer and describe its tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import DATASETS, Dataset
from tillworks.session import concurrently
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create the raw tables if they do not exist. Existing tables keep their rows."""
    for dataset in DATASETS:
        warehouse.create_raw_table(dataset)


def describe_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's position, type, row count and null count, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    summary = df.agg(F.array(*column_stats).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def warehouse_setup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the layers and raw tables, seed empty tables from ``data_dir``, and describe their columns.

    Idempotent: existing tables keep their rows. Returns one row per table column, with its type and null count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    create_raw_tables(warehouse)

    def seed_if_empty(dataset: Dataset) -> None:
        if warehouse.raw(dataset).isEmpty():
            warehouse.reload(dataset, read_table(spark, data_dir, dataset.table))

    concurrently(spark, seed_if_empty, DATASETS)
    # Downstream jobs rerun setup on start, so do the same here to report the tables as those jobs will see them.
    reopened = Warehouse(spark, warehouse.root, warehouse.name)
    create_raw_tables(reopened)
    return reduce(
        DataFrame.unionByName,
        (describe_table(reopened.raw(dataset), dataset.table) for dataset in DATASETS),
    )
