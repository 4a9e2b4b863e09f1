"""Data outside the raw tables: landed files queried in place, and the orders archive partitioned by month."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import ARCHIVE_CUTOFF
from tillworks.functions.text import normalize_code, trim_to_null
from tillworks.functions.times import instant, month_start, parse_timestamp_strict
from tillworks.ingest.landing import land
from tillworks.ingest.records import (
    explode_header_columns,
    parse_headers,
    column_names_by_dataset,
    read_known_records,
)
from tillworks.operators.skew import lookup_join
from tillworks.schemas import FILE_KEY, LOADED_AT, ORDERS
from tillworks.scratch import checkpointed
from tillworks.sources.lake import Lake
from tillworks.sources.landed_tables import (
    register_lake_views,
    register_landed_view,
    landed_view,
)
from tillworks.sources.tables import empty_dataframe, read_table, table_path
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import clean_order_columns

ARCHIVE_TABLE = "raw.orders_archive"
CURRENT_TABLE = "raw.orders_current"
HISTORY_VIEW = "raw.orders_history"


def profile_landed_tables(warehouse: Warehouse) -> DataFrame:
    """Profile each column in the landed headers: dataset row count, non-null count and total text length."""
    # Append a sentinel entry with a null key to each row, so rows are counted in the same pass.
    entries = "inline(array_append(map_entries(fields), named_struct('key', NULL, 'value', ''))) AS (column_name, text)"
    views = [
        warehouse.read(landed_view(name)).select(F.lit(name), F.expr(entries))
        for name in register_lake_views(warehouse)
    ]
    values = reduce(
        DataFrame.union,
        views,
        empty_dataframe(
            warehouse.spark, "dataset string, column_name string, text string"
        ),
    )
    metrics = [
        F.count("text").alias("filled_values"),
        F.sum(F.length("text")).alias("text_length"),
    ]
    stats = checkpointed(values.groupBy("dataset", "column_name").agg(*metrics))
    row_counts = stats.where(F.isnull("column_name")).selectExpr(
        "dataset", "filled_values AS table_rows"
    )
    first_parts = (
        Lake(warehouse.spark, warehouse.root).records().where(F.col("part") == 0)
    )
    header_fields = (
        explode_header_columns(first_parts).select("dataset", "column_name").distinct()
    )
    return (
        header_fields.join(row_counts, "dataset", "left")
        .join(stats, header_fields.columns, "left")
        .fillna(0)
    )


def archive_orders(
    raw_orders: DataFrame, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Split orders into a month-partitioned archive and a current table, and return the view over both.

    Both tables are rebuilt from the unmodified input, so retrying an interrupted run never drops or duplicates rows.
    """
    purchased_at = parse_timestamp_strict("order_purchase_timestamp")
    should_archive = F.coalesce(purchased_at < instant(cutoff), F.lit(False))
    archived = raw_orders.where(should_archive).withColumn(
        "purchase_month", F.trunc(purchased_at, "month")
    )
    warehouse.replace(ARCHIVE_TABLE, archived, partition_by=["purchase_month"])
    warehouse.replace(CURRENT_TABLE, raw_orders.where(~should_archive))
    selects = [
        f"SELECT '{location}' AS location, {', '.join(raw_orders.columns)} FROM {warehouse.sql_name(table)}"
        for location, table in (("archive", ARCHIVE_TABLE), ("current", CURRENT_TABLE))
    ]
    warehouse.publish_view(HISTORY_VIEW, " UNION ALL ".join(selects))
    return warehouse.read(HISTORY_VIEW)


def query_files_in_place(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the orders files and count orders by month and status without loading them into a table.

    Columns are resolved from each file's own header, so added or reordered columns are supported. Returns one row per
    purchase month and status, with counts of records, distinct orders, on-time records and source files.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "csv_records").where(
        F.col("dataset") == ORDERS.name
    )
    land(
        records, warehouse, table_path(data_dir, "csv_records"), "query_files_in_place"
    )
    return (
        clean_order_columns(register_landed_view(warehouse, ORDERS.name))
        .groupBy("order_month", "order_status")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(trim_to_null("order_id")).alias("distinct_orders"),
            F.count_if("delivered_on_time").alias("on_time_records"),
            F.count_distinct("file_name").alias("files"),
        )
    )


def lake_external_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Show how schema drift affects the lake views, ``raw.landed_<dataset>``.

    Lands the files whose header exactly matches the declared schema first, then all files. Returns one row per
    landing, dataset and column, with the view's row count and the column's non-null count and total text length.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_known_records(spark, data_dir)
    conforming_files = parse_headers(records).where(
        F.col("header") == column_names_by_dataset(lambda dataset: dataset.columns)
    )
    conforming_records = lookup_join(
        records, checkpointed(conforming_files), FILE_KEY, "semi"
    )
    profiles = []
    for landing_no, batch in enumerate([conforming_records, records], start=1):
        land(
            batch,
            warehouse,
            table_path(data_dir, "csv_records"),
            "lake_external_tables",
        )
        profiles.append(
            checkpointed(
                profile_landed_tables(warehouse).select(
                    F.lit(landing_no).alias("landing_no"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def archive_order_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive orders purchased before ``cutoff`` and summarize the archive and current tables together.

    Archived orders are partitioned by purchase month; all others, including undated orders, go to the current table.
    Returns the row count, distinct order count and latest load time for each location, month and status.
    """
    history = archive_orders(
        read_table(spark, data_dir, "raw_orders"),
        warehouse or Warehouse.scratch(spark),
        cutoff,
    )
    return history.groupBy(
        "location",
        month_start(parse_timestamp_strict("order_purchase_timestamp")).alias(
            "order_month"
        ),
        normalize_code("order_status").alias("order_status"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.max(LOADED_AT).alias("last_load"),
    )
