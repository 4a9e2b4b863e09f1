"""Raw layer audits: freshness, load volumes, referential integrity, duplicate keys and timestamp validity."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.money import sum_or_zero
from tillworks.functions.text import has_text, trim_to_null
from tillworks.functions.times import days_between, month_start, parse_timestamp_strict
from tillworks.schemas import (
    CUSTOMERS,
    DATASETS,
    LOADED_AT,
    ORDER_TIMES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    Dataset,
)
from tillworks.sources.tables import read_table

# Each entry is (parent table, key column, child tables that reference it).
FOREIGN_KEYS = (
    ("raw_customers", "customer_id", ["raw_orders"]),
    ("raw_orders", "order_id", ["raw_payments", "raw_reviews", "raw_order_items"]),
    ("raw_products", "product_id", ["raw_order_items"]),
    ("raw_sellers", "seller_id", ["raw_order_items"]),
)
LOAD_VOLUME_FACTOR = 1.5

_BASELINE_LOADS = 7
_PRECEDING_TIME_COLUMNS = {
    "order_approved_at": "order_purchase_timestamp",
    "order_delivered_carrier_date": "order_approved_at",
    "order_delivered_customer_date": "order_delivered_carrier_date",
    "order_estimated_delivery_date": "order_purchase_timestamp",
}


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and latest load time of each table, sorted by table name."""
    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(LOADED_AT).alias("last_load"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


def compare_load_volumes(
    tables: Mapping[str, DataFrame], factor: float, as_of: date
) -> DataFrame:
    """Compare each table's daily row count with the mean of its previous seven loads.

    Every day from a table's first load to ``as_of`` is listed, and ``as_of`` is included even for an empty table.
    The windows run on aggregated data, with one row per table and day.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, got {factor}")
    load_dates = [
        df.select(
            F.lit(name).alias("table_name"),
            F.col(LOADED_AT).cast("date").alias("load_date"),
        )
        for name, df in tables.items()
    ]
    loads = (
        reduce(DataFrame.unionByName, load_dates)
        .groupBy("table_name", "load_date")
        .agg(F.count("*").alias("row_count"))
    )
    as_of_rows = loads.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))), F.lit(as_of), F.lit(None)
    )
    date_spine = F.explode(F.sequence(F.min("load_date"), F.lit(as_of))).alias(
        "load_date"
    )
    daily = (
        loads.union(as_of_rows)
        .groupBy("table_name")
        .agg(date_spine)
        .join(loads, ["table_name", "load_date"], "full")
    )

    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_load = F.max(F.when(F.isnotnull("row_count"), F.col("load_date"))).over(
        prior_days_window
    )
    loads_window = Window.partitionBy("table_name", F.isnull("row_count")).orderBy(
        "load_date"
    )
    daily = daily.withColumn(
        "mean",
        F.avg("row_count").over(loads_window.rowsBetween(1 - _BASELINE_LOADS, 0)),
    )
    volume_status = (
        F.when(F.col("row_count") == 0, "missed")
        .when(F.isnull("usual_rows"), "first")
        .when(F.col("row_count") * factor <= F.col("usual_rows"), "low")
        .when(F.col("row_count") >= F.col("usual_rows") * factor, "high")
        .otherwise("usual")
    )
    with_baseline = daily.select(
        "*",
        days_between(previous_load, "load_date").alias("days_since_previous"),
        F.last("mean", ignorenulls=True).over(prior_days_window).alias("usual_rows"),
    )
    return (
        with_baseline.drop("mean")
        .fillna(0, ["row_count"])
        .withColumn("volume", volume_status)
    )


def count_orphans(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count, per child table, the rows with a null or blank key and the rows whose key is not in ``parent``.

    Uses a union and aggregation instead of joins, so partial aggregation collapses hot keys before the shuffle.
    """

    def build_child_metrics(child: str) -> Column:
        is_orphan = F.expr(f"key IS NOT NULL AND parent = 0 AND {child} > 0")
        return F.struct(
            F.lit(child).alias("child_table"),
            sum_or_zero(child).alias("child_rows"),
            sum_or_zero(F.when(F.isnull("key"), F.col(child))).alias("keyless_rows"),
            sum_or_zero(F.when(is_orphan, F.col(child))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    tables = {"parent": parent, **children}
    tagged_keys = [
        df.select(trim_to_null(key), F.lit(index))
        for index, df in enumerate(tables.values())
    ]
    return (
        reduce(DataFrame.union, tagged_keys)
        .toDF("key", "side")
        .groupBy("key")
        .agg(
            *(
                F.count_if(F.col("side") == index).alias(name)
                for index, name in enumerate(tables)
            )
        )
        .agg(F.array(*map(build_child_metrics, children)).alias("reports"))
        .select(F.inline("reports"))
    )


def find_duplicate_keys(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the duplicate keys in the first column of ``dataset``, with the number of distinct versions of each."""
    key, *value_columns = dataset.columns
    return (
        raw_df.where(has_text(key))
        .groupBy(
            F.lit(dataset.table).alias("table_name"), F.trim(key).alias("key_value")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*value_columns)).alias("versions"),
            F.min(LOADED_AT).alias("first_load"),
            F.max(LOADED_AT).alias("last_load"),
        )
        .where(F.col("row_count") > 1)
    )


def check_order_times(raw_orders: DataFrame) -> DataFrame:
    """Count missing, unparseable and out-of-order values per load month and timestamp column."""

    def build_column_metrics(name: str) -> Column:
        parsed = F.col(f"parsed_{name}")
        predecessor = F.col(f"parsed_{_PRECEDING_TIME_COLUMNS.get(name, name)}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.trim(name) == "").alias("blank_rows"),
            F.count(parsed).alias("parsed_rows"),
            F.count_if(has_text(name) & parsed.isNull()).alias("unreadable_rows"),
            F.count_if(parsed < predecessor).alias("out_of_order_rows"),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )

    return (
        raw_orders.withColumns(
            {f"parsed_{name}": parse_timestamp_strict(name) for name in ORDER_TIMES}
        )
        .groupBy(month_start(LOADED_AT).alias("load_month"))
        .agg(F.array(*map(build_column_metrics, ORDER_TIMES)).alias("columns"))
        .select("load_month", F.inline("columns"))
    )


def _read_raw_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset.table: read_table(spark, data_dir, dataset.table)
        for dataset in DATASETS
    }


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and latest load time of each raw table.

    Returns one row per table, including empty tables, sorted by table name.
    """
    return audit_tables(_read_raw_layer(spark, data_dir))


def daily_load_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = LOAD_VOLUME_FACTOR,
    as_of: date = AS_OF.date(),
) -> DataFrame:
    """Detect missed, partial or duplicated loads.

    Returns one row per raw table and day up to ``as_of``, with the days since the previous load. ``volume`` is
    ``missed`` for a day with no rows, and ``low`` or ``high`` if the row count differs from the mean of the previous
    seven loads by a factor of at least ``factor``.
    """
    return compare_load_volumes(_read_raw_layer(spark, data_dir), factor, as_of)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows whose foreign key has no match in the parent table.

    Returns one row per relationship in ``FOREIGN_KEYS``. Blank keys are counted separately from unmatched keys.
    """
    reports = []
    for parent, key, children in FOREIGN_KEYS:
        child_tables = {child: read_table(spark, data_dir, child) for child in children}
        counts = count_orphans(read_table(spark, data_dir, parent), child_tables, key)
        relationship_columns = [
            "child_table",
            F.lit(key).alias("key_column"),
            F.lit(parent).alias("parent_table"),
        ]
        reports.append(counts.select(*relationship_columns, *counts.columns[1:]))
    return reduce(DataFrame.unionByName, reports)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting versions.

    Covers orders, customers, products and reviews. ``versions`` is 1 if all rows for a key hold the same data.
    """
    datasets = (ORDERS, CUSTOMERS, PRODUCTS, REVIEWS)
    reports = [
        find_duplicate_keys(read_table(spark, data_dir, dataset.table), dataset)
        for dataset in datasets
    ]
    return reduce(DataFrame.unionByName, reports)


def order_time_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order timestamps that are missing, silently parsed to null, or out of order.

    Returns one row per load month and timestamp column, to help identify when the export format changed.
    """
    return check_order_times(read_table(spark, data_dir, "raw_orders"))
