"""Publish the models with consistent tier thresholds and generate their data dictionary."""

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.money import sum_or_zero
from tillworks.ingest.setup import describe_table
from tillworks.marts.customer_mart import MART_TABLE, publish_mart
from tillworks.marts.sales import (
    SUMMARY_INPUT_COLUMNS,
    TIER_COUNTS,
    recount_tiers,
    summarise_payments,
    summarise_state_months,
)
from tillworks.quality.suites import SUITES
from tillworks.scratch import checkpointed
from tillworks.session import concurrently
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import (
    STAGING_VIEW,
    register_external_sources,
    is_delivered,
    publish_staging_view,
    read_weighted,
)
from tillworks.staging.tiers import update_tiers, load_tiers

STATE_MONTH_TABLE = "marts.sales_by_state_month"
PAYMENT_MIX_TABLE = "marts.payment_mix"


class TieredBuild(NamedTuple):
    """The delivered sales that the reports were built from, and their summary by state and month."""

    sales: DataFrame
    state_months: DataFrame


def publish_tiered_models(
    data_dir: str, warehouse: Warehouse, previous_build: TieredBuild | None = None
) -> TieredBuild:
    """Publish the staging view and the two tiered reports using the warehouse's tier thresholds.

    Joins, distinct counts and medians do not depend on the thresholds, so they are reused from ``previous_build``,
    which must come from the same run.
    """
    publish_staging_view(warehouse, register_external_sources(warehouse, data_dir))
    if previous_build is None:
        delivered = read_weighted(warehouse.spark, data_dir, warehouse).where(
            is_delivered()
        )
        required_cols = [
            *SUMMARY_INPUT_COLUMNS,
            "order_status",
            "max_installments",
            "payment_methods_used",
        ]
        sales = checkpointed(delivered.select(*required_cols))
        summarise = summarise_state_months
    else:
        sales = previous_build.sales.withColumn(
            "order_value_tier", F.expr(load_tiers(warehouse).of_sql("order_value"))
        )
        summarise = partial(recount_tiers, previous_build.state_months)
    report_builders = {
        STATE_MONTH_TABLE: summarise,
        PAYMENT_MIX_TABLE: summarise_payments,
    }

    def publish_report(name: str) -> DataFrame:
        table = PublishedTable(warehouse, name)
        return table.publish(table.write_edition(report_builders[name](sales)))

    state_months, _ = concurrently(warehouse.spark, publish_report, report_builders)
    return TieredBuild(sales, state_months)


def count_tiers(warehouse: Warehouse) -> DataFrame:
    """Count delivered order rows by month and tier in each published model."""

    def sum_by_tier(row_count: Column) -> list[Column]:
        return [
            sum_or_zero(F.when(F.col("order_value_tier") == tier, row_count))
            for tier in TIER_COUNTS.values()
        ]

    def aggregate_by_month(
        table: str, counts: list[Column], condition: Column
    ) -> DataFrame:
        return (
            warehouse.read(table)
            .where(condition)
            .groupBy(F.lit(table.partition(".")[2]), "order_month")
            .agg(*counts)
        )

    model_counts = [
        aggregate_by_month(STAGING_VIEW, sum_by_tier(F.lit(1)), is_delivered()),
        aggregate_by_month(
            STATE_MONTH_TABLE, list(map(F.sum, TIER_COUNTS)), F.lit(True)
        ),
        aggregate_by_month(
            PAYMENT_MIX_TABLE, sum_by_tier(F.col("order_rows")), F.lit(True)
        ),
    ]
    return reduce(DataFrame.union, model_counts).toDF(
        "model_name", "order_month", *TIER_COUNTS
    )


def data_dictionary(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the catalog metadata, data tests and null count for each column of a published model."""
    (layer, name), df = table.split("."), warehouse.read(table)
    comments = [field.metadata.get("comment", "") for field in df.schema]
    tests = sorted(SUITES[name], key=lambda test: test.rule)
    rules = [
        ",".join(test.rule for test in tests if test.column_name == column)
        for column in df.columns
    ]
    return describe_table(df, name).select(
        F.lit(layer).alias("layer"),
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        F.element_at(F.lit(comments), F.col("ordinal")).alias("description"),
        F.element_at(F.lit(rules), F.col("ordinal")).alias("tests"),
        "row_count",
        "null_count",
    )


def apply_tier_thresholds(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    high: float = 300,
    medium: float = 50,
) -> DataFrame:
    """Update the warehouse's tier thresholds and republish every model that uses them.

    Later runs use the new thresholds, and the reports retain a version built with the old ones. Returns each
    model's delivered order row counts by month and tier, which match across models.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    previous_build = None
    if not PublishedTable(warehouse, STATE_MONTH_TABLE).editions():
        previous_build = publish_tiered_models(data_dir, warehouse)
    tiers = update_tiers(warehouse, high, medium)
    publish_tiered_models(data_dir, warehouse, previous_build)
    thresholds = [
        F.lit(float(value)).alias(f"{name}_threshold")
        for name, value in vars(tiers).items()
    ]
    return count_tiers(warehouse).select(
        "model_name", "order_month", *thresholds, *TIER_COUNTS
    )


def model_documentation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the staging view and the mart, and generate their data dictionary from the catalog.

    Returns one row per column, with its type, description, data tests and null count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_staging_view(warehouse, register_external_sources(warehouse, data_dir))
    publish_mart(read_weighted(spark, data_dir), warehouse, as_of)
    return data_dictionary(warehouse, STAGING_VIEW).unionByName(
        data_dictionary(warehouse, MART_TABLE)
    )
