"""Data quality test suites for the sources, the staged orders and the mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.marts.customer_mart import MART_TABLE, build_mart
from tillworks.marts.rfm import CUSTOMER_KEY, RFM_MEASURES, RFM_SCORES, SEGMENT_RULES
from tillworks.quality.rules import (
    accepted_values,
    not_negative,
    not_null,
    run_tests,
    unique,
    with_failed_rules,
)
from tillworks.scratch import checkpointed
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.tables import RawTables, read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.model import VALUE_TIERS
from tillworks.staging.orders import read_amounts, read_weighted, stage_orders
from tillworks.staging.tiers import load_tiers

CLEAN_TABLE = "staging.stg_orders_clean"
QUARANTINE_TABLE = "staging.stg_orders_quarantine"

# The statuses that the order system may report.
ORDER_STATUSES = (
    "CREATED",
    "APPROVED",
    "INVOICED",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "CANCELED",
    "UNAVAILABLE",
)

SUITES = {
    "raw_orders": not_null(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    ),
    "raw_customers": not_null("customer_id", "customer_unique_id"),
    "raw_payments": not_null("order_id", "payment_value"),
    "stg_orders": [
        *not_null(
            "order_id",
            "customer_id",
            "customer_unique_id",
            "order_status",
            "order_purchase_timestamp",
        ),
        *not_null("order_date", "delivered_on_time", "order_value", "order_value_tier"),
        unique("order_id"),
        accepted_values("order_status", ORDER_STATUSES),
        accepted_values("order_value_tier", VALUE_TIERS),
        not_negative("order_value"),
    ],
    "mart_sales_analytics": [
        *not_null("customer_unique_id", "customer_state", *RFM_MEASURES, *RFM_SCORES),
        *not_null(
            "rfm_total_score", "customer_segment", "first_order_date", "last_order_date"
        ),
        unique("customer_unique_id"),
        accepted_values("customer_segment", tuple(SEGMENT_RULES)),
    ],
}

# The composite keys that define each table's grain. These tests are informational and not part of the quality gate.
GRAIN_TESTS = {
    "raw_payments": [unique("order_id", "payment_sequential")],
    "raw_order_items": [unique("order_id", "item_no")],
    "raw_reviews": [unique("review_id", "order_id")],
    "mart_sales_analytics": [unique(*CUSTOMER_KEY)],
}


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null tests on the raw orders, customers and payments.

    Returns one row per test, with its counts of failing rows and distinct failing values.
    """
    return run_tests(RawTables.read(spark, data_dir).by_table_name(), SUITES)


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, uniqueness, accepted-value and order-value tests on the staged orders.

    Returns one row per test, with its counts of failing rows and distinct failing values.
    """
    return run_tests({"stg_orders": read_amounts(spark, data_dir)}, SUITES)


def mart_tests(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the not-null, uniqueness and accepted-value tests on the customer mart.

    Returns one row per test. A customer with two addresses has two mart rows, and so fails the uniqueness test.
    """
    return run_tests(
        {"mart_sales_analytics": build_mart(read_weighted(spark, data_dir), as_of)},
        SUITES,
    )


def grain_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the uniqueness tests on the tables that have a composite key.

    Returns one row per table in ``GRAIN_TESTS``, with the number of rows that have a duplicate key. The mart is
    tested in its published version, if there is one; this distinguishes address changes from true duplicates.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in GRAIN_TESTS
        if name.startswith("raw_")
    }
    if warehouse and (mart := PublishedTable(warehouse, MART_TABLE).read()) is not None:
        tables["mart_sales_analytics"] = mart
    return run_tests(tables, GRAIN_TESTS)


def quarantine_staged_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split staged orders into clean and quarantine tables, and return the quarantined rows.

    The clean table passes all staging tests, so dashboards can use it while the quality gate is failing.
    ``failed_rules`` lists every test that a quarantined row fails.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = checkpointed(
        stage_orders(RawTables.read(spark, data_dir), load_tiers(warehouse))
    )
    flagged = with_failed_rules(staged, SUITES["stg_orders"])
    is_valid = F.col("failed_rules") == ""
    warehouse.replace(CLEAN_TABLE, flagged.where(is_valid).drop("failed_rules"))
    return warehouse.replace(QUARANTINE_TABLE, flagged.where(~is_valid)).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        "order_value",
        "raw_loaded_at",
        "failed_rules",
    )
