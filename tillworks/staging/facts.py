"""Order facts: staging that deduplicates repeated and redelivered raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import has_text, trim_to_null
from tillworks.operators.latest import latest_rows
from tillworks.operators.ordered import next_value, previous_value, scan_groups
from tillworks.operators.skew import HotKeys, find_hot_keys, salted_join
from tillworks.schemas import LOADED_AT, PAYMENTS
from tillworks.sources.tables import RawTables, read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging import model
from tillworks.staging.model import TierThresholds
from tillworks.staging.orders import find_hot_ids, payments_per_order, valid_orders
from tillworks.staging.tiers import load_tiers


def latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest row for each order, cleaned. Orders whose latest row is invalid are dropped."""
    return model.apply(model.usable_orders, latest_rows(raw_orders, "order_id"))


def distinct_payments(raw_payments: DataFrame) -> DataFrame:
    """Deduplicate raw payments, ignoring their load timestamps."""
    return raw_payments.dropDuplicates(PAYMENTS.columns)


def distinct_items(raw_items: DataFrame) -> DataFrame:
    """Drop items without an order ID, deduplicate the rest and trim their IDs."""
    trimmed_ids = {
        name: trim_to_null(name) for name in ("order_id", "product_id", "seller_id")
    }
    return (
        raw_items.where(has_text("order_id"))
        .drop(LOADED_AT)
        .distinct()
        .withColumns(trimmed_ids)
    )


def _with_latest_customer(
    orders: DataFrame, raw_customers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    customers = model.apply(
        model.usable_customers, latest_rows(raw_customers, "customer_id")
    ).drop(LOADED_AT)
    return salted_join(orders, customers, ["customer_id"], hot_keys)


def build_orders_with_location(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Build order facts without the payment columns, for reports that do not need them."""
    return _with_latest_customer(
        latest_orders(raw_orders),
        raw_customers,
        find_hot_ids(raw_orders, "customer_id"),
    )


def build_order_facts(
    raw: RawTables, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    """Stage the latest version of every order and customer, counting each distinct payment once."""
    payments = payments_per_order(distinct_payments(raw.payments))
    # Join payments first: both sides are already partitioned by order, so no shuffle is needed.
    orders_with_payments = latest_orders(raw.orders).join(payments, "order_id", "left")
    joined = _with_latest_customer(
        orders_with_payments, raw.customers, find_hot_ids(raw.orders, "customer_id")
    )
    return joined.selectExpr(*model.staged_columns(tiers))


def addresses_at_purchase(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Match each order to the latest customer version loaded as of purchase time, falling back to the earliest.

    This as-of join avoids fan-out: orders and customer versions are unioned into one timeline per customer,
    and each order looks up the nearest preceding and following version.
    """
    customer_history = model.apply(
        model.usable_customers, latest_rows(raw_customers, "customer_id", per_load=True)
    )
    version = F.struct(
        F.col(LOADED_AT).alias("version_loaded_at"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )
    versions = customer_history.select(
        "customer_id", F.col(LOADED_AT).alias("at"), version.alias("version")
    )
    orders = valid_orders(raw_orders).select(
        "customer_id",
        F.col("order_purchase_timestamp").alias("at"),
        "order_id",
        F.spark_partition_id().alias("read_by"),
    )
    customer_ids = raw_orders.select("customer_id").union(
        raw_customers.select("customer_id")
    )
    # Nulls sort first: an order with no timestamp precedes all versions, and versions precede orders on a tie.
    # ``read_by`` is a tiebreaker that lets a long run of duplicate order rows be split into slices.
    timeline = scan_groups(
        orders.unionByName(versions, allowMissingColumns=True),
        ["customer_id"],
        ["at", "order_id", "read_by"],
        {"before": previous_value("version"), "after": next_value("version")},
        find_hot_keys(customer_ids, F.trim("customer_id")),
    )
    match_type = (
        F.when(F.col("before").isNotNull(), "at_purchase")
        .when(F.col("after").isNotNull(), "first_known")
        .otherwise("none")
    )
    matched = timeline.where(F.col("order_id").isNotNull()).withColumn(
        "version", F.coalesce("before", "after")
    )
    return matched.select(
        "order_id",
        "customer_id",
        F.col("at").alias("order_purchase_timestamp"),
        match_type.alias("match_type"),
        "version.*",
    )


def read_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders in ``data_dir`` and apply :func:`latest_orders`."""
    return latest_orders(read_table(spark, data_dir, "raw_orders"))


def read_orders_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tables in ``data_dir`` and apply :func:`build_orders_with_location`."""
    return build_orders_with_location(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_customers"),
    )


def order_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build staged orders with exactly one row per order.

    Unlike the staging view, this keeps only the most recently loaded version of each order and customer and
    deduplicates payments, so redelivered rows do not change the result.
    """
    return build_order_facts(RawTables.read(spark, data_dir), load_tiers(warehouse))


def order_address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's customer address as of purchase time, so address changes do not affect past sales.

    Returns one row per cleaned order. ``match_type`` is ``at_purchase`` if the address was known at purchase time,
    ``first_known`` if it falls back to the earliest address, or ``none`` if there is no match.
    """
    return addresses_at_purchase(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_customers"),
    )
