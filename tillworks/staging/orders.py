"""Staged orders: raw order rows enriched with customer details, payment totals and a value tier.

Rows are not deduplicated, so duplicate orders or customers fan out and can be reported by the data tests. Reports
read the *weighted* form, in which one row can represent multiple duplicates (see
:mod:`tillworks.operators.weighted`). See :mod:`tillworks.staging.facts` for the variant with one row per order.
"""

from collections.abc import Sequence
from operator import call
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.descriptions import STAGED_ORDERS
from tillworks.functions import money
from tillworks.functions.text import has_text
from tillworks.operators import weighted
from tillworks.operators.skew import (
    HotKeys,
    total_salt_splits,
    find_hot_keys,
    salted_join,
    sample_fraction,
    two_sided_salted_join,
)
from tillworks.schemas import CUSTOMERS, LOADED_AT, ORDERS, PAYMENTS
from tillworks.session import HOT_KEY_ROWS, concurrently
from tillworks.sources.tables import RawTables, read_table, table_path
from tillworks.sources.warehouse import Warehouse
from tillworks.staging import model
from tillworks.staging.model import TierThresholds
from tillworks.staging.tiers import update_tiers, load_tiers

STAGING_VIEW = "staging.stg_orders"
STAGING_SOURCES = (ORDERS, CUSTOMERS, PAYMENTS)


def is_delivered() -> Column:
    return F.col("order_status") == "DELIVERED"


def is_valid_purchase() -> Column:
    """Return a predicate for delivered orders with a positive value and a purchase timestamp."""
    return (
        is_delivered()
        & (F.col("order_value") > 0)
        & F.isnotnull("order_purchase_timestamp")
    )


def has_person_id() -> Column:
    """Return a predicate for rows with a non-empty ``customer_unique_id``."""
    return F.col("customer_unique_id") != ""


def revenue_cents() -> Column:
    """Return an aggregate expression for the exact revenue of weighted staged orders, in cents."""
    return weighted.total(money.to_cents("order_value"))


def find_hot_ids(raw_df: DataFrame, id_column: str) -> HotKeys:
    """Find hot keys among the trimmed IDs of a raw table. Blank IDs are excluded because they are never joined."""
    return find_hot_keys(raw_df.where(has_text(id_column)), F.trim(id_column))


def clean_order_columns(df: DataFrame) -> DataFrame:
    """Clean the order columns of a DataFrame, preserving all rows and all other columns."""
    return model.apply(
        model.typed_orders, df.withColumn("order_id", F.trim("order_id"))
    )


def valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean orders, dropping rows with a null or blank order ID, customer ID or purchase timestamp."""
    return model.apply(
        model.usable_orders, raw_orders.withColumn("order_id", F.trim("order_id"))
    )


def valid_customers(raw_customers: DataFrame) -> DataFrame:
    """Clean customers, dropping rows with a null ID. Blank and duplicate IDs are retained."""
    trimmed_df = raw_customers.withColumn("customer_id", F.trim("customer_id"))
    return model.apply(model.usable_customers, trimmed_df).drop(LOADED_AT)


def valid_payments(raw_payments: DataFrame) -> DataFrame:
    """Return payments that count as revenue, with a trimmed ``order_id`` and the amount in ``cents``."""
    return model.apply(model.kept_payments, raw_payments)


def payments_per_order(raw_payments: DataFrame) -> DataFrame:
    """Compute the total, maximum installments, payment method count and primary payment type per paid order."""
    return model.apply(model.payments_per_order, raw_payments)


class StagingSkew(NamedTuple):
    """Hot keys on each side of the staging joins. Payments are pre-aggregated, so they need no skew handling."""

    repeated_orders: HotKeys
    busy_customers: HotKeys
    repeated_customers: HotKeys

    @classmethod
    def of(cls, raw: RawTables) -> Self:
        """Detect hot keys from one sample. Customer ID skew is measured by join output: orders times customer rows."""
        spark = raw.orders.sparkSession
        fraction = sample_fraction(spark)
        unpivot_expr = "stack(2, true, trim(order_id), false, trim(customer_id)) AS (is_order_id, id)"
        orders = raw.orders.sample(fraction=fraction, seed=0).selectExpr(
            "true AS in_orders", unpivot_expr
        )
        customers = raw.customers.sample(fraction=fraction, seed=1 << 30)
        sampled_keys = orders.union(
            customers.selectExpr("false", "false", "trim(customer_id)")
        ).where("id <> ''")
        key_counts = sampled_keys.groupBy(
            "is_order_id", F.expr("xxhash64(id) AS hash")
        ).agg(
            F.expr("count_if(in_orders) AS orders"),
            F.expr("count_if(NOT in_orders) AS customers"),
        )
        # The first sampled occurrence only shows that a key exists, so exclude it when extrapolating the count.
        join_size = F.expr(
            " * ".join(
                f"greatest(1, ({side} - 1) / {fraction}D)"
                for side in ("orders", "customers")
            )
        )
        skewed_df = key_counts.where(join_size >= HOT_KEY_ROWS.of(spark)).orderBy(
            join_size.desc(), "hash"
        )
        top_keys = skewed_df.take(len(cls._fields) * total_salt_splits(spark))

        def build_hot_keys(is_order_id: bool, side: str) -> HotKeys:
            counts = {
                row.hash: row[side]
                for row in top_keys
                if row.is_order_id == is_order_id and row[side] > 1
            }
            return HotKeys.by_weight(spark, counts)

        return cls(
            build_hot_keys(True, "orders"),
            build_hot_keys(False, "orders"),
            build_hot_keys(False, "customers"),
        )


def join_sources(
    orders: DataFrame,
    raw_customers: DataFrame,
    payment_totals: DataFrame,
    skew: StagingSkew,
) -> DataFrame:
    """Join cleaned orders with customers and per-order ``payment_totals``, returning weighted rows."""

    def join_customers(df: DataFrame) -> DataFrame:
        customers = valid_customers(raw_customers.where(has_text("customer_id")))
        if not (skew.busy_customers or skew.repeated_customers):
            # With no keys to salt, partition by the join key so that deduplication and the join share one shuffle.
            customers = customers.repartition("customer_id")
        return two_sided_salted_join(
            df,
            weighted.collapse_duplicates(customers),
            ["customer_id"],
            skew.busy_customers,
            skew.repeated_customers,
        )

    def join_payments(df: DataFrame) -> DataFrame:
        return salted_join(df, payment_totals, ["order_id"], skew.repeated_orders)

    # Joining payments last leaves the output partitioned by order ID, which avoids a shuffle in most reports. However,
    # a heavily duplicated customer would make each of its order IDs a hot key, so in that case join customers last.
    first_join, last_join = (
        (join_payments, join_customers)
        if skew.repeated_customers
        else (join_customers, join_payments)
    )
    return last_join(first_join(orders)).fillna(1, [weighted.WEIGHT_COLUMN])


def _stage(
    raw: RawTables,
    tiers: TierThresholds,
    skew: StagingSkew,
    payment_details: bool = True,
) -> DataFrame:
    payment_totals = model.apply(
        model.payments_per_order if payment_details else model.payment_totals,
        raw.payments,
    )
    joined_df = join_sources(
        valid_orders(raw.orders), raw.customers, payment_totals, skew
    )
    return joined_df.selectExpr(
        *model.staged_columns(tiers, payment_details), weighted.WEIGHT_COLUMN
    )


def stage_weighted(
    raw: RawTables, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    """Build staged orders in the weighted form used by reports."""
    return _stage(raw, tiers, StagingSkew.of(raw))


def stage_amounts(
    raw: RawTables, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    """Like :func:`stage_weighted`, but omit installments and payment types to avoid one shuffle of payments."""
    return _stage(raw, tiers, StagingSkew.of(raw), payment_details=False)


def stage_orders(raw: RawTables, tiers: TierThresholds = TierThresholds()) -> DataFrame:
    """Build unweighted staged orders, expanding duplicates only after the joins."""
    skew = StagingSkew.of(raw)
    return weighted.expand_duplicates(
        _stage(raw, tiers, skew), spread=bool(skew.repeated_customers)
    )


def publish_staging_view(
    warehouse: Warehouse, tables: Sequence[str] | None = None
) -> None:
    """Publish staged orders as a SQL view that always reflects the current raw data.

    ``tables`` holds the SQL names of the raw orders, customers and payments, and defaults to the warehouse's tables.
    """
    tables = tables or [
        warehouse.create_raw_table(dataset) for dataset in STAGING_SOURCES
    ]
    warehouse.publish_view(
        STAGING_VIEW,
        model.staged_orders_sql(*tables, load_tiers(warehouse)),
        STAGED_ORDERS,
    )


def register_external_sources(warehouse: Warehouse, data_dir: str) -> list[str]:
    """Register the three raw sources in ``data_dir`` as external tables and return their SQL names."""
    return [
        warehouse.point(
            f"raw.external_{dataset.name}",
            table_path(data_dir, dataset.table),
            dataset.schema,
        )
        for dataset in STAGING_SOURCES
    ]


def read_weighted(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run :func:`stage_weighted` on the raw tables in ``data_dir``, using the warehouse's tier thresholds."""
    return stage_weighted(RawTables.read(spark, data_dir), load_tiers(warehouse))


def read_amounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run :func:`stage_amounts` on the raw tables in ``data_dir``, using the warehouse's tier thresholds."""
    return stage_amounts(RawTables.read(spark, data_dir), load_tiers(warehouse))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast raw orders, adding date dimensions, the on-time flag, delivery days and approval lag.

    Rows missing an order ID, customer ID or purchase timestamp are dropped; duplicates are retained. Timestamps that
    cannot be parsed as ``yyyy-MM-dd HH:mm:ss`` become null.
    """
    return valid_orders(read_table(spark, data_dir, "raw_orders"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise customer IDs and addresses.

    All columns are trimmed and the state is upper-cased. Only rows with a null ID are dropped.
    """
    return valid_customers(read_table(spark, data_dir, "raw_customers"))


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order.

    Only payments of at least one cent are included. Returns the exact total, the maximum installments, the number of
    distinct payment types, and the primary payment type (that of the largest payment).
    """
    return payments_per_order(read_table(spark, data_dir, "raw_payments"))


def stg_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    high: float | None = None,
    medium: float | None = None,
) -> DataFrame:
    """Publish the staging view over the raw tables, which are read in place, and return its rows.

    Each row is a cleaned order with its customer, payment totals and value tier. ``high`` and ``medium`` update the
    warehouse's tier thresholds. Duplicate orders and customers fan out so that the data tests can report them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tiers = update_tiers(warehouse, high, medium)
    steps = [
        lambda: publish_staging_view(
            warehouse, register_external_sources(warehouse, data_dir)
        ),
        lambda: stage_orders(RawTables.read(spark, data_dir), tiers),
    ]
    return concurrently(spark, call, steps)[-1]


def delivered_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the staged orders that contribute to RFM values, for tracing a customer's metrics to source rows.

    These are the delivered orders with a purchase timestamp and a positive value, including duplicates.
    """
    return stage_orders(RawTables.read(spark, data_dir), load_tiers(warehouse)).where(
        is_valid_purchase()
    )


def order_value_tiers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    high: float = 300,
    medium: float = 50,
) -> DataFrame:
    """Show how orders and revenue would move between value tiers under alternative thresholds.

    Returns the staged row count and revenue for each pair of current tier and trial tier under ``high`` and ``medium``.
    """
    trial_tier = F.expr(TierThresholds(high, medium).of_sql("order_value"))
    return (
        read_amounts(spark, data_dir, warehouse)
        .groupBy(
            F.col("order_value_tier").alias("current_tier"),
            trial_tier.alias("trial_tier"),
        )
        .agg(
            weighted.count().alias("order_rows"),
            (revenue_cents() / 100).alias("revenue"),
        )
    )
