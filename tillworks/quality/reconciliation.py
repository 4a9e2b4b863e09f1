"""Revenue reconciliation: raw payments against the mart, and order items against payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions import money
from tillworks.marts.rfm import CUSTOMER_KEY, basic_values
from tillworks.operators.weighted import WEIGHT_COLUMN
from tillworks.schemas import BOUGHT_AT
from tillworks.scratch import checkpointed
from tillworks.sources.tables import RawTables, read_table
from tillworks.staging.facts import (
    distinct_items,
    distinct_payments,
    read_latest_orders,
)
from tillworks.staging.orders import is_valid_purchase, valid_payments, stage_amounts


def reconcile_revenue(raw: RawTables) -> DataFrame:
    """Return a single row that reconciles the raw payment total with the mart total, to the cent.

    Each metric is computed independently rather than derived from the others, so the row balances only if staging
    and the customer aggregation neither drop nor inflate revenue.
    """
    payment_cents = money.amount_cents("payment_value")
    weighted_cents = money.to_cents("order_value") * F.col(WEIGHT_COLUMN)
    is_valid_payment = F.col("order_id").isNotNull() & (F.col("raw") > 0)
    payments = raw.payments.select(
        F.trim("order_id").alias("order_id"), payment_cents.alias("raw")
    ).withColumns(
        {
            "kept": F.when(is_valid_payment, F.col("raw")),
            "not_kept": F.when(~is_valid_payment, F.col("raw")),
        }
    )
    required_columns = [
        *CUSTOMER_KEY,
        "order_id",
        "order_status",
        BOUGHT_AT,
        "order_value",
        WEIGHT_COLUMN,
    ]
    staged_orders = checkpointed(stage_amounts(raw).select(required_columns))
    staged_values = staged_orders.select(
        "order_id",
        "order_value",
        weighted_cents.alias("staged"),
        F.when(is_valid_purchase(), None)
        .otherwise(weighted_cents)
        .alias("not_counted"),
    )
    entries = payments.unionByName(staged_values, allowMissingColumns=True)
    order_totals = entries.groupBy("order_id").agg(
        *(
            F.sum(name).alias(name)
            for name in entries.drop("order_id", "order_value").columns
        ),
        F.max(money.to_cents("order_value")).alias("staged_once"),
    )
    metrics = {
        "raw_total": "raw",
        "not_kept": "not_kept",
        "without_order": F.when(F.col("staged").isNull(), F.col("kept")),
        "repeat_surplus": F.col("staged") - F.col("staged_once"),
        "staged_total": "staged",
        "not_counted": "not_counted",
    }
    mart_total = basic_values(staged_orders, AS_OF).agg(
        money.sum_or_zero(money.to_cents("monetary_total")) / 100
    )
    totals = order_totals.agg(
        *(
            (money.sum_or_zero(cents) / 100).alias(name)
            for name, cents in metrics.items()
        )
    )
    return totals.withColumn("mart_total", mart_total.scalar())


def find_payment_mismatches(
    orders: DataFrame, raw_items: DataFrame, raw_payments: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``orders`` whose payments differ from their item prices plus freight by more than ``tolerance``.

    ``orders`` must have one row per order. Items and payments are aggregated first to avoid join fan-out.
    """
    price, freight = (
        money.sum_or_zero(money.amount_cents(name))
        for name in ("price", "freight_value")
    )
    item_totals = (
        distinct_items(raw_items)
        .groupBy("order_id")
        .agg((price + freight).alias("billed"))
    )
    payment_totals = (
        valid_payments(distinct_payments(raw_payments))
        .groupBy("order_id")
        .agg(F.sum("cents").alias("paid"))
    )
    billed, paid = (F.coalesce(name, F.lit(0)) for name in ("billed", "paid"))
    mismatch_type = (
        F.when(F.isnull("billed"), "no_items")
        .when(F.isnull("paid"), "unpaid")
        .when(paid < billed, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            (billed / 100).alias("billed_value"),
            (paid / 100).alias("paid_value"),
            ((paid - billed) / 100).alias("difference"),
            mismatch_type.alias("finding"),
        )
        .where(F.abs("difference") > tolerance)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across raw payments, staged orders and the mart, to the cent.

    Returns one row, in which ``raw_total - not_kept - without_order + repeat_surplus`` equals ``staged_total``, and
    ``staged_total - not_counted`` equals ``mart_total``.
    """
    return reconcile_revenue(RawTables.read(spark, data_dir))


def order_payment_gaps(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.05
) -> DataFrame:
    """List the orders whose payment total does not match their item total.

    Returns one row per order whose deduplicated payments differ from its prices plus freight by more than
    ``tolerance``, classified as ``unpaid``, ``underpaid``, ``overpaid`` or ``no_items``.
    """
    items, payments = (
        read_table(spark, data_dir, name)
        for name in ("raw_order_items", "raw_payments")
    )
    return find_payment_mismatches(
        read_latest_orders(spark, data_dir), items, payments, tolerance
    )
