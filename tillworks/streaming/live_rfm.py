"""Recency, frequency and monetary (RFM) values, updated incrementally from a stream of raw orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions import money
from tillworks.functions.times import days_between, instant
from tillworks.marts.rfm import CUSTOMER_KEY
from tillworks.operators.skew import join_on, lookup_join
from tillworks.scratch import written
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables, stream_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import is_valid_purchase, stage_amounts
from tillworks.staging.subsets import rows_matching
from tillworks.streaming.runner import accumulate_totals, catch_up

VALUES_TABLE = "marts.live_rfm_values"
COUNTED_ORDERS_TABLE = "staging.live_counted_orders"

_PURCHASE_KEY = [*CUSTOMER_KEY, "order_id"]
_CUSTOMER_SCHEMA = ", ".join(f"{name} string" for name in CUSTOMER_KEY)
_VALUES_SCHEMA = (
    f"{_CUSTOMER_SCHEMA}, frequency_orders bigint, monetary_total double, first_order_date timestamp_ntz, "
    "last_order_date timestamp_ntz"
)


def extract_purchases(raw_orders: DataFrame, static_tables: RawTables) -> DataFrame:
    """Return one row per customer and valid purchase in a batch, pre-filtering the static tables to the batch's IDs."""
    orders = written(raw_orders)
    customers = rows_matching(static_tables.customers, orders, "customer_id")
    payments = rows_matching(static_tables.payments, orders, "order_id")
    purchases = stage_amounts(RawTables(orders, customers, payments)).where(
        is_valid_purchase()
    )
    return purchases.groupBy(*_PURCHASE_KEY, "order_value").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
    )


class LiveRfmAggregator:
    """Maintains the order count, total spend, and first and last purchase timestamps per customer.

    An order adds to the totals only the first time it is seen, but its duplicates can still update the timestamps.
    """

    def __init__(self, warehouse: Warehouse, static_tables: RawTables) -> None:
        self._static = static_tables
        self._counted = KeyedTable(
            warehouse,
            COUNTED_ORDERS_TABLE,
            _PURCHASE_KEY,
            f"{_CUSTOMER_SCHEMA}, order_id string",
        )
        self.table = KeyedTable(warehouse, VALUES_TABLE, CUSTOMER_KEY, _VALUES_SCHEMA)

    def apply(self, raw_orders: DataFrame, batch_id: int) -> None:
        purchases = written(extract_purchases(raw_orders, self._static))
        processed_keys = self._counted.read(batch_id - 1)
        seen_keys = lookup_join(
            processed_keys,
            purchases.select(*_PURCHASE_KEY),
            _PURCHASE_KEY,
            "semi",
            null_safe=True,
        )
        flagged_df = written(
            join_on(
                purchases,
                seen_keys.withColumn("seen", F.lit(True)),
                _PURCHASE_KEY,
                null_safe=True,
            )
        )
        is_new = F.isnull("seen").cast("int")
        deltas = flagged_df.withColumns(
            {
                "frequency_orders": is_new,
                "monetary_total": is_new * F.col("order_value"),
            }
        )
        agg_funcs = {
            "frequency_orders": F.sum,
            "monetary_total": money.total,
            "first_order_date": F.min,
            "last_order_date": F.max,
        }
        self._counted.merge(batch_id, flagged_df.where(is_new == 1))
        accumulate_totals(self.table, batch_id, deltas, CUSTOMER_KEY, agg_funcs)


def stream_rfm_values(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update each customer's frequency and spend from the order stream. Recency is computed at read time.

    Returns one row per unique customer and address. Each order is counted once, even if it is duplicated or late.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    aggregator = LiveRfmAggregator(warehouse, RawTables.read(spark, data_dir))
    orders = stream_table(spark, data_dir, "raw_orders")
    catch_up(
        warehouse, {VALUES_TABLE: orders.writeStream.foreachBatch(aggregator.apply)}
    )
    rfm_df = aggregator.table.read()
    recency = days_between("last_order_date", instant(as_of)).alias("recency_days")
    return rfm_df.select(*CUSTOMER_KEY, recency, *rfm_df.drop(*CUSTOMER_KEY).columns)
