"""Order item reports: sales by category and seller, and market basket analysis of categories."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.text import normalize_code, has_text, trim_to_null
from tillworks.operators.latest import latest_rows
from tillworks.operators.ordered import rank, scan_large_groups
from tillworks.operators.skew import lookup_join, salted_join
from tillworks.scratch import checkpointed
from tillworks.sources.tables import read_table
from tillworks.staging.facts import (
    distinct_items,
    read_latest_orders,
    read_orders_with_location,
)
from tillworks.staging.orders import find_hot_ids, is_delivered

_MIN_BASKETS = 2


def sold_items(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the deduplicated items of delivered orders, with trimmed ids. ``orders`` must have one row per order."""
    hot_order_ids = find_hot_ids(raw_items, "order_id")
    return salted_join(
        distinct_items(raw_items),
        orders.where(is_delivered()),
        ["order_id"],
        hot_order_ids,
        "inner",
    )


def with_categories(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Add the lowercased ``category`` from each product's latest record; null if it is blank or unknown.

    Call this before any other join: if the catalogue is too large to broadcast, the items are scanned again
    to detect hot product keys.
    """
    product = trim_to_null("product_id").alias("product")
    category = F.lower(trim_to_null("product_category_name")).alias("category")
    catalogue = checkpointed(
        latest_rows(raw_products, "product_id").select(product, category)
    )
    return lookup_join(raw_items.select("*", product), catalogue, ["product"]).drop(
        "product"
    )


def _total_cents(amount_col: str) -> Column:
    return money.sum_or_zero(money.amount_cents(amount_col))


def summarise_categories(items: DataFrame) -> DataFrame:
    """Aggregate item, order and customer counts, revenue and freight by category and month."""
    order_totals = items.groupBy(
        "category", "order_month", "customer_unique_id", "order_id"
    ).agg(
        F.count("*").alias("items"),
        _total_cents("price").alias("price"),
        _total_cents("freight_value").alias("freight"),
    )
    return order_totals.groupBy("category", "order_month").agg(
        F.sum("items").alias("items_sold"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        (F.sum("price") / 100).alias("revenue"),
        (F.sum("freight") / 100).alias("freight"),
    )


def summarise_sellers(items: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Aggregate sales and on-time rate by seller and month, ranked by revenue within each month."""
    group_keys = ["seller_id", "order_month"]
    order_totals = items.groupBy(*group_keys, "order_id", "delivered_on_time").agg(
        F.count("*").alias("items"), _total_cents("price").alias("price")
    )
    monthly_sales = order_totals.groupBy(*group_keys).agg(
        F.sum("items").alias("items_sold"),
        F.count("*").alias("total_orders"),
        (F.sum("price") / 100).alias("revenue"),
        money.percent(F.count_if("delivered_on_time"), F.count("*")).alias(
            "on_time_pct"
        ),
    )
    ranked = scan_large_groups(
        monthly_sales, ["order_month"], [F.desc("revenue")], {"revenue_rank": rank()}
    )
    latest_sellers = latest_rows(raw_sellers.where(has_text("seller_id")), "seller_id")
    seller_states = checkpointed(
        latest_sellers.select(
            "seller_id", normalize_code("seller_state").alias("seller_state")
        )
    )
    measures = ranked.drop(*group_keys).columns
    return lookup_join(ranked, seller_states, ["seller_id"]).select(
        *group_keys, "seller_state", *measures
    )


def mine_category_sets(items: DataFrame, min_share: float) -> DataFrame:
    """Use FP-growth to find category sets that occur in at least two baskets with support of at least ``min_share``."""
    if not 0 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0 and 1, got {min_share}")
    categorised = items.where(F.col("category").isNotNull())
    # Basket size is bounded by the number of categories, regardless of how many items an order has.
    order_categories = categorised.groupBy("order_id").agg(
        F.collect_set("category").alias("items")
    )
    baskets = checkpointed(order_categories.select("items"))
    basket_count = max(baskets.count(), _MIN_BASKETS)
    min_count = max(_MIN_BASKETS, math.ceil(Fraction(str(min_share)) * basket_count))
    # FP-growth converts minSupport back to a count by rounding up; subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / basket_count).alias("support"),
    )


def _read_categorised_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_categories(
        read_table(spark, data_dir, "raw_order_items"),
        read_table(spark, data_dir, "raw_products"),
    )


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivered sales by product category and month.

    Counts items, orders and customers, and sums price and freight. Item rows are deduplicated, and items of
    unknown products are grouped under a null category.
    """
    items = sold_items(
        _read_categorised_items(spark, data_dir),
        read_orders_with_location(spark, data_dir),
    )
    return summarise_categories(items)


def sales_by_seller_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivered sales and on-time rate by seller and month, and rank sellers by revenue.

    An order with items from two sellers counts for both. Sellers with equal revenue in a month share a rank.
    """
    items = sold_items(
        read_table(spark, data_dir, "raw_order_items"),
        read_latest_orders(spark, data_dir),
    )
    return summarise_sellers(items, read_table(spark, data_dir, "raw_sellers"))


def frequent_category_sets(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find sets of product categories that are frequently bought together, for cross-selling.

    Returns every set, of any size, that occurs in at least two delivered orders and ``min_share`` of all baskets.
    """
    items = sold_items(
        _read_categorised_items(spark, data_dir), read_latest_orders(spark, data_dir)
    )
    return mine_category_sets(items, min_share)
