"""A star schema for BI tools: one fact row per sold item, with customer, product, seller and date dimensions.

Every key in the fact table has a dimension row, even without a source record. Null keys map to the empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.text import normalize_code, has_text, trim_to_null
from tillworks.marts.items import sold_items
from tillworks.operators.latest import latest_rows
from tillworks.operators.skew import find_hot_keys, lookup_join, salted_join
from tillworks.schemas import LOADED_AT
from tillworks.scratch import written
from tillworks.session import concurrently
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import valid_customers

FACT_TABLE = "marts.fact_sold_items"
DIMENSION_TABLES = {
    name: f"marts.dim_{name}" for name in ("customer", "product", "seller", "date")
}


def build_item_facts(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the sold item facts, with dimension keys and each item's allocated share of its order's payments.

    Payments are allocated in proportion to price plus freight, or evenly if no item in the order has a positive total.
    """
    price, freight = map(money.amount_cents, ("price", "freight_value"))
    items = written(
        sold_items(raw_items, orders).select(
            "order_id",
            "item_no",
            *(
                _key(F.col(f"{name}_id"), name)
                for name in ("customer", "product", "seller")
            ),
            _key(F.col("order_date").cast("date").cast("string"), "date"),
            (price / 100).alias("price"),
            (freight / 100).alias("freight"),
            F.greatest(
                F.coalesce(price, F.lit(0)) + F.coalesce(freight, F.lit(0)), F.lit(0)
            ).alias("weight"),
            "order_value",
        )
    )
    order_totals = items.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), F.count("*").alias("items")
    )
    share = F.coalesce(F.try_divide("weight", "order_weight"), 1 / F.col("items"))
    items_with_totals = salted_join(
        items, order_totals, ["order_id"], find_hot_keys(items, "order_id")
    )
    paid_value = (F.col("order_value") * share).alias("paid_value")
    return items_with_totals.select(
        *items.drop("weight", "order_value").columns, paid_value
    )


def build_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> dict[str, DataFrame]:
    """Build the dimension tables from the latest raw row per id and return them keyed by name."""

    def deduplicate(raw_df: DataFrame, name: str) -> DataFrame:
        return latest_rows(raw_df.where(has_text(f"{name}_id")), f"{name}_id")

    def add_inferred_members(dimension: DataFrame, name: str) -> DataFrame:
        key, id_column = f"{name}_key", f"{name}_id"
        members = dimension.withColumnRenamed(id_column, key).join(
            facts.select(key).distinct(), key, "full"
        )
        return members.withColumn(id_column, F.nullif(key, F.lit(""))).drop(LOADED_AT)

    category = F.lower(trim_to_null("product_category_name"))
    seller_address = {name: F.trim(name) for name in ("seller_city", "seller_zip_code")}
    seller_address["seller_state"] = normalize_code("seller_state")
    day = F.col("date_key").try_cast("date")
    calendar = {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "weekday": F.weekday(day) + 1,
    }
    return {
        "customer": add_inferred_members(
            valid_customers(deduplicate(customers, "customer")), "customer"
        ),
        "product": add_inferred_members(
            deduplicate(products, "product").withColumn("category", category), "product"
        ),
        "seller": add_inferred_members(
            deduplicate(sellers, "seller").withColumns(seller_address), "seller"
        ),
        "date": facts.select("date_key")
        .distinct()
        .withColumns({"order_date": day.cast("timestamp_ntz"), **calendar}),
    }


def _key(value: Column, dimension: str) -> Column:
    return F.coalesce(value, F.lit("")).alias(f"{dimension}_key")


def sales_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the sold items fact table and its four dimensions, and return them joined.

    Returns one row per distinct item of a delivered order. Within each order, ``paid_value`` sums to the order value.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_tables = ("raw_order_items", "raw_customers", "raw_products", "raw_sellers")
    items, *dimension_sources = (
        read_table(spark, data_dir, name) for name in source_tables
    )
    joined = warehouse.replace(
        FACT_TABLE, build_item_facts(items, order_facts(spark, data_dir))
    )
    dimensions = build_dimensions(joined, *dimension_sources)
    stored = concurrently(
        spark,
        lambda name: warehouse.replace(DIMENSION_TABLES[name], dimensions[name]),
        dimensions,
    )
    for name, dimension in zip(dimensions, stored):
        joined = lookup_join(
            joined,
            dimension,
            [f"{name}_key"],
            "inner",
            probe=warehouse.read(FACT_TABLE),
        )
    return joined.select(
        "order_id",
        "item_no",
        "product_id",
        "seller_id",
        "order_date",
        "customer_unique_id",
        "customer_state",
        "category",
        "seller_state",
        "price",
        "freight",
        "paid_value",
    )
