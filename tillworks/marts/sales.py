"""Sales summaries by geography and time period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.times import day_number, month_number, month_start
from tillworks.operators import weighted
from tillworks.operators.selection import GROUP_ROWS, exact_quantiles
from tillworks.operators.skew import join_on, lookup_join
from tillworks.scratch import checkpointed
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import (
    is_delivered,
    read_amounts,
    read_weighted,
    revenue_cents,
    stage_amounts,
)

STATE_MONTH_KEY = ["customer_state", "order_month"]
STATE_MONTH_SCHEMA = (
    "customer_state string, order_month timestamp_ntz, order_year timestamp_ntz, total_orders bigint, "
    "unique_customers bigint, total_revenue double, avg_order_value double, median_order_value double, "
    "high_value_orders bigint, medium_value_orders bigint, low_value_orders bigint, on_time_delivery_pct double, "
    "avg_delivery_days double, credit_card_orders bigint, boleto_orders bigint"
)

SUMMARY_INPUT_COLUMNS = [
    *STATE_MONTH_KEY,
    "order_year",
    "order_id",
    "customer_unique_id",
    "order_value",
    "order_value_tier",
    "primary_payment_type",
    "delivered_on_time",
    "delivery_days",
    weighted.WEIGHT_COLUMN,
]
TIER_COUNTS = {
    f"{tier.lower()}_orders": tier
    for tier in ("HIGH_VALUE", "MEDIUM_VALUE", "LOW_VALUE")
}

_GEO_LEVELS = {
    "all": [],
    "state": ["customer_state"],
    "city": ["customer_state", "customer_city"],
}
_PAYMENT_COUNTS = {"credit_card_orders": "credit_card", "boleto_orders": "boleto"}


def summarise_state_months(sales: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, value tiers, delivery performance and payment types by state and month.

    ``sales`` must contain delivered orders with ``SUMMARY_INPUT_COLUMNS``. It is scanned three times, so it should be
    materialised or checkpointed.
    """
    totals = sales.groupBy(*STATE_MONTH_KEY, "order_year").agg(
        F.count_distinct("order_id").alias("total_orders"),
        (revenue_cents() / 100).alias("total_revenue"),
        *_tier_counts(),
        money.percent(
            weighted.count(F.col("delivered_on_time")), weighted.count()
        ).alias("on_time_delivery_pct"),
        weighted.mean("delivery_days").alias("avg_delivery_days"),
        *(
            weighted.count(F.col("primary_payment_type") == kind).alias(name)
            for name, kind in _PAYMENT_COUNTS.items()
        ),
    )
    # A second distinct count above would triple the wide input rows; a separate aggregation shuffles only ids.
    customers = sales.groupBy(*STATE_MONTH_KEY).agg(
        F.count_distinct("customer_unique_id").alias("unique_customers")
    )
    medians = exact_quantiles(
        sales,
        STATE_MONTH_KEY,
        money.to_cents("order_value"),
        {"median": 0.5},
        weighted.WEIGHT_COLUMN,
    )
    joined = join_on(totals, customers, STATE_MONTH_KEY, null_safe=True)
    return join_on(joined, medians, STATE_MONTH_KEY, null_safe=True).select(
        *STATE_MONTH_KEY,
        "order_year",
        "total_orders",
        "unique_customers",
        "total_revenue",
        (F.col("total_revenue") / F.col(GROUP_ROWS)).alias("avg_order_value"),
        (F.col("median") / 100).alias("median_order_value"),
        *TIER_COUNTS,
        "on_time_delivery_pct",
        "avg_delivery_days",
        *_PAYMENT_COUNTS,
    )


def recount_tiers(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Recompute the tier counts in ``summary`` from ``sales``, which must hold the same rows under new thresholds."""
    counts = sales.groupBy(*STATE_MONTH_KEY).agg(*_tier_counts())
    return join_on(
        summary.drop(*TIER_COUNTS), counts, STATE_MONTH_KEY, null_safe=True
    ).select(*summary.columns)


def _tier_counts() -> list[Column]:
    return [
        weighted.count(F.col("order_value_tier") == tier).alias(name)
        for name, tier in TIER_COUNTS.items()
    ]


def roll_up_sales(staged: DataFrame) -> DataFrame:
    """Roll up delivered sales to all nine combinations of (all, state, city) and (all, year, month).

    Distinct counts are not additive, but first-occurrence counts are: within a group, each id is counted only in the
    city and month where it first appears. Only the small pre-aggregated table is then expanded to the nine levels,
    whereas grouping sets would replicate each order 27 times.
    """
    geo_levels_expr = """stack(
        3, 'all', NULL, NULL, new_in_all, 'state', customer_state, NULL, new_in_state,
        'city', customer_state, customer_city, new_in_city
    ) AS (place_level, customer_state, customer_city, novelty)"""
    time_levels_expr = """stack(
        3, 'all', NULL, 3, 'year', order_year, 2, 'month', order_month, 1
    ) AS (time_level, period_start, novelty_needed)"""
    counts = _count_first_occurrences(staged.where(is_delivered()))
    expanded = counts.selectExpr(
        "* EXCEPT (customer_state, customer_city)", geo_levels_expr
    ).selectExpr("*", time_levels_expr)
    return expanded.groupBy(
        "place_level", "time_level", *_GEO_LEVELS["city"], "period_start"
    ).agg(
        F.expr("sum(if(is_order AND novelty >= novelty_needed, ids, 0))").alias(
            "total_orders"
        ),
        F.expr("sum(if(NOT is_order AND novelty >= novelty_needed, ids, 0))").alias(
            "unique_customers"
        ),
        F.expr("sum(if(is_order, cents, 0)) / 100").alias("total_revenue"),
    )


def _count_first_occurrences(sales: DataFrame) -> DataFrame:
    """Count order ids and person ids per city and month, by first-occurrence scope at each geographic level.

    The scope is 3 for an id's first occurrence in an area, 2 for its first that year, 1 for its first that month,
    and 0 otherwise. Each window partition has at most one row per city and month, however many orders a person has.
    """
    grain_cols = ["order_year", "order_month", *_GEO_LEVELS["city"]]
    ids = sales.selectExpr(
        "*", "stack(2, true, order_id, false, customer_unique_id) AS (is_order, id)"
    )
    occurrences = ids.groupBy("is_order", "id", *grain_cols).agg(
        revenue_cents().alias("cents")
    )
    for level, geo_cols in _GEO_LEVELS.items():
        id_window = Window.partitionBy("id", "is_order", *geo_cols).orderBy(*grain_cols)
        first_occurrence_scope = (
            F.when(F.isnull("id"), 0)
            .when(F.row_number().over(id_window) == 1, 3)
            .when(F.equal_null(F.lag("order_month").over(id_window), "order_month"), 0)
            .when(F.equal_null(F.lag("order_year").over(id_window), "order_year"), 1)
            .otherwise(2)
        )
        occurrences = occurrences.withColumn(f"new_in_{level}", first_occurrence_scope)
    group_cols = occurrences.drop("id", "cents").columns
    return occurrences.groupBy(*group_cols).agg(
        F.count("*").alias("ids"), F.sum("cents").alias("cents")
    )


def revenue_trend(staged: DataFrame) -> DataFrame:
    """Aggregate revenue by state and day, then add rolling and month-to-date totals over the daily rows."""
    daily_sales = (
        staged.where(is_delivered() & F.col("order_date").isNotNull())
        .groupBy("customer_state", "order_date")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            revenue_cents().alias("cents"),
        )
    )
    daily_window = Window.partitionBy("customer_state").orderBy(
        day_number("order_date")
    )
    month_to_date_window = Window.partitionBy(
        "customer_state", month_start("order_date")
    ).orderBy("order_date")
    return daily_sales.withColumns(
        {
            "revenue": F.col("cents") / 100,
            "revenue_7d": F.sum("cents").over(daily_window.rangeBetween(-6, 0)) / 100,
            "revenue_28d": F.sum("cents").over(daily_window.rangeBetween(-27, 0)) / 100,
            "revenue_month_to_date": F.sum("cents").over(month_to_date_window) / 100,
        }
    ).drop("cents")


def revenue_growth(staged: DataFrame) -> DataFrame:
    """Compute monthly revenue per state with month-over-month and year-over-year ratios, share of total and rank."""
    monthly_sales = (
        staged.where(is_delivered() & F.col("order_month").isNotNull())
        .groupBy(*STATE_MONTH_KEY)
        .agg(revenue_cents().alias("cents"))
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        month_number("order_month")
    )
    month_window = Window.partitionBy("order_month")
    ratio_windows = {
        "ratio_to_last_month": state_window.rangeBetween(-1, -1),
        "ratio_to_last_year": state_window.rangeBetween(-12, -12),
        "share_of_month": month_window,
    }
    return monthly_sales.select(
        *STATE_MONTH_KEY,
        (F.col("cents") / 100).alias("total_revenue"),
        *(
            F.try_divide("cents", F.sum("cents").over(window)).alias(name)
            for name, window in ratio_windows.items()
        ),
        F.rank()
        .over(month_window.orderBy(F.desc("cents")))
        .cast("bigint")
        .alias("state_rank"),
    )


def summarise_payments(staged: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and installments by month, value tier and primary payment type."""
    month_tier_cols = ["order_month", "order_value_tier"]
    cents = revenue_cents()
    return (
        staged.where(is_delivered() & (F.col("order_value") > 0))
        .groupBy(*month_tier_cols, "primary_payment_type")
        .agg(
            weighted.count().alias("order_rows"),
            (cents / 100).alias("revenue"),
            (cents / F.sum(cents).over(Window.partitionBy(*month_tier_cols))).alias(
                "revenue_share"
            ),
            weighted.mean("max_installments").alias("avg_installments"),
            weighted.count(F.col("max_installments") > 1).alias("installment_rows"),
            weighted.count(F.col("payment_methods_used") > 1).alias(
                "mixed_method_rows"
            ),
        )
    )


def find_order_value_outliers(facts: DataFrame, spread: float) -> DataFrame:
    """Return orders whose value exceeds the upper fence, ``Q3 + spread * IQR``, for their state and payment type."""
    group_cols = ["customer_state", "primary_payment_type"]
    paid_orders = checkpointed(
        facts.where(F.col("order_value") > 0).select(
            "order_id", *group_cols, "order_value"
        )
    )
    quartiles = exact_quantiles(
        paid_orders,
        group_cols,
        money.to_cents("order_value"),
        {"low": 0.25, "high": 0.75},
    )
    # Quartiles of integer cents are multiples of 0.25, so decimals represent them and the fence exactly.
    q1, q3 = (F.col(name).cast("decimal(20, 2)") for name in ("low", "high"))
    upper_fence = q3 + (q3 - q1) * F.lit(spread).cast("decimal(12, 6)")
    fences = checkpointed(
        quartiles.select(*group_cols, upper_fence.alias("fence"), GROUP_ROWS)
    )
    return (
        lookup_join(paid_orders, fences, group_cols, "inner", null_safe=True)
        .where(money.to_cents("order_value") > F.col("fence"))
        .select(
            *paid_orders.columns,
            (F.col("fence").cast("double") / 100).alias("upper_fence"),
            F.col(GROUP_ROWS).alias("peer_orders"),
        )
    )


def sales_by_state_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise delivered sales by state and month.

    Returns distinct order and customer counts, total, mean and exact median order value, row counts per value tier
    and primary payment type, and delivery performance. Null states and months form their own groups. Tier thresholds
    come from the warehouse.
    """
    sales = (
        read_weighted(spark, data_dir, warehouse)
        .where(is_delivered())
        .select(*SUMMARY_INPUT_COLUMNS)
    )
    return summarise_state_months(checkpointed(sales))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered sales to every geographic and time level, with exact distinct counts in each subtotal.

    ``place_level`` (all, state, city) and ``time_level`` (all, year, month) distinguish subtotals from source nulls.
    """
    return roll_up_sales(read_amounts(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per state, with rolling 7-day, rolling 28-day and month-to-date totals.

    Returns one row per state and day with a delivered order. Windows span calendar days, including days without sales.
    """
    return revenue_trend(stage_amounts(RawTables.read(spark, data_dir).by_state()))


def state_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly revenue with the previous month, the same month last year and the all-state total.

    Returns one row per state and month with delivered orders. A ratio is null if its baseline is missing or zero.
    """
    return revenue_growth(stage_amounts(RawTables.read(spark, data_dir).by_state()))


def payment_mix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise the payment mix by month and order value tier.

    Returns one row per month, tier and primary payment type, with its revenue share within the month and tier and
    counts of order rows paid in installments or by multiple methods. Tier thresholds come from the warehouse.
    """
    return summarise_payments(read_weighted(spark, data_dir, warehouse))


def unusual_order_values(
    spark: SparkSession, data_dir: str, *, spread: float = 3.0
) -> DataFrame:
    """Find high-value outlier orders within each state and payment type for fraud review.

    An order is an outlier if its value is more than ``spread`` interquartile ranges above the third quartile of its
    group. The quartiles are exact.
    """
    return find_order_value_outliers(order_facts(spark, data_dir), spread)
