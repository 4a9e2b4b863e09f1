"""Spark SQL transformations for the staging layer.

The transformations are SQL strings because staged orders are published as a view, and the catalog stores view
definitions as text. Each function takes relations (table names or subqueries) and returns a subquery; :func:`apply`
runs the same SQL on a DataFrame. Key trimming is a separate step so that input already grouped by the trimmed key
keeps its partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.functions.money import amount_cents_sql, is_positive_amount_sql
from tillworks.functions.times import parse_timestamp_strict_sql
from tillworks.operators.weighted import CHUNK_SIZE
from tillworks.schemas import LOADED_AT, ORDER_TIMES

VALUE_TIERS = ("HIGH_VALUE", "MEDIUM_VALUE", "LOW_VALUE", "ZERO_VALUE")
PAYMENT_DETAILS = ("max_installments", "payment_methods_used", "primary_payment_type")

_ORDER_FIELDS = {
    "customer_id": "trim(customer_id)",
    "order_status": "upper(trim(order_status))",
    **{name: parse_timestamp_strict_sql(name) for name in ORDER_TIMES},
}
_ORDER_MEASURES = {
    "order_date": "CAST(CAST(order_purchase_timestamp AS DATE) AS TIMESTAMP_NTZ)",
    "order_month": "CAST(trunc(order_purchase_timestamp, 'month') AS TIMESTAMP_NTZ)",
    "order_year": "CAST(trunc(order_purchase_timestamp, 'year') AS TIMESTAMP_NTZ)",
    "delivered_on_time": "(order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE",
    "delivery_days": "bigint(datediff(order_delivered_customer_date, order_purchase_timestamp))",
    "approval_lag_hours": (
        "24L * datediff(order_approved_at, order_purchase_timestamp)"
        " + hour(order_approved_at) - hour(order_purchase_timestamp)"
    ),
}
_CUSTOMER_FIELDS = {
    "customer_unique_id": "trim(customer_unique_id)",
    "customer_city": "trim(customer_city)",
    "customer_state": "upper(trim(customer_state))",
    "customer_zip_code": "trim(customer_zip_code)",
}
_ORDER_COLUMNS = ["order_id", *_ORDER_FIELDS, *_ORDER_MEASURES]


@dataclass(frozen=True)
class TierThresholds:
    """Minimum order values for the high and medium value tiers."""

    high: float = 500
    medium: float = 100

    def __post_init__(self) -> None:
        if not 0 < self.medium <= self.high:
            raise ValueError(f"tier thresholds need 0 < medium <= high, got {self}")

    def of_sql(self, amount_expr: str) -> str:
        """Return a CASE expression that maps an amount to its tier. Thresholds are inclusive lower bounds."""
        conditions = (f">= {float(self.high)!r}D", f">= {float(self.medium)!r}D", "> 0")
        cases = " ".join(
            f"WHEN {amount_expr} {cond} THEN '{tier}'"
            for cond, tier in zip(conditions, VALUE_TIERS)
        )
        return f"CASE {cases} ELSE '{VALUE_TIERS[-1]}' END"


def apply(build_sql: Callable[[str], str], df: DataFrame) -> DataFrame:
    """Apply one of this module's SQL transformations to a DataFrame."""
    # spark.sql uncaches DataFrames passed as keyword arguments, so pass a projection to preserve the caller's cache.
    return df.sparkSession.sql(build_sql("{rows}"), rows=df.select("*"))


def typed_orders(orders: str) -> str:
    """Return SQL that normalises the status, parses timestamps and adds derived columns, without filtering rows."""
    return f"""(
        SELECT *, {_select_list(_ORDER_MEASURES)}
        FROM (SELECT * EXCEPT ({", ".join(_ORDER_FIELDS)}), {_select_list(_ORDER_FIELDS)} FROM {orders})
    )"""


def usable_orders(keyed_orders: str) -> str:
    """Return SQL for cleaned orders with a non-blank order ID, customer ID and purchase timestamp.

    Rows whose purchase timestamp is present but cannot be parsed are retained.
    """
    filtered_sql = f"""(
        SELECT * FROM {keyed_orders}
        WHERE order_id <> '' AND trim(customer_id) <> '' AND trim(order_purchase_timestamp) <> ''
    )"""
    return f"(SELECT {', '.join(_ORDER_COLUMNS)}, {LOADED_AT} AS raw_loaded_at FROM {typed_orders(filtered_sql)})"


def usable_customers(keyed_customers: str) -> str:
    """Return SQL that drops customers with a null ID and normalises the address columns."""
    return f"""(
        SELECT customer_id, {_select_list(_CUSTOMER_FIELDS)}, {LOADED_AT}
        FROM {keyed_customers} WHERE customer_id IS NOT NULL
    )"""


def kept_payments(raw_payments: str) -> str:
    """Return SQL for payments that count as revenue: a non-null order ID and a positive amount, in ``cents``."""
    return f"""(
        SELECT trim(order_id) AS order_id, order_id AS spelling, payment_type, payment_installments,
               {amount_cents_sql("payment_value")} AS cents, {LOADED_AT}
        FROM {raw_payments} WHERE order_id IS NOT NULL AND {is_positive_amount_sql("payment_value")}
    )"""


def payment_totals(raw_payments: str) -> str:
    """Return SQL that computes only the payment total for each paid order."""
    return f"(SELECT order_id, sum(cents) / 100 AS total_payment_value FROM {kept_payments(raw_payments)} GROUP BY 1)"


def payments_per_order(raw_payments: str) -> str:
    """Return SQL that computes the total and ``PAYMENT_DETAILS`` for each paid order in a single scan.

    The primary payment type is found by taking the type of the largest payment for each untrimmed variant of the
    order ID (``spelling``), then the maximum of those types. Payments are pre-aggregated, so the window functions
    process one row per variant and type, regardless of how many payments an order has.
    """
    return f"""(
        SELECT order_id, sum(cents) / 100 AS total_payment_value, max(installments) AS max_installments,
               count(if(is_new_type, payment_type, NULL)) AS payment_methods_used,
               max(if(is_pick, payment_type, NULL)) AS primary_payment_type
        FROM (
            SELECT *,
                   payment_type IS DISTINCT FROM lag(payment_type) OVER (
                       PARTITION BY order_id ORDER BY payment_type
                   ) AS is_new_type,
                   spelling IS DISTINCT FROM lag(spelling) OVER (
                       PARTITION BY order_id ORDER BY spelling, largest DESC, payment_type DESC
                   ) AS is_pick
            FROM (
                SELECT order_id, spelling, payment_type, sum(cents) AS cents, max(cents) AS largest,
                       max(payment_installments) AS installments
                FROM {kept_payments(raw_payments)} GROUP BY order_id, spelling, payment_type
            )
        )
        GROUP BY order_id
    )"""


def staged_columns(tiers: TierThresholds, payment_details: bool = True) -> list[str]:
    """Return the output column expressions for orders joined with customers and payments."""
    return [
        *(name for name in _ORDER_COLUMNS if name != "order_delivered_carrier_date"),
        *_CUSTOMER_FIELDS,
        "coalesce(total_payment_value, 0) AS order_value",
        *(PAYMENT_DETAILS if payment_details else ()),
        f"{tiers.of_sql('total_payment_value')} AS order_value_tier",
        "raw_loaded_at",
    ]


def staged_orders_sql(
    raw_orders: str, raw_customers: str, raw_payments: str, tiers: TierThresholds
) -> str:
    """Return the complete staging model as a single query.

    Duplicate customer rows are collapsed before the join and expanded only after the data is partitioned by order
    ID. Skew from high-volume customers is then limited to the orders side, which adaptive query execution splits.
    """
    customers_sql = usable_customers(_with_trimmed_key(raw_customers, "customer_id"))
    return f"""
        SELECT {", ".join(staged_columns(tiers))}
        FROM {usable_orders(_with_trimmed_key(raw_orders, "order_id"))}
        LEFT JOIN (SELECT * EXCEPT ({LOADED_AT}), count(*) AS copies FROM {customers_sql} GROUP BY ALL) USING (customer_id)
        LEFT JOIN {payments_per_order(raw_payments)} USING (order_id)
        LATERAL VIEW explode(sequence(coalesce(copies, 1), 1, -{CHUNK_SIZE})) AS remaining
        LATERAL VIEW explode(sequence(1, least(remaining, {CHUNK_SIZE}))) AS copy_no
    """


def _with_trimmed_key(source: str, key: str) -> str:
    return f"(SELECT trim({key}) AS {key}, * EXCEPT ({key}) FROM {source})"


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())
