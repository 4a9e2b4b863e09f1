"""Table and column descriptions for the published models, stored as comments in the catalog."""

from collections.abc import Mapping
from typing import NamedTuple


class TableDescription(NamedTuple):
    """Descriptions of a table and its columns, in schema order."""

    table: str
    columns: Mapping[str, str]


STAGED_ORDERS = TableDescription(
    "Every usable raw order row with its customer and payments. Repeated orders and customers multiply rows.",
    {
        "order_id": "The order's id without outer spaces.",
        "customer_id": "The account that placed the order. One person may use several.",
        "order_status": "The state of the order when it was exported, in capitals.",
        "order_purchase_timestamp": "When the order was placed; null if the exported text is no valid time.",
        "order_approved_at": "When the payment was accepted, if it has been.",
        "order_delivered_customer_date": "When the parcel reached the buyer, if it has.",
        "order_estimated_delivery_date": "The latest arrival that the buyer was promised.",
        "order_date": "Midnight at the start of the day of purchase.",
        "order_month": "Midnight at the start of the month of purchase.",
        "order_year": "Midnight at the start of the year of purchase.",
        "delivered_on_time": "Whether the parcel came by the promised time; false while either time is unknown.",
        "delivery_days": "Midnights between purchase and arrival.",
        "approval_lag_hours": "Full hours struck between purchase and acceptance of the payment.",
        "customer_unique_id": "The person behind the account; null if the account is unknown.",
        "customer_city": "The city on the account, without outer spaces.",
        "customer_state": "The state code on the account, in capitals.",
        "customer_zip_code": "The postal code on the account, kept as text.",
        "order_value": "The exact sum of the order's positive payments; 0 if it has none.",
        "max_installments": "The most installments agreed for any payment of the order.",
        "payment_methods_used": "How many different payment types went into the order.",
        "primary_payment_type": "The type of the largest single payment; ties go to the alphabetically last.",
        "order_value_tier": "High, medium, low or zero value, by the thresholds stored in the warehouse.",
        "raw_loaded_at": "When the raw order row entered the warehouse.",
    },
)
CUSTOMER_MART = TableDescription(
    "One row per person and address with delivered, paid orders, scored and segmented for marketing.",
    {
        "customer_unique_id": "The person; null gathers the orders of unknown accounts.",
        "customer_state": "The state code of this address of the person.",
        "customer_city": "The city of this address of the person.",
        "recency_days": "Calendar days from the last counted purchase to the time of the build.",
        "frequency_orders": "How many different orders were delivered and paid for.",
        "monetary_total": "The exact total value of the counted order rows.",
        "monetary_avg": "The mean value of a counted order row.",
        "recency_score": "The customer's fifth by time since the last purchase; 5 bought most recently.",
        "frequency_score": "The customer's fifth by number of orders; 5 ordered most often.",
        "monetary_score": "The customer's fifth by total spend; 5 spent most.",
        "rfm_total_score": "The three scores added up, from 3 to 15.",
        "customer_segment": "The first marketing segment whose ranges the three scores fit.",
        "first_order_date": "When the earliest counted order was placed.",
        "last_order_date": "When the latest counted order was placed.",
        "customer_lifespan_days": "Calendar days between the earliest and the latest counted order.",
        "on_time_delivery_rate": "The percentage of counted order rows that came by the promised time.",
        "avg_delivery_days": "The mean number of days from purchase to arrival, where both are known.",
        "payment_types_used": "How many different primary payment types the counted orders had.",
        "state_orders_this_month": "Delivered orders bought in the customer's state in the month of the build.",
        "state_revenue_this_month": "The value of the state's delivered orders of the month of the build.",
        "state_on_time_pct": "The percentage of the state's delivered rows of that month that came on time.",
    },
)
DESCRIPTIONS = {
    "staging.stg_orders": STAGED_ORDERS,
    "marts.mart_sales_analytics": CUSTOMER_MART,
}
