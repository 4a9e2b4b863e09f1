"""Schema definitions for all inputs: the five exported datasets and the other raw tables."""

from dataclasses import dataclass, replace

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"
READ_ERROR = "read_error"
FILE_KEY = ["dataset", "file_name"]


@dataclass(frozen=True)
class Field:
    """A data column. ``width`` is its maximum length in code points; a ``required`` column must be in every header."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Dataset:
    """An exported dataset and the raw table it is loaded into."""

    name: str
    table: str
    fields: tuple[Field, ...]
    distribute_by: str | None = None
    sort_by: str | None = None
    keeps_source_file: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def data_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema string: data columns followed by audit columns."""
        source_file = f", {SOURCE_FILE} string" if self.keeps_source_file else ""
        return f"{self.data_schema}, {LOADED_AT} timestamp_ntz{source_file}"


# Column names, types and widths of the storefront's exports, in file order.
ORDERS = Dataset(
    "orders",
    "raw_orders",
    (
        Field("order_id", width=50, required=True),
        Field("customer_id", width=50, required=True),
        Field("order_status", width=20, required=True),
        Field("order_purchase_timestamp", width=30, required=True),
        Field("order_approved_at", width=30),
        Field("order_delivered_carrier_date", width=30),
        Field("order_delivered_customer_date", width=30),
        Field("order_estimated_delivery_date", width=30),
    ),
    distribute_by="customer_id",
    sort_by="order_purchase_timestamp",
    keeps_source_file=True,
)
CUSTOMERS = Dataset(
    "customers",
    "raw_customers",
    (
        Field("customer_id", width=50, required=True),
        Field("customer_unique_id", width=50, required=True),
        Field("customer_zip_code", width=10),
        Field("customer_city", width=100, required=True),
        Field("customer_state", width=5, required=True),
    ),
    distribute_by="customer_id",
    sort_by="customer_unique_id",
)
PRODUCTS = Dataset(
    "products",
    "raw_products",
    (
        Field("product_id", width=50, required=True),
        Field("product_category_name", width=100, required=True),
        Field("product_name_length", "int"),
        Field("product_description_length", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "double"),
        Field("product_length_cm", "double"),
        Field("product_height_cm", "double"),
        Field("product_width_cm", "double"),
    ),
)
PAYMENTS = Dataset(
    "payments",
    "raw_payments",
    (
        Field("order_id", width=50, required=True),
        Field("payment_sequential", "int"),
        Field("payment_type", width=30, required=True),
        Field("payment_installments", "int"),
        Field("payment_value", "double", required=True),
    ),
    distribute_by="order_id",
    sort_by="order_id",
)
REVIEWS = Dataset(
    "reviews",
    "raw_reviews",
    (
        Field("review_id", width=50, required=True),
        Field("order_id", width=50, required=True),
        Field("review_score", "int", required=True),
        Field("review_comment_title", width=500),
        Field("review_comment_message", width=5000),
        Field("review_creation_date", width=30),
        Field("review_answer_timestamp", width=30),
    ),
    distribute_by="order_id",
    sort_by="order_id",
)

DATASETS = (ORDERS, CUSTOMERS, PRODUCTS, PAYMENTS, REVIEWS)
DATASET_NAMES = [dataset.name for dataset in DATASETS]
ORDER_TIMES = ORDERS.columns[3:]
BOUGHT_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT, DUE_AT = ORDER_TIMES
TYPED_ORDERS = replace(
    ORDERS,
    table="typed_orders",
    fields=(
        *ORDERS.fields[:3],
        *(replace(field, type="timestamp_ntz") for field in ORDERS.fields[3:]),
    ),
)

RECORD_SCHEMA = "dataset string, file_name string, record_no bigint, record_text string"

TABLE_SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS},
    "raw_order_items": (
        "order_id string, item_no int, product_id string, seller_id string, price double, "
        f"freight_value double, {LOADED_AT} timestamp_ntz"
    ),
    "raw_sellers": (
        "seller_id string, seller_zip_code string, seller_city string, seller_state string, "
        f"{LOADED_AT} timestamp_ntz"
    ),
    "order_changes": (
        "change_id bigint, change_type string, changed_at timestamp_ntz, received_at timestamp_ntz, "
        + ORDERS.data_schema
    ),
    "csv_records": RECORD_SCHEMA,
}
