"""Repair the raw tables so that they pass all data tests, recording an outcome for every row."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.functions.text import normalize_code, has_text
from tillworks.functions.times import parse_timestamp_strict
from tillworks.marts.customer_mart import MART_TABLE
from tillworks.operators import weighted
from tillworks.operators.latest import max_row_per_key
from tillworks.operators.skew import salted_join
from tillworks.plans.gate import build_with_quality_gate
from tillworks.quality.suites import ORDER_STATUSES
from tillworks.schemas import BOUGHT_AT, CUSTOMERS, LOADED_AT, ORDERS, PAYMENTS, Dataset
from tillworks.scratch import written
from tillworks.session import concurrently
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import STAGING_SOURCES, find_hot_ids

OUTCOMES_TABLE = "raw.repair_outcomes"

_ID_COLUMNS = {ORDERS: "order_id", CUSTOMERS: "customer_id", PAYMENTS: "order_id"}
_ADDRESS_COLUMNS = ["customer_zip_code", "customer_city", "customer_state"]


def repaired_table(dataset: Dataset) -> str:
    return f"raw.repaired_{dataset.name}"


def quarantine_table(dataset: Dataset) -> str:
    """Return the name of the table holding the originals of removed and readdressed rows, with their ``outcome``."""
    return f"raw.repaired_{dataset.name}_set_aside"


def validate_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest row per account with its ``outcome`` and the ``address`` from the person's latest valid row."""
    latest = written(_latest_raw_rows(raw_customers, "customer_id"))
    is_valid = has_text("customer_unique_id") & has_text("customer_state")
    # Invalid rows use customer_id as the join key, so that missing person IDs do not create a hot key.
    keyed = latest.withColumn(
        "_person",
        F.when(is_valid, F.trim("customer_unique_id")).otherwise(F.col("customer_id")),
    )
    latest_per_person = max_row_per_key(keyed.where(is_valid), ["_person"], [LOADED_AT])
    addresses = latest_per_person.select(
        "_person", F.struct(*_ADDRESS_COLUMNS).alias("address")
    )
    same_city = F.trim("customer_city").eqNullSafe(F.trim("address.customer_city"))
    same_state = normalize_code("customer_state") == normalize_code(
        "address.customer_state"
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(same_city & same_state, "kept")
        .otherwise("readdressed")
    )
    joined = salted_join(
        keyed, addresses, ["_person"], find_hot_ids(latest, "customer_unique_id")
    ).drop("_person")
    return joined.withColumns(
        {"address": F.when(is_valid, F.col("address")), "outcome": outcome}
    )


def validate_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest row per order with its ``outcome``.

    A valid order has a parseable purchase timestamp, a known status and a match in ``customers``.
    """
    latest = _latest_raw_rows(raw_orders, "order_id")
    accounts = customers.select(
        F.trim("customer_id").alias("_account"), F.lit(True).alias("_known")
    )
    keyed = latest.withColumn("_account", F.trim("customer_id"))
    joined = salted_join(
        keyed, accounts, ["_account"], find_hot_ids(raw_orders, "customer_id")
    )
    is_valid = (
        F.col("_known")
        & F.isnotnull(parse_timestamp_strict(BOUGHT_AT))
        & normalize_code("order_status").isin(*ORDER_STATUSES)
    )
    return joined.withColumn("outcome", _validation_outcome(is_valid)).drop(
        "_account", "_known"
    )


def validate_payments(raw_payments: DataFrame) -> DataFrame:
    """Return the latest copy of each payment with its ``outcome``. A valid payment has a non-null value."""
    deduplicated = max_row_per_key(
        raw_payments.where(has_text("order_id")), PAYMENTS.columns, [LOADED_AT]
    )
    return deduplicated.withColumn(
        "outcome", _validation_outcome(F.isnotnull("payment_value"))
    )


def repair(raw: RawTables, warehouse: Warehouse) -> RawTables:
    """Write and return the repaired tables, quarantine all other raw rows, and record row counts per outcome."""
    customers = written(validate_customers(raw.customers))
    valid_customers = customers.where(F.col("outcome") != "invalid")
    validated = RawTables(
        written(validate_orders(raw.orders, valid_customers)),
        customers,
        written(validate_payments(raw.payments)),
    )
    address_updates = {
        name: F.expr(f"if(outcome = 'kept', {name}, address.{name})")
        for name in _ADDRESS_COLUMNS
    }
    cleaned = validated.where(F.col("outcome") == "kept")._replace(
        customers=valid_customers.withColumns(address_updates)
    )

    def write_dataset(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
        raw_df, validated_df, cleaned_df = (
            getattr(tables, dataset.name) for tables in (raw, validated, cleaned)
        )
        audit_trail = written(
            _build_audit_trail(raw_df, validated_df, _ID_COLUMNS[dataset])
        )
        warehouse.replace(quarantine_table(dataset), _set_aside(audit_trail))
        outcome_df = audit_trail.select(
            F.lit(dataset.table).alias("table_name"), "outcome", weighted.WEIGHT_COLUMN
        )
        return (
            warehouse.replace(
                repaired_table(dataset), cleaned_df.select(*raw_df.columns)
            ),
            outcome_df,
        )

    repaired_dfs, outcome_dfs = zip(
        *concurrently(warehouse.spark, write_dataset, STAGING_SOURCES)
    )
    outcomes = reduce(DataFrame.union, outcome_dfs).groupBy("table_name", "outcome")
    warehouse.replace(OUTCOMES_TABLE, outcomes.agg(weighted.count().alias("row_count")))
    return RawTables(*repaired_dfs)


def _latest_raw_rows(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Return the most recently loaded row per ID, with its raw values unchanged."""
    keyed = raw_df.where(has_text(id_column)).withColumn("_id", F.trim(id_column))
    return max_row_per_key(keyed, ["_id"], [LOADED_AT]).drop("_id")


def _validation_outcome(is_valid: Column) -> Column:
    return F.when(is_valid, "kept").otherwise("invalid")


def _build_audit_trail(
    raw_df: DataFrame, validated_df: DataFrame, id_column: str
) -> DataFrame:
    """Return all raw rows in weighted form with their ``outcome``, scanning each table once.

    Each raw row with a key starts with an empty outcome. Each validated row offsets one such entry with a weight
    of -1 and adds its own outcome; the remaining entries are marked superseded. Kept rows have their columns set
    to null, so they aggregate to a single row. Duplicates are never gathered in one task.
    """
    is_missing_key = ~has_text(id_column)
    raw_entries = weighted.with_unit_weight(
        raw_df.withColumn("outcome", F.when(is_missing_key, "no_key").otherwise(""))
    )
    deltas = validated_df.selectExpr(
        *raw_df.columns,
        f"stack(2, '', -1L, outcome, 1L) AS (outcome, {weighted.WEIGHT_COLUMN})",
    )
    masked_deltas = deltas.withColumns(
        {
            name: F.when(F.col("outcome") != "kept", F.col(name))
            for name in raw_df.columns
        }
    )
    # Grouping normalizes -0.0 to 0.0, so rows without a key also carry their amounts as strings.
    amount_cols = [name for name, dtype in raw_df.dtypes if dtype == "double"]
    string_amounts = {
        f"_{name}": F.when(is_missing_key, F.col(name).cast("string")).otherwise("")
        for name in amount_cols
    }
    restored_amounts = {
        name: F.when(is_missing_key, F.col(f"_{name}").cast("double")).otherwise(
            F.col(name)
        )
        for name in amount_cols
    }
    grouped = (
        raw_entries.union(masked_deltas)
        .withColumns(string_amounts)
        .groupBy(*raw_df.columns, "outcome", *string_amounts)
    )
    net_counts = grouped.agg(weighted.count().alias(weighted.WEIGHT_COLUMN)).where(
        F.col(weighted.WEIGHT_COLUMN) > 0
    )
    return (
        net_counts.replace("", "superseded", "outcome")
        .withColumns(restored_amounts)
        .drop(*string_amounts)
    )


def _set_aside(audit_trail: DataFrame) -> DataFrame:
    """Return the raw rows to quarantine: those with any outcome other than ``kept``."""
    return weighted.expand_duplicates(
        audit_trail.where(F.col("outcome") != "kept"), spread=True
    )


def repair_and_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Repair the raw orders, customers and payments, then build and publish the mart through the quality gate.

    Rows with missing keys, superseded versions, duplicates and invalid rows are quarantined, and each person's
    latest address is applied to all their accounts. Returns raw row counts by table and outcome, plus the row
    count of the published mart.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = RawTables.read(spark, data_dir)
    build_with_quality_gate(repair(raw, warehouse), warehouse, as_of).raise_if_closed()
    mart_count = warehouse.read(MART_TABLE).agg(
        F.lit(MART_TABLE.partition(".")[2]), F.lit("published"), F.count("*")
    )
    return warehouse.read(OUTCOMES_TABLE).union(mart_count)
