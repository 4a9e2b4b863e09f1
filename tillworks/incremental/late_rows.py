"""Apply late-arriving raw rows to the materialized staged orders and sales summary.

Each table is fully built from the rows loaded by a cutoff date, then refreshed incrementally using per-file
watermarks. Refreshes assume the raw tables are append-only. The full build is repeated if its input has changed
(for example, after a reload) or if the tier thresholds have changed.
"""

from dataclasses import astuple
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import LAST_FULL_BUILD
from tillworks.functions.times import instant
from tillworks.marts.sales import (
    STATE_MONTH_KEY,
    STATE_MONTH_SCHEMA,
    SUMMARY_INPUT_COLUMNS,
    summarise_state_months,
)
from tillworks.operators.compare import compare_versions
from tillworks.operators.skew import lookup_join
from tillworks.schemas import LOADED_AT
from tillworks.scratch import checkpointed
from tillworks.session import concurrently
from tillworks.sources.intake import FileWatermarks
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import (
    STAGING_SOURCES,
    is_delivered,
    stage_orders,
    stage_weighted,
)
from tillworks.staging.subsets import rows_matching, select_trimmed_ids
from tillworks.staging.tiers import load_tiers

STAGED_TABLE = "staging.stg_orders_stored"
SALES_TABLE = "staging.delivered_sales"
SUMMARY_TABLE = "marts.sales_by_state_month_stored"

_SOURCES = [dataset.table for dataset in STAGING_SOURCES]


def get_affected_order_rows(
    raw: RawTables, new: RawTables, staged: DataFrame
) -> RawTables:
    """Return all raw rows for orders with a new order or payment row, and ``staged`` orders with a new customer row."""
    customer_ids = checkpointed(
        select_trimmed_ids(new.customers, "customer_id").distinct()
    )
    customer_order_ids = lookup_join(
        staged, customer_ids, ["customer_id"], "semi"
    ).select("order_id")
    affected_ids = checkpointed(
        customer_order_ids.union(new.orders.select("order_id")).union(
            new.payments.select("order_id")
        )
    )
    filter_affected = partial(rows_matching, others=affected_ids, id_column="order_id")
    orders, payments = concurrently(
        staged.sparkSession, filter_affected, [raw.orders, raw.payments]
    )
    return RawTables(
        orders, rows_matching(raw.customers, orders, "customer_id"), payments
    )


class MaterializedStaging:
    """Staged orders materialized as a table. ``refreshed`` flags the orders restaged since the full build."""

    name = STAGED_TABLE

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.tiers = load_tiers(warehouse)

    def read(self) -> DataFrame:
        return KeyedTable.find(self.warehouse, STAGED_TABLE).read()

    def build(self, raw: RawTables) -> int:
        """Rebuild the table from all of ``raw`` and return the written batch number."""
        staged = stage_orders(raw, self.tiers).withColumn("refreshed", F.lit(False))
        return KeyedTable(
            self.warehouse, STAGED_TABLE, ["order_id"], staged.schema
        ).replace(staged)

    def refresh(self, raw: RawTables, new: RawTables) -> None:
        """Restage only the orders affected by the ``new`` rows of ``raw``."""
        table = KeyedTable.find(self.warehouse, STAGED_TABLE)
        restaged = stage_orders(
            get_affected_order_rows(raw, new, table.read()), self.tiers
        )
        table.merge(table.next_batch, restaged.withColumn("refreshed", F.lit(True)))


class MaterializedSummary:
    """Materialized sales summary by state and month, backed by a sales table partitioned by month."""

    name = SUMMARY_TABLE

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.tiers = load_tiers(warehouse)
        self.table = KeyedTable(
            warehouse, SUMMARY_TABLE, STATE_MONTH_KEY, STATE_MONTH_SCHEMA
        )

    def build(self, raw: RawTables) -> int:
        """Rebuild the summary from all of ``raw`` and return the written batch number."""
        staged = self._sales_of(raw)
        sales = KeyedTable(
            self.warehouse,
            SALES_TABLE,
            ["order_id"],
            staged.schema,
            partition_by=["order_month"],
        )
        sales.replace(staged)
        return self.table.replace(summarise_state_months(sales.read()))

    def refresh(self, raw: RawTables, new: RawTables) -> None:
        """Recompute the previous and current groups of the affected orders, with no lookback limit.

        Raw tables are append-only, so an order can only move out of a group whose state is null.
        """
        sales = KeyedTable.find(self.warehouse, SALES_TABLE)
        restaged = checkpointed(
            self._sales_of(get_affected_order_rows(raw, new, sales.read()))
        )
        sales.merge(sales.next_batch, restaged)
        states = F.explode(F.array("customer_state", F.lit(None))).alias(
            "customer_state"
        )
        affected_groups = checkpointed(
            restaged.select(states, "order_month").distinct()
        )
        recomputed = summarise_state_months(
            checkpointed(filter_sales_by_groups(sales.read(), affected_groups))
        )
        self.table.merge(self.table.next_batch, recomputed, touched=affected_groups)

    def _sales_of(self, raw: RawTables) -> DataFrame:
        return (
            stage_weighted(raw, self.tiers)
            .where(is_delivered())
            .select("customer_id", *SUMMARY_INPUT_COLUMNS)
        )


def filter_sales_by_groups(sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter ``sales`` to the given state and month groups.

    Months are collected as literals to enable partition pruning, which is safe because their cardinality is low.
    """
    months = [
        instant(month)
        for (month,) in groups.select("order_month").dropna().distinct().collect()
    ]
    pruned = sales.where(F.col("order_month").isin(months) | F.isnull("order_month"))
    return lookup_join(pruned, groups, STATE_MONTH_KEY, "semi", null_safe=True).select(
        *SUMMARY_INPUT_COLUMNS
    )


def catch_up(
    target: MaterializedStaging | MaterializedSummary, data_dir: str, cutoff_date: date
) -> int:
    """Update ``target`` with all raw rows and return its full build's batch number. Safe to retry if interrupted."""
    raw = RawTables.read(target.warehouse.spark, data_dir)
    day_end = datetime.combine(cutoff_date, time.max)
    watermarks = FileWatermarks(
        target.warehouse, target.name, data_dir, _SOURCES, LOADED_AT
    )
    build_params = [cutoff_date.isoformat(), *astuple(target.tiers)]
    if (
        (watermarks.note or {}).get("terms") != build_params
        or watermarks.has_lost_files()
        or (
            watermarks.is_behind(day_end)
            and not all(
                watermarks.pending(table, day_end).isEmpty() for table in _SOURCES
            )
        )
    ):
        batch = target.build(raw.where(F.col(LOADED_AT) <= instant(day_end)))
        watermarks.commit(
            day_end, {"terms": build_params, "full_build": batch}, afresh=True
        )
    if watermarks.is_behind():
        target.refresh(raw, RawTables(*map(watermarks.pending, _SOURCES)))
        watermarks.commit(note=watermarks.note)
    return watermarks.note["full_build"]


def incremental_stg_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    execution_date: date = LAST_FULL_BUILD
) -> DataFrame:
    """Materialize staged orders as of ``execution_date``, then refresh only the orders affected by later loads.

    Returns the stored table, which matches a full rebuild. ``refreshed`` flags the restaged rows. A rerun with the
    same date processes only new files.
    """
    staging = MaterializedStaging(warehouse or Warehouse.scratch(spark))
    catch_up(staging, data_dir, execution_date)
    return staging.read()


def incremental_state_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    execution_date: date = LAST_FULL_BUILD
) -> DataFrame:
    """Materialize the sales summary as of ``execution_date``, refresh it with later loads, and report the changes.

    Returns the old and new order count and revenue for every state and month, marked as inserted, deleted, updated
    or unchanged. A rerun with the same date processes only new files.
    """
    summary = MaterializedSummary(warehouse or Warehouse.scratch(spark))
    baseline = summary.table.read(catch_up(summary, data_dir, execution_date))
    compare_columns = {"orders": "total_orders", "revenue": "total_revenue"}
    return compare_versions(
        baseline, summary.table.read(), STATE_MONTH_KEY, compare_columns
    )
