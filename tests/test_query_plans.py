"""Check physical plan properties that affect performance at scale but are not visible in query results."""

import re
from datetime import datetime

import pytest

from tests.support import make_input_df, payment, plan_text
from tillworks.incremental.late_rows import (
    SALES_TABLE,
    incremental_state_month,
    filter_sales_by_groups,
)
from tillworks.jobs import JOBS
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import read_table
from tillworks.staging import subsets


@pytest.fixture
def plan_of(spark, dirty_dir):
    return lambda name: plan_text(JOBS[name](spark, dirty_dir))


def get_ancestor_operators(plan, scan_text):
    """Return the operators from the root of ``plan`` down to the first line containing ``scan_text``."""
    path = []
    for line in plan.splitlines():
        if node := re.search(r"[A-Z]\w+", line):
            path = [*(entry for entry in path if entry.start() < node.start()), node]
        if scan_text in line:
            return [entry[0] for entry in path]
    raise LookupError(scan_text)


@pytest.mark.parametrize(
    "name",
    ["stg_orders", "order_facts", "rfm_values", "sales_rollup", "order_payment_gaps"],
)
def test_large_table_plans_are_distributed_and_jvm_only(plan_of, as_if_large, name):
    plan = plan_of(name)
    assert not re.findall(r"SinglePartition|NestedLoop|Cartesian|Python|Arrow", plan)
    # Only the bounded list of hot-key salt values may be broadcast.
    assert all(
        "_piece" in source for source in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


def test_rfm_scores_are_assigned_without_shuffle(plan_of):
    assert "Exchange" not in plan_of("rfm_segments")


def test_top_customers_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_customers_per_state"))


def test_reports_prune_unused_columns(plan_of):
    schemas = " ".join(re.findall(r"ReadSchema: .*", plan_of("state_month_growth")))
    assert set(re.findall(r"(\w+):\w+[,>]", schemas)) == {
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_state",
        "payment_value",
    }


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(payment_value", plan_of("order_payments")
    )
    assert re.search(
        r"PushedFilters: \[Or\(IsNull\(order_id\),IsNull\(payment_value\)\)",
        plan_of("source_tests"),
    )


def test_payments_are_aggregated_in_one_scan(plan_of):
    assert plan_of("order_payments").count("FileScan") == 1


def test_approx_hot_keys_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("approx_hot_keys")


def test_restatement_prunes_month_partitions_and_avoids_shuffle(
    spark, dirty_dir, warehouse
):
    incremental_state_month(spark, dirty_dir, warehouse)
    groups_df = spark.createDataFrame(
        [("AA", datetime(2024, 6, 1))],
        "customer_state string, order_month timestamp_ntz",
    )
    plan = plan_text(
        filter_sales_by_groups(
            KeyedTable.find(warehouse, SALES_TABLE).read(), groups_df
        )
    )
    assert re.search(
        r"-full\], PartitionFilters: \[[^]]*order_month#\d+ = 2024-06-01", plan
    )
    assert "Exchange" not in get_ancestor_operators(plan, "-full]")


def test_static_table_is_filtered_by_batch_keys_without_shuffle(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(subsets, "written", plan_text)
    orders_df = read_table(spark, dirty_dir, "raw_orders")
    batch_df = make_input_df(spark, "raw_payments", [payment("o1")])
    assert "Exchange" not in get_ancestor_operators(
        subsets.rows_matching(orders_df, batch_df, "order_id"), "raw_orders.parquet"
    )
