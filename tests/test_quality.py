"""Check data quality rules and audits against brute-force results and injected errors."""

import zlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import (
    make_input_df,
    order,
    payment,
    query_duckdb,
    make_raw_tables,
    collect_sorted_rows,
    make_clean_tables,
)
from tillworks.marts.customer_mart import MART_TABLE
from tillworks.marts.rfm import CUSTOMER_KEY
from tillworks.quality import reconciliation
from tillworks.quality.audits import raw_table_audit
from tillworks.quality.distribution import DISTRIBUTION_KEYS, distribution_skew
from tillworks.quality.reconciliation import (
    find_payment_mismatches,
    revenue_reconciliation,
)
from tillworks.quality.rules import (
    accepted_values,
    not_negative,
    not_null,
    run_tests,
    unique,
    with_failed_rules,
)
from tillworks.quality.suites import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    SUITES,
    grain_tests,
    quarantine_staged_orders,
)
from tillworks.sources.published_table import PublishedTable
from tillworks.staging.facts import latest_orders
from tillworks.staging.orders import stg_orders

TESTS = [
    *not_null("id", "n"),
    unique("id"),
    unique("id", "kind"),
    accepted_values("kind", ["a"]),
    not_negative("n"),
]
INVALID_ROWS = [
    ("1", "a", 0),
    ("2", "", 1),
    ("2", "A", -1),
    (None, None, -1),
    (None, None, 2),
]
SCHEMA = "id string, kind string, n int"


def test_every_rule_counts_failing_rows_and_values(spark):
    tables = {
        "faulty": spark.createDataFrame(INVALID_ROWS, SCHEMA),
        "sound": spark.createDataFrame(INVALID_ROWS[:1], SCHEMA),
    }
    report = collect_sorted_rows(run_tests(tables, dict.fromkeys(tables, TESTS)))
    assert [row[1:] for row in report if row[0] == "faulty"] == [
        ("id", "not_null", 2, 1),
        ("id", "unique", 2, 1),
        ("id+kind", "unique", 2, 1),
        ("kind", "accepted_values", 2, 2),
        ("n", "not_negative", 2, 1),
        ("n", "not_null", 0, 0),
    ]
    assert [row[3:] for row in report if row[0] == "sound"] == [(0, 0)] * len(TESTS)


def test_rows_are_labelled_with_all_failed_rules(spark):
    assert collect_sorted_rows(
        with_failed_rules(spark.createDataFrame(INVALID_ROWS, SCHEMA), TESTS),
        "id",
        "n",
        "failed_rules",
    ) == [
        ("1", 0, ""),
        ("2", -1, "id:unique,kind:accepted_values,n:not_negative"),
        ("2", 1, "id:unique,kind:accepted_values"),
        (None, -1, "id+kind:unique,id:not_null,n:not_negative"),
        (None, 2, "id+kind:unique,id:not_null"),
    ]


def test_quarantine_separates_invalid_from_valid_rows(spark, dirty_dir, warehouse):
    quarantine_staged_orders(spark, dirty_dir, warehouse)
    clean_df = warehouse.read(CLEAN_TABLE)
    quarantined_df = warehouse.read(QUARANTINE_TABLE).drop("failed_rules")
    assert not clean_df.isEmpty()
    assert collect_sorted_rows(clean_df.union(quarantined_df)) == collect_sorted_rows(
        stg_orders(spark, dirty_dir)
    )
    assert set(
        collect_sorted_rows(run_tests({"stg_orders": clean_df}, SUITES), "failing_rows")
    ) == {(0,)}


def test_revenue_reconciles_to_the_cent(spark, dirty_dir):
    totals_cents = [
        round(total * 100) for total in revenue_reconciliation(spark, dirty_dir).first()
    ]
    raw, filtered_out, orphaned, duplicate_surplus, staged, excluded_from_mart, mart = (
        totals_cents
    )
    assert all(totals_cents)
    assert (
        raw - filtered_out - orphaned + duplicate_surplus
        == staged
        == mart + excluded_from_mart
    )


def test_payment_mismatches_are_classified(spark):
    billed = {"even": 50.0, "nearly": 50.05, "over": 40.0, "under": 60.0, "unpaid": 5.0}
    items = [
        {"order_id": order_id, "price": amount - 1, "freight_value": 1.0}
        for order_id, amount in billed.items()
    ]
    payments = [
        payment(order_id)
        for order_id in ("bare", "even", "even", "nearly", "over", "under")
    ]
    orders_df = latest_orders(
        make_input_df(spark, "raw_orders", map(order, [*billed, "bare", "blank"]))
    )
    mismatches_df = find_payment_mismatches(
        orders_df,
        make_input_df(spark, "raw_order_items", items * 2),
        make_input_df(spark, "raw_payments", payments),
        tolerance=0.05,
    )
    assert collect_sorted_rows(mismatches_df, "order_id", "difference", "finding") == [
        ("bare", 50, "no_items"),
        ("over", 10, "overpaid"),
        ("under", -10, "underpaid"),
        ("unpaid", -5, "unpaid"),
    ]


def test_reconciliation_detects_incorrect_customer_totals(spark, monkeypatch):
    original_fn = reconciliation.basic_values
    monkeypatch.setattr(
        reconciliation,
        "basic_values",
        lambda *args: original_fn(*args).where("monetary_total > 21"),
    )
    totals = reconciliation.reconcile_revenue(
        make_raw_tables(spark, **make_clean_tables(4))
    ).first()
    assert (totals.staged_total, totals.not_counted, totals.mart_total) == (46, 0, 25)


def test_duplicate_row_in_published_mart_is_reported(spark, empty_dir, warehouse):
    mart = PublishedTable(warehouse, MART_TABLE)
    rows = [("p1", "AA", "porto"), ("p1", "AA", "faro"), *[("p2", None, "porto")] * 2]
    mart.publish(mart.write_edition(spark.createDataFrame(rows, CUSTOMER_KEY)))
    report = collect_sorted_rows(
        grain_tests(spark, empty_dir, warehouse),
        "table_name",
        "failing_rows",
        "failing_values",
    )
    assert report[0] == ("mart_sales_analytics", 2, 1)


def test_audit_is_sorted_by_table_name(spark, dirty_dir):
    table_names = [
        row.table_name for row in raw_table_audit(spark, dirty_dir).collect()
    ]
    assert table_names == [
        "raw_customers",
        "raw_orders",
        "raw_payments",
        "raw_products",
        "raw_reviews",
    ]


@pytest.mark.parametrize(
    ("tables", "slices"), [("sample_dir", 16), ("dirty_dir", 500), ("empty_dir", 16)]
)
def test_distribution_skew_matches_python_reference(spark, request, tables, slices):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for table, key in DISTRIBUTION_KEYS.items():
        _, keys = query_duckdb(data_dir, f"SELECT {key} FROM {table}")
        sizes = Counter(
            zlib.crc32((value or "").encode()) % slices for (value,) in keys
        ).values()
        if sizes:
            skew = (Decimal(100 * (max(sizes) - min(sizes))) / max(sizes)).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            expected.append(
                (table, len(keys), len(sizes), max(sizes), min(sizes), float(skew))
            )
    actual = distribution_skew(spark, data_dir, slices=slices).collect()
    assert list(map(tuple, actual)) == sorted(
        expected, key=lambda row: (-row[-1], row[0])
    )
