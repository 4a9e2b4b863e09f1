"""Tests for the staging rules, using datasets small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LATER_LOADED_AT,
    add_rows,
    assert_matches_sql,
    make_customer,
    make_input_df,
    order,
    payment,
    make_raw_tables,
    collect_sorted_rows,
)
from tillworks.schemas import ORDERS, PAYMENTS
from tillworks.sources.tables import RawTables
from tillworks.staging.facts import addresses_at_purchase, build_order_facts
from tillworks.staging.model import TierThresholds
from tillworks.staging.orders import (
    STAGING_VIEW,
    payments_per_order,
    publish_staging_view,
    stage_orders,
    stage_weighted,
    stg_orders,
    valid_orders,
)
from tillworks.staging.tiers import update_tiers


def test_orders_require_non_blank_ids_and_purchase_timestamp(spark):
    orders = [
        order(" kept ", " c1 ", order_status=" Delivered"),
        order("tab\t", order_status=None),
        order("unreadable", order_purchase_timestamp="soon"),
        *(order(blank) for blank in (None, "  ")),
        *(order("no customer", blank) for blank in (None, "")),
        *(order("no time", order_purchase_timestamp=blank) for blank in (None, " ")),
    ]
    valid_df = valid_orders(make_input_df(spark, "raw_orders", orders))
    assert collect_sorted_rows(
        valid_df, "order_id", "customer_id", "order_status", "order_month"
    ) == [
        ("kept", "c1", "DELIVERED", datetime(2024, 5, 1)),
        ("tab\t", "c1", None, datetime(2024, 5, 1)),
        ("unreadable", "c1", "DELIVERED", None),
    ]


def test_durations_count_day_and_hour_boundaries_crossed(spark):
    before = "2024-05-09 23:59:59"
    midnight = "2024-05-10 00:00:00"
    after = "2024-05-10 00:59:59"
    orders = [
        order(
            "a",
            order_purchase_timestamp=before,
            order_approved_at=midnight,
            order_delivered_customer_date=midnight,
        ),
        order(
            "b",
            order_purchase_timestamp=midnight,
            order_approved_at=after,
            order_delivered_customer_date=after,
        ),
        order(
            "c",
            order_purchase_timestamp=after,
            order_approved_at=before,
            order_delivered_customer_date=None,
        ),
    ]
    valid_df = valid_orders(make_input_df(spark, "raw_orders", orders))
    assert collect_sorted_rows(
        valid_df, "order_id", "approval_lag_hours", "delivery_days", "delivered_on_time"
    ) == [
        ("a", 1, 1, True),
        ("b", 0, 0, False),
        ("c", -1, None, False),
    ]


def test_largest_payment_determines_primary_payment_type(spark):
    payments = [
        *(
            payment("largest", value, payment_type)
            for value, payment_type in [(9, "voucher"), (9, "voucher"), (10, "boleto")]
        ),
        *(
            payment("tie", 5, payment_type)
            for payment_type in ("boleto", "credit_card", None)
        ),
        *(
            payment(raw_id, value, payment_type)
            for raw_id, value, payment_type in [
                ("7", 90, "boleto"),
                (" 7", 1, "voucher"),
            ]
        ),
        *(payment("refund", value) for value in (0, -3, 0.004, None)),
        payment(None),
    ]
    aggregated_df = payments_per_order(make_input_df(spark, "raw_payments", payments))
    assert collect_sorted_rows(aggregated_df.drop("max_installments")) == [
        ("7", 91, 2, "voucher"),
        ("largest", 28, 2, "boleto"),
        ("tie", 15, 2, "credit_card"),
    ]


def test_value_equal_to_threshold_gets_higher_tier(spark):
    values = {
        "a": [],
        "b": [0.01],
        "c": [99.99],
        "d": [33.3, 33.3, 33.4],
        "e": [499.99],
        "f": [499.9, 0.1],
    }
    payments = [
        payment(order_id, value) for order_id in values for value in values[order_id]
    ]
    staged_df = stage_orders(
        make_raw_tables(spark, raw_orders=map(order, values), raw_payments=payments)
    )
    tiers = [
        tier.removesuffix("_VALUE")
        for _, tier in collect_sorted_rows(staged_df, "order_id", "order_value_tier")
    ]
    assert tiers == ["ZERO", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_thresholds_must_be_ordered():
    with pytest.raises(ValueError, match="medium <= high"):
        TierThresholds(high=50, medium=100)


def test_weighted_staging_counts_duplicate_customers_without_fan_out(
    spark, as_if_large
):
    orders = [order(f"o{i}") for i in range(20)]
    raw = make_raw_tables(
        spark,
        raw_orders=[*orders, order("stray", "unknown")],
        raw_customers=[make_customer("c1")] * 300,
    )
    assert collect_sorted_rows(stage_weighted(raw), "copies") == [(1,)] + [(300,)] * 20
    assert stage_orders(raw).count() == 6001


def test_large_join_fan_out_is_spread_across_partitions(spark, tmp_path):
    orders = [order(f"o{i}") for i in range(8000)]
    raw = RawTables.read(
        spark,
        add_rows(
            tmp_path, raw_orders=orders, raw_customers=[make_customer("c1")] * 8000
        ),
    )
    assert collect_sorted_rows(stage_weighted(raw), "copies") == [(8000,)] * 8000
    partition_sizes = [
        count
        for _, count in stage_orders(raw)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 64_000_000 and max(partition_sizes) < 10_000_000


def test_staging_view_matches_reference_sql(spark, dirty_dir, warehouse):
    stg_orders(spark, dirty_dir, warehouse)
    assert_matches_sql(warehouse.read(STAGING_VIEW), dirty_dir, "stg_orders")


def test_staging_view_reflects_raw_table_changes(spark, warehouse):
    update_tiers(warehouse, high=40, medium=20)
    publish_staging_view(warehouse)
    assert warehouse.read(STAGING_VIEW).isEmpty()
    warehouse.reload(ORDERS, make_input_df(spark, "raw_orders", [order("o1")]))
    warehouse.reload(
        PAYMENTS, make_input_df(spark, "raw_payments", [payment("o1", 40)])
    )
    assert collect_sorted_rows(
        warehouse.read(STAGING_VIEW), "order_id", "order_value_tier"
    ) == [("o1", "HIGH_VALUE")]


def test_order_facts_use_latest_version_of_each_record(spark):
    raw = make_raw_tables(
        spark,
        raw_orders=[
            order("o1", order_status="shipped"),
            order(" o1", _loaded_at=LATER_LOADED_AT),
            order("spoilt"),
            order("spoilt", None, _loaded_at=LATER_LOADED_AT),
        ],
        raw_customers=[
            make_customer("c1", customer_city=city) for city in ("faro", None, "braga")
        ],
        raw_payments=[
            payment("o1"),
            payment("o1", _loaded_at=LATER_LOADED_AT),
            payment("o1", payment_sequential=2),
        ],
    )
    facts_df = build_order_facts(raw).select(
        "order_id", "order_status", "customer_city", "order_value"
    )
    assert collect_sorted_rows(facts_df) == [("o1", "DELIVERED", "faro", 100)]


def test_orders_use_address_as_of_purchase_time(spark):
    purchase_times = {
        "early": "2024-05-01 00:00:00",
        "just before": "2024-06-02 05:59:59",
        "on": str(LATER_LOADED_AT),
        "undated": "?",
    }
    raw = make_raw_tables(
        spark,
        raw_orders=[
            *(
                order(order_id, order_purchase_timestamp=ts)
                for order_id, ts in purchase_times.items()
            ),
            order("x", "unknown"),
        ],
        raw_customers=[
            make_customer("c1"),
            make_customer("c1", customer_city="faro", _loaded_at=LATER_LOADED_AT),
        ],
    )
    assert collect_sorted_rows(
        addresses_at_purchase(raw.orders, raw.customers),
        "order_id",
        "match_type",
        "customer_city",
    ) == [
        ("early", "first_known", "porto"),
        ("just before", "at_purchase", "porto"),
        ("on", "at_purchase", "faro"),
        ("undated", "first_known", "porto"),
        ("x", "none", None),
    ]
