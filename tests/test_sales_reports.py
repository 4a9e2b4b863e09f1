"""Tests for the sales, item and delivery reports, using datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.support import (
    LATER_LOADED_AT,
    add_rows,
    assert_rows,
    make_customer,
    make_raw_rows,
    order,
    make_order_on,
    payment,
    collect_sorted_rows,
)
from tillworks.marts import delivery, items, sales
from tillworks.marts.star import DIMENSION_TABLES, FACT_TABLE, sales_star_schema
from tillworks.schemas import APPROVED_AT, BOUGHT_AT, DELIVERED_AT, DUE_AT, SHIPPED_AT

MAY_BEFORE = datetime(2023, 5, 1)
APRIL = datetime(2024, 4, 1)
MAY = datetime(2024, 5, 1)
YEAR_BEFORE = datetime(2023, 1, 1)
YEAR = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Sales data with duplicate, zero-value and undated orders, an unknown customer and a customer in two states."""
    return add_rows(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            make_customer("c1"),
            make_customer("c2", "p2", customer_city="faro"),
            make_customer("c3", customer_city="braga", customer_state=" bb"),
        ],
        raw_orders=[
            make_order_on("2023-05-20", "old"),
            make_order_on("2024-04-10", "april"),
            make_order_on("2024-05-01", "card"),
            *[make_order_on("2024-05-07", "twice", "c2", days=12)] * 2,
            make_order_on("2024-05-08", "free", **{DELIVERED_AT: None}),
            make_order_on("2024-05-01", "moved", "c3"),
            make_order_on("2024-05-02", "stray", "unknown"),
            order("undated", "c3", **{BOUGHT_AT: "soon"}),
            order("open", order_status="shipped"),
        ],
        raw_payments=[
            payment("old", 40, "voucher"),
            payment("april", 20),
            payment("card", 100, "credit_card", payment_installments=3),
            payment("twice", 500),
            payment("twice", 100.5, "voucher"),
            payment("moved", 100),
            payment("stray", 100, payment_installments=None),
            payment("undated", 5),
            payment("open", 999),
        ],
    )


def test_sales_by_state_and_month(spark, shop):
    assert_rows(
        sales.sales_by_state_month(spark, shop),
        [
            ("AA", MAY_BEFORE, YEAR_BEFORE, 1, 1, 40, 40, 40, 0, 0, 1, 100, 4, 0, 0),
            ("AA", APRIL, YEAR, 1, 1, 20, 20, 20, 0, 0, 1, 100, 4, 0, 1),
            ("AA", MAY, YEAR, 3, 2, 1301, 325.25, 350.25, 2, 1, 0, 25, 28 / 3, 1, 2),
            ("BB", MAY, YEAR, 1, 1, 100, 100, 100, 0, 1, 0, 100, 4, 0, 1),
            ("BB", None, None, 1, 1, 5, 5, 5, 0, 0, 1, 100, None, 0, 1),
            (None, MAY, YEAR, 1, 0, 100, 100, 100, 0, 1, 0, 100, 4, 0, 1),
        ],
    )


def test_rollup_counts_distinct_orders_and_customers(spark, shop):
    braga_rows = [
        ("all", None, 2, 1, 105),
        ("year", YEAR, 1, 1, 100),
        ("year", None, 1, 1, 5),
    ]
    braga_rows += [("month", MAY, 1, 1, 100), ("month", None, 1, 1, 5)]
    null_location_rows = [
        ("all", None, 1, 0, 100),
        ("year", YEAR, 1, 0, 100),
        ("month", MAY, 1, 0, 100),
    ]
    early_rows = [
        ("year", YEAR_BEFORE, 1, 1, 40),
        ("month", MAY_BEFORE, 1, 1, 40),
        ("month", APRIL, 1, 1, 20),
    ]
    overall_rows = [
        ("all", None, 8, 2, 1566),
        ("year", YEAR, 6, 2, 1521),
        ("month", MAY, 5, 2, 1501),
    ]
    state_aa_rows = [
        ("all", None, 5, 2, 1361),
        ("year", YEAR, 4, 2, 1321),
        ("month", MAY, 3, 2, 1301),
    ]
    porto_rows = [
        ("all", None, 4, 1, 160),
        ("year", YEAR, 3, 1, 120),
        ("month", MAY, 2, 1, 100),
    ]
    by_location = {
        ("all", None, None): [
            *early_rows,
            *overall_rows,
            ("year", None, 1, 1, 5),
            ("month", None, 1, 1, 5),
        ],
        ("state", "AA", None): [*early_rows, *state_aa_rows],
        ("state", "BB", None): braga_rows,
        ("state", None, None): null_location_rows,
        ("city", "AA", "porto"): [*early_rows, *porto_rows],
        ("city", "AA", "faro"): [
            ("all", None, 1, 1, 1201),
            ("year", YEAR, 1, 1, 1201),
            ("month", MAY, 1, 1, 1201),
        ],
        ("city", "BB", "braga"): braga_rows,
        ("city", None, None): null_location_rows,
    }
    expected = [
        (level, grain, *location, *rest)
        for (level, *location), rows in by_location.items()
        for grain, *rest in rows
    ]
    assert_rows(sales.sales_rollup(spark, shop), expected)


def test_trailing_totals_span_calendar_days(spark, shop):
    assert_rows(
        sales.daily_revenue_trend(spark, shop),
        [
            ("AA", datetime(2023, 5, 20), 1, 40, 40, 40, 40),
            ("AA", datetime(2024, 4, 10), 1, 20, 20, 20, 20),
            ("AA", datetime(2024, 5, 1), 1, 100, 100, 120, 100),
            ("AA", datetime(2024, 5, 7), 1, 1201, 1301, 1321, 1301),
            ("AA", datetime(2024, 5, 8), 1, 0, 1201, 1301, 1301),
            ("BB", datetime(2024, 5, 1), 1, 100, 100, 100, 100),
            (None, datetime(2024, 5, 2), 1, 100, 100, 100, 100),
        ],
    )


def test_growth_compares_calendar_months_and_ties_share_rank(spark, shop):
    assert_rows(
        sales.state_month_growth(spark, shop),
        [
            ("AA", MAY_BEFORE, 40, None, None, 1, 1),
            ("AA", APRIL, 20, None, None, 1, 1),
            ("AA", MAY, 1301, 65.05, 32.525, 1301 / 1501, 1),
            ("BB", MAY, 100, None, None, 100 / 1501, 2),
            (None, MAY, 100, None, None, 100 / 1501, 2),
        ],
    )


def test_payment_mix_includes_only_paid_orders(spark, shop):
    assert_rows(
        sales.payment_mix(spark, shop),
        [
            (MAY_BEFORE, "LOW_VALUE", "voucher", 1, 40, 1, 1, 0, 0),
            (APRIL, "LOW_VALUE", "boleto", 1, 20, 1, 1, 0, 0),
            (MAY, "HIGH_VALUE", "boleto", 2, 1201, 1, 1, 0, 2),
            (MAY, "MEDIUM_VALUE", "boleto", 2, 200, 2 / 3, 1, 0, 0),
            (MAY, "MEDIUM_VALUE", "credit_card", 1, 100, 1 / 3, 3, 1, 0),
            (None, "LOW_VALUE", "boleto", 1, 5, 1, 1, 0, 0),
        ],
    )


def test_only_values_above_upper_fence_are_outliers(spark, tmp_path):
    peer_groups = {
        ("c1", "boleto"): [10, 20, 30, 40, 100.01],
        ("c1", "voucher"): [10, 20, 30, 40, 100],
        ("unknown", None): [1, 2, 3, 4, 5, 50],
    }
    orders = [
        (f"{payment_type} {value}", customer_id, payment_type, value)
        for (customer_id, payment_type), values in peer_groups.items()
        for value in values
    ]
    data_dir = add_rows(
        tmp_path,
        raw_customers=[make_customer("c1")],
        raw_orders=[
            order(order_id, customer_id, order_status="created")
            for order_id, customer_id, _, _ in orders
        ]
        * 2,
        raw_payments=[
            payment(order_id, value, payment_type)
            for order_id, _, payment_type, value in orders
        ],
    )
    assert_rows(
        sales.unusual_order_values(spark, data_dir),
        [
            ("boleto 100.01", "AA", "boleto", 100.01, 100, 5),
            ("None 50", None, None, 50, 12.25, 6),
        ],
    )


@pytest.fixture(scope="module")
def baskets(tmp_path_factory):
    """Item data with a duplicate item, padded IDs, edge-case amounts, and duplicate or missing products and sellers."""
    return add_rows(
        tmp_path_factory.mktemp("baskets"),
        raw_customers=[
            make_customer("c1"),
            make_customer("c1"),
            make_customer("c2", "p2"),
        ],
        raw_orders=[
            *[order("o1")] * 2,
            make_order_on("2024-05-01", "o2", "c2", days=20),
            order("o3", order_status="shipped"),
            order("o4", "unknown", **{BOUGHT_AT: "soon"}),
        ],
        raw_payments=[payment("o1", 62.02), payment("o2", 25.98), payment("o4", 5)],
        raw_order_items=make_raw_rows(
            "raw_order_items",
            *[("o1", 1, "x1", "s1", 10.005, 1)] * 2,
            (" o1", 2, "x3", "s2", 20, None),
            ("o2", 1, "x1 ", " s1", 9.99, 2),
            ("o2", 2, "x2", "", -3, 0.5),
            ("o2", 3, "unlisted", None, None, 1),
            ("o3", 1, "x1", "s1", 99, 9),
            ("o4", None, " ", None, 0, 0),
            ("o4", None, None, None, None, None),
        ),
        raw_products=[
            *make_raw_rows(
                "raw_products", ("x1", "books"), ("x2", " "), ("x3", "toys")
            ),
            *make_raw_rows("raw_products", ("x1", " Toys "), at=LATER_LOADED_AT),
        ],
        raw_sellers=[
            *make_raw_rows("raw_sellers", ("s1", "", "", "ZZ")),
            *make_raw_rows("raw_sellers", ("s1", "", "", " cc"), at=LATER_LOADED_AT),
        ],
    )


def test_sales_by_category(spark, baskets):
    assert_rows(
        items.sales_by_category_month(spark, baskets),
        [
            ("toys", MAY, 3, 2, 2, 40, 3),
            (None, MAY, 2, 1, 1, -3, 1.5),
            (None, None, 2, 1, 0, 0, 0),
        ],
    )


def test_sales_by_seller(spark, baskets):
    assert_rows(
        items.sales_by_seller_month(spark, baskets),
        [
            ("s1", MAY, "CC", 2, 2, 20, 50, 1),
            ("s2", MAY, None, 1, 1, 20, 100, 1),
            (None, MAY, None, 2, 1, -3, 0, 3),
            (None, None, None, 2, 1, 0, 100, 1),
        ],
    )


def test_star_schema_allocates_payments_and_has_no_orphan_facts(
    spark, baskets, shop, warehouse
):
    sales_star_schema(spark, shop, warehouse)
    assert_rows(
        sales_star_schema(spark, baskets, warehouse),
        [
            ("o1", 1, "x1", "s1", MAY, "p1", "AA", "toys", "CC", 10.01, 1, 22.02),
            ("o1", 2, "x3", "s2", MAY, "p1", "AA", "toys", None, 20, None, 40),
            ("o2", 1, "x1", "s1", MAY, "p2", "AA", "toys", "CC", 9.99, 2, 23.98),
            ("o2", 2, "x2", None, MAY, "p2", "AA", None, None, -3, 0.5, 0),
            ("o2", 3, "unlisted", None, MAY, "p2", "AA", None, None, None, 1, 2),
            ("o4", *[None] * 8, 0, 0, 2.5),
            ("o4", *[None] * 10, 2.5),
        ],
    )
    assert warehouse.read(FACT_TABLE).count() == 7
    dimension_keys = {
        name: collect_sorted_rows(warehouse.read(table), f"{name}_key")
        for name, table in DIMENSION_TABLES.items()
    }
    assert {
        name: [key for (key,) in keys] for name, keys in dimension_keys.items()
    } == {
        "customer": ["c1", "c2", "unknown"],
        "product": ["", "unlisted", "x1", "x2", "x3"],
        "seller": ["", "s1", "s2"],
        "date": ["", "2024-05-01"],
    }


@pytest.fixture(scope="module")
def parcels(tmp_path_factory):
    """Orders placed on 1 May at 10:00, by default shipped a day later and due on 10 May at 00:00. Reviews are synthetic."""
    return add_rows(
        tmp_path_factory.mktemp("parcels"),
        raw_customers=[make_customer("c1")],
        raw_orders=[
            order(
                "backwards",
                **{
                    APPROVED_AT: "2024-05-01 14:00:00",
                    DELIVERED_AT: "2024-04-30 08:00:00",
                },
            ),
            *[order("twice")] * 2,
            order(
                "at noon", **{APPROVED_AT: None, DELIVERED_AT: "2024-05-10 12:00:00"}
            ),
            order(
                "slow",
                **{
                    APPROVED_AT: "2024-05-01 16:00:00",
                    DELIVERED_AT: "2024-05-21 08:00:00",
                },
            ),
            order("lost", **{DELIVERED_AT: None}),
            order("stray", "unknown", **{APPROVED_AT: None, DUE_AT: None}),
            order(
                "called off",
                order_status="canceled",
                **dict.fromkeys([APPROVED_AT, SHIPPED_AT, DELIVERED_AT]),
            ),
        ],
        raw_reviews=[
            *make_raw_rows(
                "raw_reviews",
                ("r1", "twice", 2),
                ("r2", "backwards", 2, "", "  "),
                ("r3", " slow", 1, "", "\t"),
            ),
            *make_raw_rows(
                "raw_reviews",
                ("r4", "twice", 5, "", "fine"),
                ("r5", "twice", 9),
                at=LATER_LOADED_AT,
            ),
        ],
    )


def test_delivery_quantiles_are_interpolated(spark, parcels):
    assert_rows(
        delivery.delivery_performance(spark, parcels),
        [
            ("AA", MAY, 5, 4, 15.6, 19.56, 2.5, 2, 5.5),
            (None, MAY, 1, 4, 4, 4, None, 0, None),
        ],
    )


def test_funnel_counts_each_order_once(spark, parcels):
    assert_rows(
        delivery.order_funnel(spark, parcels), [(MAY, 7, 4, 6, 5, 1, 71.4, 3, 1, 6.2)]
    )


def test_backlog_close_date_never_precedes_open_date(spark, parcels):
    daily_counts = [
        ("AA", 1, 5, 1, 4),
        ("AA", 5, 0, 1, 3),
        ("AA", 10, 0, 1, 2),
        ("AA", 21, 0, 1, 1),
    ]
    daily_counts += [(None, 1, 1, 0, 1), (None, 5, 0, 1, 0)]
    expected = [
        (state, date(2024, 5, day), *counts) for state, day, *counts in daily_counts
    ]
    assert_rows(delivery.open_order_backlog(spark, parcels), expected)


def test_review_scores_use_latest_valid_review_per_order(spark, parcels):
    assert_rows(
        delivery.review_scores_by_delivery(spark, parcels),
        [
            ("AA", "on_time", 2, 2, 3.5, 1, 1),
            ("AA", "late", 2, 1, 1, 1, 1),
            ("AA", "unknown", 1, 0, None, 0, 0),
            (None, "unknown", 1, 0, None, 0, 0),
        ],
    )
