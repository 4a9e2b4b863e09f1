"""Tests for the customer and segment reports, using datasets small enough to verify by hand."""

from datetime import datetime

import pytest

from tests.support import (
    add_rows,
    assert_rows,
    make_customer,
    order,
    make_order_on,
    payment,
    collect_sorted_rows,
)
from tillworks.marts import campaigns, customers
from tillworks.marts.rfm import rfm_per_person
from tillworks.marts.snapshots import segment_migration

PURCHASES = {
    "a1": ("ann", "2024-01-10", 100),
    "a2": ("ann", "2024-03-10", 50),
    "a3": ("ann", "2024-06-20", 50),
    "a4": ("ann abroad", "2024-06-20", 10),
    "b1": ("bob", "2024-01-20", 300),
    "c1": ("cy", "2024-03-01", 30),
    "c2": ("cy", "2024-05-01", 30),
    "d1": ("dee", "2024-06-01", 60),
    "x1": ("unknown", "2024-02-01", 5),
}


@pytest.fixture(scope="module")
def regulars(tmp_path_factory):
    """Create four customers, one with two addresses and a duplicate order, plus an order with no matching customer."""
    orders = [
        make_order_on(day, order_id, customer_id)
        for order_id, (customer_id, day, _) in PURCHASES.items()
    ]
    return add_rows(
        tmp_path_factory.mktemp("regulars"),
        raw_customers=[
            *(make_customer(name, name) for name in ("ann", "bob", "cy", "dee")),
            make_customer(
                "ann abroad", "ann", customer_city="faro", customer_state="BB"
            ),
        ],
        raw_orders=[*orders, orders[2]],
        raw_payments=[
            payment(order_id, amount) for order_id, (_, _, amount) in PURCHASES.items()
        ],
    )


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Create 60 single-order customers whose IDs equal their spend, so each group of 12 shares its RFM scores.

    In ascending order of spend, the scores are (5, 1, 1), (4, 2, 2), (3, 3, 3), (2, 4, 4) and (1, 5, 5).
    """
    ids = list(map(str, range(10, 70)))
    return add_rows(
        tmp_path_factory.mktemp("crowd"),
        raw_customers=[
            make_customer(id_, id_, customer_state=None if id_ == "69" else "AA")
            for id_ in ids
        ],
        raw_orders=[order(id_, id_) for id_ in ids],
        raw_payments=[payment(id_, float(id_)) for id_ in ids],
    )


def test_cohorts_are_assigned_by_first_purchase_month(spark, regulars):
    cohorts = [(1, 0, 2, 2, 1, 400), (1, 2, 1, 2, 0.5, 50), (1, 5, 1, 2, 0.5, 110)]
    cohorts += [(3, 0, 1, 1, 1, 30), (3, 2, 1, 1, 1, 30), (6, 0, 1, 1, 1, 60)]
    expected = [(datetime(2024, month, 1), *metrics) for month, *metrics in cohorts]
    assert_rows(customers.cohort_retention(spark, regulars), expected)


def test_purchase_gaps_span_all_addresses_of_a_customer(spark, regulars):
    timeline = [
        ("a1", "ann", 1, None, 100, False),
        ("a2", "ann", 2, 60, 150, False),
        ("a3", "ann", 3, 102, 200, False),
        ("a4", "ann", 4, 0, 210, True),
        ("b1", "bob", 1, None, 300, True),
        ("c1", "cy", 1, None, 30, False),
        ("c2", "cy", 2, 61, 60, True),
        ("d1", "dee", 1, None, 60, True),
    ]
    purchased_at = {
        order_id: datetime.fromisoformat(f"{day} 10:00")
        for order_id, (_, day, _) in PURCHASES.items()
    }
    expected = [
        (order_id, person_id, purchased_at[order_id], *metrics)
        for order_id, person_id, *metrics in timeline
    ]
    assert_rows(customers.repeat_purchase_gaps(spark, regulars), expected)


def test_revenue_concentration_breaks_ties_by_id(spark, regulars):
    assert_rows(
        customers.revenue_concentration(spark, regulars),
        [
            ("bob", 300, 1, 300 / 680),
            ("ann", 260, 2, 560 / 680),
            ("cy", 60, 3, 620 / 680),
            ("dee", 60, 4, 1),
        ],
    )


def test_rfm_scores_each_person_once_with_latest_address(spark, regulars):
    assert_rows(
        rfm_per_person(spark, regulars),
        [
            ("ann", "BB", "faro", 8, 4, 210, 5, 4, 3, "LOYAL_CUSTOMER"),
            ("bob", "AA", "porto", 160, 1, 300, 2, 1, 4, "CANNOT_LOSE"),
            ("cy", "AA", "porto", 58, 2, 60, 3, 3, 1, "PROMISING"),
            ("dee", "AA", "porto", 27, 1, 60, 4, 2, 2, "POTENTIAL_LOYALIST"),
        ],
    )


def test_segment_migration_scores_each_snapshot_independently(spark, regulars):
    assert_rows(
        segment_migration(spark, regulars),
        [
            ("LOYAL_CUSTOMER", "CHAMPION", 1, 100, 1),
            ("CANNOT_LOSE", "CANNOT_LOSE", 1, 0, 1),
            ("POTENTIAL_LOYALIST", "PROMISING", 1, 30, 1),
            ("PROMISING", "AT_RISK", 1, 0, 1),
            ("NEW", "POTENTIAL_LOYALIST", 1, 60, 0.5),
            ("NEW", "RECENT_CUSTOMER", 1, 10, 0.5),
        ],
    )


def test_identity_groups_link_transitively_and_ignore_blank_ids(spark, tmp_path):
    accounts = {
        "k1": "bbc",
        " k2": "cd",
        "k2": "a",
        "K1": "e",
        " ": "fg",
        "k3": [None, " "],
    }
    rows = [
        make_customer(account, person)
        for account, persons in accounts.items()
        for person in persons
    ]
    assert_rows(
        customers.customer_identity_groups(
            spark, add_rows(tmp_path, raw_customers=rows)
        ),
        [
            *((person, "a", 4, 2) for person in "abcd"),
            ("e", "e", 1, 1),
            ("f", "f", 1, 0),
            ("g", "g", 1, 0),
        ],
    )


def test_segment_summary_aggregates_by_segment(spark, crowd):
    assert_rows(
        campaigns.segment_summary(spark, crowd),
        [
            ("RECENT_CUSTOMER", 12, 20, 186, 186 / 23.7, 58, 1, 15.5),
            ("POTENTIAL_LOYALIST", 12, 20, 330, 330 / 23.7, 58, 1, 27.5),
            ("NEEDS_ATTENTION", 12, 20, 474, 474 / 23.7, 58, 1, 39.5),
            ("LOYAL_CUSTOMER", 24, 40, 1380, 1380 / 23.7, 58, 1, 57.5),
        ],
    )


def test_tied_customers_share_rank_but_have_unique_positions(spark, crowd):
    tie_groups = [
        ("RECENT_CUSTOMER", 7, 6, 37),
        ("POTENTIAL_LOYALIST", 8, 5, 25),
        ("NEEDS_ATTENTION", 9, 8, 49),
        ("LOYAL_CUSTOMER", 10, 4, 13),
        ("LOYAL_CUSTOMER", 11, 4, 1),
    ]
    actual = collect_sorted_rows(campaigns.campaign_priority_list(spark, crowd))
    assert [row[3:7] for row in actual] == [
        group for group in tie_groups for _ in range(12)
    ]
    assert sorted(position for *_, position in actual) == list(range(1, 61))
    assert all(0 <= position - rank < 12 for *_, rank, position in actual)


def test_returns_top_ten_customers_per_state_and_segment(spark, crowd):
    max_spend = {
        "RECENT_CUSTOMER": 21,
        "POTENTIAL_LOYALIST": 33,
        "NEEDS_ATTENTION": 45,
        "LOYAL_CUSTOMER": 68,
    }
    ranked = [
        ("AA", segment, rank + 1, spend - rank)
        for segment, spend in max_spend.items()
        for rank in range(10)
    ]
    ranked.append((None, "LOYAL_CUSTOMER", 1, 69))
    expected = [
        (*rank_key, str(spend), "porto", spend, 58) for *rank_key, spend in ranked
    ]
    assert_rows(campaigns.top_customers_per_state(spark, crowd), expected)
