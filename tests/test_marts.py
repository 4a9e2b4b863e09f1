"""Mart tests not covered by the reference SQL comparison: hand-computed values, row order and snapshot history."""

from collections import Counter
from datetime import date, datetime
from itertools import product

from pyspark.sql import functions as F

from tests.support import (
    make_customer,
    order,
    payment,
    make_raw_tables,
    collect_sorted_rows,
)
from tillworks.marts.customer_mart import (
    CAMPAIGN_ORDER,
    MART_TABLE,
    build_mart,
    mart_sales_analytics,
)
from tillworks.marts.items import mine_category_sets
from tillworks.marts.rfm import RFM_SCORES, with_segments
from tillworks.marts.snapshots import HISTORY_TABLE, segment_monthly_history
from tillworks.staging.orders import stage_weighted


def test_first_matching_rule_determines_segment(spark):
    scores_df = spark.createDataFrame(list(product(range(1, 6), repeat=3)), RFM_SCORES)
    segments = {
        tuple(row[:3]): row.customer_segment
        for row in with_segments(scores_df).collect()
    }
    assert [Counter(segments.values())[name] for name in CAMPAIGN_ORDER] == [
        8,
        8,
        18,
        22,
        20,
        10,
        18,
        9,
        12,
    ]
    examples = [
        (5, 5, 5),
        (1, 1, 5),
        (1, 3, 5),
        (1, 5, 5),
        (5, 2, 1),
        (5, 1, 5),
        (3, 5, 1),
        (3, 3, 3),
        (1, 1, 1),
    ]
    assert [segments[scores] for scores in examples] == CAMPAIGN_ORDER


def test_customer_metrics_match_hand_computed_values(spark):
    april_dates = {
        "order_purchase_timestamp": "2024-04-20 23:00:00",
        "order_estimated_delivery_date": "2024-05-01 00:00:00",
    }
    raw_tables = make_raw_tables(
        spark,
        raw_orders=[
            *[order("twice")] * 2,
            order("late", **april_dates),
            order("unpaid"),
            order("open", order_status="shipped"),
            order("stray", "unknown"),
        ],
        raw_customers=[make_customer("c1")],
        raw_payments=[
            payment("twice", 10.1),
            payment("late", 20.3, "voucher"),
            payment("open"),
            payment("stray"),
        ],
    )
    mart_df = build_mart(stage_weighted(raw_tables), datetime(2024, 5, 31, 6))
    matched, unmatched = mart_df.orderBy(
        F.asc_nulls_last("customer_unique_id")
    ).collect()
    assert matched.asDict() == {
        "customer_unique_id": "p1",
        "customer_state": "AA",
        "customer_city": "porto",
        "recency_days": 30,
        "frequency_orders": 2,
        "monetary_total": 40.5,
        "monetary_avg": 13.5,
        "recency_score": 5,
        "frequency_score": 2,
        "monetary_score": 1,
        "rfm_total_score": 8,
        "customer_segment": "POTENTIAL_LOYALIST",
        "first_order_date": datetime(2024, 4, 20, 23),
        "last_order_date": datetime(2024, 5, 1, 10),
        "customer_lifespan_days": 11,
        "on_time_delivery_rate": 66.7,
        "avg_delivery_days": 23 / 3,
        "payment_types_used": 2,
        "state_orders_this_month": 2,
        "state_revenue_this_month": 20.2,
        "state_on_time_pct": 100.0,
    }
    assert (
        unmatched.customer_state,
        unmatched.monetary_total,
        unmatched.state_orders_this_month,
    ) == (None, 50, None)


def test_mart_is_published_and_returned_in_campaign_order(
    spark, dirty_dir, warehouse, as_if_large
):
    mart_df = mart_sales_analytics(spark, dirty_dir, warehouse)
    sort_keys = [
        (CAMPAIGN_ORDER.index(row.customer_segment), -row.rfm_total_score)
        for row in mart_df.collect()
    ]
    assert len(set(sort_keys)) > 10
    assert sort_keys == sorted(sort_keys)
    assert collect_sorted_rows(warehouse.read(MART_TABLE)) == collect_sorted_rows(
        mart_df
    )


def test_snapshot_rerun_overwrites_only_its_date(
    spark, dirty_dir, empty_dir, warehouse
):
    unchanged_date = date(2024, 1, 1)
    rerun_date = date(2024, 5, 1)
    initial_rows = collect_sorted_rows(
        segment_monthly_history(
            spark, dirty_dir, warehouse, dates=[rerun_date, unchanged_date]
        )
    )
    rerun_df = segment_monthly_history(spark, empty_dir, warehouse, dates=[rerun_date])
    assert {row[0] for row in initial_rows} == {unchanged_date, rerun_date}
    assert collect_sorted_rows(warehouse.read(HISTORY_TABLE), *rerun_df.columns) == [
        row for row in initial_rows if row[0] == unchanged_date
    ]


def test_itemset_at_exactly_min_support_is_frequent(spark):
    baskets = ["ab"] * 7 + ["ac"] * 6 + ["a"] * 87
    rows = [
        (order_id, category)
        for order_id, basket in enumerate(baskets)
        for category in (*basket, "a", None)
    ]
    items_df = spark.createDataFrame(rows, "order_id int, category string")
    assert collect_sorted_rows(mine_category_sets(items_df, 0.07)) == [
        (["a"], 1, 100, 1.0),
        (["a", "b"], 2, 7, 0.07),
        (["b"], 1, 7, 0.07),
    ]
