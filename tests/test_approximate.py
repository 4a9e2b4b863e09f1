"""Approximate results must stay within their stated error bounds of the exact values."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from tests.support import query_duckdb, collect_sorted_rows
from tillworks.marts.approximate import (
    approx_active_customers,
    approx_rfm_scores,
    approx_state_month_sales,
    estimate_state_months,
)
from tillworks.marts.rfm import classify_segment
from tillworks.plain_sql import plain_sql
from tillworks.quality.distribution import MONITORED_KEYS, approx_hot_keys


@pytest.fixture(params=["large_sample", "dirty", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_rows(data_dir, query_name, columns):
    return query_duckdb(data_dir, f"SELECT {columns} FROM ({plain_sql(query_name)})")[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_state_month_estimates(spark, data_dir):
    groups = defaultdict(list)
    columns = "order_status, customer_state, order_month, order_id, customer_unique_id, order_value"
    for status, state, month, *sale in query_exact_rows(
        data_dir, "stg_orders", columns
    ):
        if status == "DELIVERED":
            groups[state, month].append(sale)
    estimates = collect_sorted_rows(approx_state_month_sales(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for (
        state,
        month,
        row_count,
        revenue,
        order_count,
        customer_count,
        median,
    ) in estimates:
        order_ids, customer_ids, values = zip(*groups[state, month])
        assert (row_count, round(revenue * 100)) == (
            len(values),
            sum(round(value * 100) for value in values),
        )
        assert (order_count, customer_count) == (
            approx_count(len(set(order_ids))),
            approx_count(len(set(customer_ids) - {None})),
        )
        assert (
            max(
                sum(value < median for value in values),
                sum(value > median for value in values),
            )
            <= 0.51 * row_count
        )


def test_estimates_stay_within_tolerance_when_group_exceeds_sketch_size(spark):
    sales_df = spark.range(300_000).selectExpr(
        "'DELIVERED' AS order_status",
        "'AA' AS customer_state",
        "TIMESTAMP_NTZ '2024-05-01' AS order_month",
        "string(id) AS order_id",
        "string(id div 3) AS customer_unique_id",
        "id / 100 AS order_value",
        "1L AS copies",
    )
    estimate = estimate_state_months(sales_df).first()
    assert (estimate.approx_orders, estimate.approx_customers) == (
        approx_count(300_000),
        approx_count(100_000),
    )
    assert estimate.approx_median_value == pytest.approx(1500, abs=30)


def test_active_customer_estimates(spark, data_dir):
    daily_counts_sql = f"""
        WITH orders AS ({plain_sql("counted_orders")})
        SELECT DISTINCT customer_state, order_date, count(*) OVER (PARTITION BY customer_state, order_date),
               count(DISTINCT customer_unique_id) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING),
               count(DISTINCT customer_unique_id) OVER (by_day RANGE INTERVAL 89 DAYS PRECEDING)
        FROM orders WINDOW by_day AS (PARTITION BY customer_state ORDER BY order_date)
    """
    expected = [
        (*exact_fields, approx_count(active_30d), approx_count(active_90d))
        for *exact_fields, active_30d, active_90d in query_duckdb(
            data_dir, daily_counts_sql
        )[1]
    ]
    assert collect_sorted_rows(approx_active_customers(spark, data_dir)) == expected


def test_rfm_scores_follow_approximate_quintile_boundaries(spark, data_dir):
    scores_df = approx_rfm_scores(spark, data_dir)
    customers = collect_sorted_rows(scores_df)
    assert [row[:6] for row in customers] == query_exact_rows(
        data_dir, "rfm_values", ", ".join(scores_df.columns[:6])
    )
    assert all(row[9] == classify_segment(row[6:9]) for row in customers)
    for metric_index in range(3):
        values = sorted(row[3 + metric_index] for row in customers)
        value_buckets = sorted(
            {
                (
                    row[3 + metric_index],
                    row[6 + metric_index] if metric_index else 6 - row[6],
                )
                for row in customers
            }
        )
        assert len(value_buckets) == len(set(values))
        assert [bucket for _, bucket in value_buckets] == sorted(
            bucket for _, bucket in value_buckets
        )
        for value, bucket in value_buckets:
            fraction_below = bisect_left(values, value) / len(values)
            assert (
                1 + int(5 * max(fraction_below - 0.01, 0))
                <= bucket
                <= min(5, 1 + int(5 * (fraction_below + 0.01)))
            )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    report = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    for table, columns in MONITORED_KEYS.items():
        for column in columns:
            counts = Counter(
                dict(
                    query_duckdb(
                        data_dir, f"SELECT {column}, count(*) FROM {table} GROUP BY 1"
                    )[1]
                )
            )
            row_count, reported = counts.total(), {
                row[2]: row[3:] for row in report if row[:2] == (table, column)
            }
            assert {
                value for value, count in counts.items() if count >= 0.01 * row_count
            } <= set(reported)
            for value, metrics in reported.items():
                assert counts[value] >= 0.005 * row_count
                assert metrics == (
                    row_count,
                    pytest.approx(counts[value], abs=0.005 * row_count),
                )
