"""Tests that streaming jobs produce the same final rows regardless of batching, arrival order and restarts."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    LARGE_DATA_CONF,
    FIRST_LOADED_AT,
    add_rows,
    assert_matches_sql,
    make_change,
    payment,
    collect_sorted_rows,
    session_settings,
    get_table_shard,
    run_cases_concurrently,
)
from tillworks.jobs import JOBS
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.order_feed import stream_overdue_orders
from tillworks.streaming.payments import stream_order_payment_match

STREAMED_TABLES = {
    "stream_order_payment_match": ["order_changes", "raw_payments"],
    "stream_rfm_values": ["raw_orders"],
    "stream_overdue_orders": ["order_changes"],
    "stream_state_revenue": ["raw_payments"],
    "stream_status_counts": ["order_changes"],
    "stream_order_state": ["order_changes"],
    "stream_payment_load": ["csv_records"],
}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Compare each job with its reference SQL after each of three input batches. Only the second triggers hot-key handling."""
    tables = generate_dirty_tables(seed=1)
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
    warehouses = {name: Warehouse.scratch(spark) for name in STREAMED_TABLES}
    for name, streamed in STREAMED_TABLES.items():
        add_rows(
            input_dirs[name],
            **{table: rows for table, rows in tables.items() if table not in streamed}
        )

    def run_batch_and_compare(batch_index, name):
        streamed = {table: tables[table] for table in STREAMED_TABLES[name]}
        data_dir = add_rows(
            input_dirs[name], **get_table_shard(streamed, batch_index, 3)
        )
        assert_matches_sql(
            JOBS[name](spark, data_dir, warehouses[name]), data_dir, name
        )

    results = []
    for batch_index, conf in enumerate([{}, LARGE_DATA_CONF, {}]):
        with session_settings(spark, conf):
            results.append(
                run_cases_concurrently(
                    partial(run_batch_and_compare, batch_index), STREAMED_TABLES
                )
            )
    return results


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_matches_reference_sql_after_each_batch(deliveries, name):
    for comparisons in deliveries:
        comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    ["stream_status_counts", "stream_overdue_orders", "stream_order_payment_match"],
)
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, warehouse, monkeypatch, name
):
    tables = generate_dirty_tables(seed=2)
    original_merge = KeyedTable.merge

    def merge_and_crash(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError

    JOBS[name](spark, add_rows(tmp_path, **get_table_shard(tables, 0, 2)), warehouse)
    data_dir = add_rows(tmp_path, **get_table_shard(tables, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "merge", merge_and_crash)
        JOBS[name](spark, data_dir, warehouse)
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), data_dir, name)


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_late_change(
    spark, tmp_path, warehouse
):
    def run_and_collect_alerts(*changes):
        return collect_sorted_rows(
            stream_overdue_orders(
                spark, add_rows(tmp_path, order_changes=changes), warehouse
            )
        )

    deadline = datetime(2024, 5, 10)
    assert (
        run_and_collect_alerts(
            make_change(1, "I", deadline, "o1", order_status="shipped")
        )
        == []
    )
    assert run_and_collect_alerts(
        make_change(2, "D", deadline + timedelta(seconds=1), None)
    ) == [("o1", deadline, None, True)]
    assert (
        run_and_collect_alerts(
            make_change(3, "U", deadline, "o1", order_status="delivered")
        )
        == []
    )


def test_payments_match_regardless_of_stream_arrival_order(spark, tmp_path, warehouse):
    def run_and_collect_matches(**tables):
        matches_df = stream_order_payment_match(
            spark, add_rows(tmp_path, **tables), warehouse
        )
        return collect_sorted_rows(matches_df, "order_id", "payments", "paid_value")

    window_end = FIRST_LOADED_AT + timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    assert (
        run_and_collect_matches(
            raw_payments=[
                payment("o1", 1),
                payment("o1", 2, _loaded_at=FIRST_LOADED_AT - epsilon),
            ]
        )
        == []
    )
    inserts = [
        make_change(1, "I", FIRST_LOADED_AT, "o1"),
        make_change(2, "I", FIRST_LOADED_AT, "unpaid"),
    ]
    assert run_and_collect_matches(order_changes=inserts) == [
        ("o1", 1, 1),
        ("unpaid", 0, 0),
    ]
    later_payments = [
        payment("o1", 4, _loaded_at=window_end),
        payment("o1", 8, _loaded_at=window_end + epsilon),
    ]
    assert run_and_collect_matches(raw_payments=later_payments) == [
        ("o1", 2, 5),
        ("unpaid", 0, 0),
    ]
