"""Tests that incremental tables match a full rebuild regardless of batch boundaries, interruptions or reruns."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    LARGE_DATA_CONF,
    FIRST_LOADED_AT,
    add_rows,
    assert_matches_sql,
    make_change,
    make_customer,
    local_path,
    order,
    make_order_on,
    payment,
    plan_text,
    collect_sorted_rows,
    session_settings,
    get_table_shard,
    run_cases_concurrently,
)
from tillworks.incremental import daily_merge
from tillworks.incremental.change_feed import (
    MERGED_TABLE,
    MergedOrders,
    order_status_history,
    orders_upsert,
)
from tillworks.incremental.daily_merge import merge_and_publish, run_summaries
from tillworks.incremental.late_rows import MaterializedSummary, incremental_stg_orders
from tillworks.incremental.segment_feed import get_segments_table
from tillworks.jobs import JOBS
from tillworks.marts import customer_mart
from tillworks.marts.customer_mart import MART_TABLE, build_mart
from tillworks.marts.rfm import in_key_order, rfm_segments
from tillworks.scratch import written
from tillworks.sources.intake import FileWatermarks
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import RawTables, read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import STAGING_VIEW, stage_weighted

INCREMENTAL_JOBS = [
    "incremental_state_month",
    "segment_change_feed",
    "incremental_stg_orders",
    "orders_upsert",
]
DAYS = [FIRST_LOADED_AT + timedelta(days=day) for day in range(10)]
AFTER_FULL_BUILD = datetime(2024, 6, 25, 6)


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in local_path(warehouse.root).rglob("*.parquet")
    }


def stop(*arguments, **options):
    raise InterruptedError


@pytest.fixture(scope="module")
def kept_up(spark, tmp_path_factory):
    """Run each job after each of three batches; return the data directory, warehouses and SQL comparison results.

    The first batch has all rows of the full build. The second has timestamps equal to and earlier than those already
    ingested, and the third adds late-arriving rows old enough to belong in the full build.
    """
    tables = generate_dirty_tables(seed=3)
    input_dir = tmp_path_factory.mktemp("growing")
    warehouses = {name: Warehouse.scratch(spark) for name in INCREMENTAL_JOBS}
    results = []
    first, second, third = (
        get_table_shard(tables, shard_index, 3) for shard_index in range(3)
    )
    for name, rows in second.items():
        second[name] = [
            row
            for row in rows
            if row.get("_loaded_at", datetime.max) >= datetime(2024, 6, 22)
        ]
        first[name] += [row for row in rows if row not in second[name]]

    def assert_job_matches_sql(data_dir, name):
        assert_matches_sql(
            JOBS[name](spark, data_dir, warehouses[name]), data_dir, name
        )

    for batch, conf in [(first, {}), (second, LARGE_DATA_CONF), (third, {})]:
        with session_settings(spark, conf):
            results.append(
                run_cases_concurrently(
                    partial(assert_job_matches_sql, add_rows(input_dir, **batch)),
                    INCREMENTAL_JOBS,
                )
            )
    return str(input_dir), warehouses, results


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_run_matches_full_rebuild_after_each_batch(kept_up, name):
    for comparisons in kept_up[-1]:
        comparisons[name].result()


def test_backing_tables_match_full_rebuild(spark, kept_up):
    data_dir, warehouses, _ = kept_up
    summary_df = MaterializedSummary(warehouses["incremental_state_month"]).table.read()
    assert_matches_sql(summary_df, data_dir, "sales_by_state_month")
    segments_df = get_segments_table(warehouses["segment_change_feed"]).read()
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        rfm_segments(spark, data_dir), *segments_df.columns
    )
    missing_key_df = read_table(spark, data_dir, "order_changes").where(
        F.coalesce(F.trim("order_id"), F.lit("")) == ""
    )
    assert collect_sorted_rows(
        MergedOrders(warehouses["orders_upsert"]).keyless.read()
    ) == collect_sorted_rows(missing_key_df.distinct())


@pytest.mark.parametrize(
    "name", ["incremental_state_month", "incremental_stg_orders", "orders_upsert"]
)
def test_run_without_new_files_writes_nothing(spark, kept_up, name):
    data_dir, warehouses, _ = kept_up
    mtimes_before = get_file_mtimes(warehouses[name])
    assert_matches_sql(JOBS[name](spark, data_dir, warehouses[name]), data_dir, name)
    assert get_file_mtimes(warehouses[name]) == mtimes_before


def test_same_day_rows_are_ingested_exactly_once_after_interruption(
    spark, tmp_path, warehouse, monkeypatch
):
    orders = [
        order("old"),
        order("paid late"),
        order("morning", _loaded_at=AFTER_FULL_BUILD),
    ]
    incremental_stg_orders(spark, add_rows(tmp_path, raw_orders=orders), warehouse)
    data_dir = add_rows(
        tmp_path,
        raw_orders=[
            order("evening", _loaded_at=AFTER_FULL_BUILD + timedelta(hours=12))
        ],
        raw_payments=[payment("paid late", _loaded_at=AFTER_FULL_BUILD)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileWatermarks, "commit", stop)
        incremental_stg_orders(spark, data_dir, warehouse)
    assert collect_sorted_rows(
        incremental_stg_orders(spark, data_dir, warehouse),
        "order_id",
        "order_value",
        "refreshed",
    ) == [
        ("evening", 0, True),
        ("morning", 0, True),
        ("old", 0, False),
        ("paid late", 50, True),
    ]


def test_stale_changes_do_not_overwrite_or_restore_orders(spark, tmp_path, warehouse):
    changes = [
        make_change(1, "U", DAYS[0], "as exported", order_status="stale"),
        make_change(3, "D", DAYS[2], "deleted"),
        make_change(2, "U", DAYS[1], "deleted", received_at=DAYS[9]),
        make_change(4, "D", DAYS[1], "reborn"),
        make_change(5, "U", DAYS[1], " reborn", order_status=None, received_at=DAYS[8]),
        *[make_change(6, "I", DAYS[3], " ")] * 2,
    ]
    data_dir = add_rows(
        tmp_path,
        raw_orders=map(order, ["as exported", "deleted", "reborn"]),
        order_changes=changes,
    )
    assert collect_sorted_rows(
        orders_upsert(spark, data_dir, warehouse),
        "order_id",
        "order_status",
        "change_id",
    ) == [
        ("as exported", "delivered", None),
        ("reborn", None, 5),
    ]
    assert collect_sorted_rows(MergedOrders(warehouse).keyless.read(), "change_id") == [
        (6,)
    ]


def test_each_run_propagates_received_changes_to_view_and_mart(
    spark, tmp_path, warehouse
):
    def run_merge(day, *changes):
        merge_and_publish(
            add_rows(tmp_path, order_changes=changes), warehouse, DAYS[day]
        )
        return dict(
            collect_sorted_rows(
                warehouse.read(STAGING_VIEW), "order_id", "order_status"
            )
        )

    payments = [payment("o1", 1), payment("o2", 2), payment("o3", 4)]
    add_rows(
        tmp_path,
        raw_orders=map(order, ["o1", "o2"]),
        raw_customers=[make_customer("c1")],
        raw_payments=payments,
    )
    assert list(
        run_merge(
            1, make_change(1, "I", DAYS[1], "o3"), make_change(2, "D", DAYS[2], "o1")
        )
    ) == ["o1", "o2", "o3"]
    assert run_merge(
        2, make_change(3, "U", DAYS[1], "o2", order_status="canceled")
    ) == {"o2": "CANCELED", "o3": "DELIVERED"}
    assert collect_sorted_rows(warehouse.read(MART_TABLE), "monetary_total") == [(4,)]
    assert collect_sorted_rows(run_summaries(warehouse).read()) == [
        (DAYS[1], "AA", "RECENT_CUSTOMER", 1, 3, 7, 32),
        (DAYS[2], "AA", "RECENT_CUSTOMER", 1, 1, 4, 33),
    ]


def test_stale_changes_are_not_written(spark, tmp_path, warehouse):
    changes = [
        make_change(1, "U", DAYS[0], "stale"),
        make_change(2, "U", DAYS[1], "changed"),
    ]
    data_dir = add_rows(
        tmp_path, raw_orders=map(order, ["stale", "changed"]), order_changes=changes
    )
    orders = MergedOrders(warehouse)
    orders.catch_up(data_dir)
    orders.merge_changes(read_table(spark, data_dir, "order_changes"), batches=1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.path(MERGED_TABLE)}/*-changes"), "order_id"
    ) == [("changed",)]
    assert collect_sorted_rows(
        spark.sql(orders.as_raw_sql()), "order_id", "change_id"
    ) == [("changed", 2), ("stale", None)]


def test_incremental_run_stages_only_affected_orders(
    spark, tmp_path, warehouse, monkeypatch
):
    def spy_stage_weighted(raw_tables):
        staged_keys.append(
            [collect_sorted_rows(df, df.columns[0]) for df in raw_tables]
        )
        return stage_weighted(raw_tables)

    staged_keys = []
    names = ["canceled", "deleted", "moved", "paid", "untouched"]
    guest_orders = [make_order_on("2024-06-01", f"g{i}", "guest") for i in range(8)]
    guest_customers = [
        make_customer("guest"),
        make_customer("guest", customer_zip_code="9"),
        make_customer("guest", customer_city="faro"),
    ]
    orders = [*(order(name, f"{name} ") for name in names), *guest_orders]
    data_dir = add_rows(
        tmp_path,
        raw_orders=orders,
        raw_customers=[
            *(make_customer(name, name) for name in names),
            *guest_customers,
        ],
        raw_payments=[payment(row["order_id"]) for row in orders],
    )
    merge_and_publish(data_dir, warehouse, DAYS[1])
    cancellation = make_change(
        1, "U", DAYS[2], "canceled", customer_id="canceled", order_status="canceled"
    )
    add_rows(
        tmp_path,
        order_changes=[cancellation, make_change(2, "D", DAYS[2], "deleted")],
        raw_customers=[make_customer(" moved", "moved", customer_state=None)],
        raw_payments=[payment(" paid", 7)],
    )
    monkeypatch.setattr(daily_merge, "stage_weighted", spy_stage_weighted)
    with session_settings(spark, LARGE_DATA_CONF):
        merge_and_publish(data_dir, warehouse, DAYS[2])
    affected_keys = [("canceled",), ("moved",), ("paid",)]
    assert staged_keys == [
        [affected_keys, [(" moved",), *affected_keys], [(" paid",), *affected_keys]]
    ]
    raw_tables = RawTables.read(spark, data_dir)._replace(
        orders=MergedOrders(warehouse).as_raw()
    )
    assert collect_sorted_rows(warehouse.read(MART_TABLE)) == collect_sorted_rows(
        build_mart(stage_weighted(raw_tables), DAYS[2])
    )


def test_staging_changed_orders_reads_only_new_batches(
    spark, tmp_path, warehouse, monkeypatch
):
    def spy_written(df):
        batches_read.update(
            local_path(file).parent.name.lstrip("0") for file in df.inputFiles()
        )
        return written(df)

    batches_read = set()
    order_ids = ["canceled", "deleted", "reborn", "stale", "untouched"]
    data_dir = add_rows(
        tmp_path,
        raw_orders=map(order, order_ids),
        raw_payments=[payment("new", 7), payment(None)],
    )
    orders = MergedOrders(warehouse)
    orders.merge_export(read_table(spark, data_dir, "raw_orders"))
    daily_merge.refresh_mart_input(data_dir, warehouse, orders)
    changes = [
        make_change(1, "D", DAYS[1], "reborn"),
        make_change(2, "U", DAYS[1], "deleted"),
        make_change(3, "U", DAYS[1], "canceled"),
        make_change(4, "D", DAYS[0], "stale", received_at=DAYS[3]),
        make_change(5, "U", DAYS[3], " reborn"),
        make_change(6, "D", DAYS[3], "deleted"),
        make_change(7, "U", DAYS[3], "canceled", order_status=None),
        *[make_change(8, "I", DAYS[3], "new")] * 2,
        make_change(9, "I", DAYS[3], None),
    ]
    orders.merge_changes(
        read_table(spark, add_rows(tmp_path, order_changes=changes), "order_changes"),
        batches=2,
    )
    monkeypatch.setattr(daily_merge, "written", spy_written)
    staged_df = daily_merge.refresh_mart_input(data_dir, warehouse, orders)
    assert collect_sorted_rows(staged_df, "order_id", "order_value", "copies") == [
        ("new", 7, 1),
        ("reborn", 0, 1),
        ("stale", 0, 1),
        ("untouched", 0, 1),
    ]
    assert batches_read == {"1-changes", "2-changes"}


def test_skewed_customers_and_states_are_aggregated_in_one_scan(
    spark, tmp_path, as_if_large, monkeypatch
):
    def spy_in_key_order(groups_df):
        scan_counts.append(plan_text(groups_df).count("FileScan"))
        return in_key_order(groups_df)

    scan_counts = []
    customer_ids = [*["guest"] * 8, *["unknown"] * 8, *["nameless"] * 8, "c1"]
    orders = [
        make_order_on("2024-06-01", f"o{i}", customer_id)
        for i, customer_id in enumerate(customer_ids)
    ]
    guest_customers = [
        *[make_customer("guest", "g")] * 2,
        make_customer("guest", "g", customer_city="faro"),
    ]
    data_dir = add_rows(
        tmp_path,
        raw_orders=orders,
        raw_customers=[
            *guest_customers,
            make_customer("nameless", None, customer_city=None),
            make_customer("c1"),
        ],
        raw_payments=[
            payment(f"o{i}", i, "boleto" if i % 2 else None)
            for i in range(len(customer_ids))
        ],
    )
    staged_df = written(stage_weighted(RawTables.read(spark, data_dir)))
    expected = collect_sorted_rows(build_mart(staged_df, DAYS[2]))
    monkeypatch.setattr(customer_mart, "in_key_order", spy_in_key_order)
    assert collect_sorted_rows(build_mart(staged_df, DAYS[2], folded=True)) == expected
    assert scan_counts == [2]


def test_falls_back_to_full_refresh_when_affected_orders_are_unknown(
    spark, tmp_path, warehouse
):
    def refresh():
        return collect_sorted_rows(
            daily_merge.refresh_mart_input(data_dir, warehouse, orders),
            "order_id",
            "order_value",
        )

    add_rows(
        tmp_path, raw_orders=map(order, ["o1", "o2"]), raw_payments=[payment("o1", 1)]
    )
    data_dir = add_rows(tmp_path, raw_payments=[payment("o1", 2)])
    orders = MergedOrders(warehouse)
    orders.merge_export(read_table(spark, data_dir, "raw_orders"))
    assert refresh() == [("o1", 3), ("o2", 0)]
    (tmp_path / "raw_payments.parquet" / "1.parquet").unlink()
    assert refresh() == [("o1", 1), ("o2", 0)]
    merged_table = KeyedTable.find(warehouse, MERGED_TABLE)
    merged_table.replace(merged_table.read().where("order_id = 'o1'"))
    assert refresh() == [("o1", 1)]


def test_reverting_to_earlier_status_creates_new_version(spark, tmp_path):
    changes = [
        *[
            make_change(
                1, "I", DAYS[0], "o1", order_status="created", received_at=DAYS[9]
            )
        ]
        * 2,
        make_change(2, "U", DAYS[1], " o1", order_status=" Created"),
        make_change(3, "U", DAYS[2], "o1", order_status=None),
        make_change(4, "D", DAYS[2], "o1"),
        make_change(5, "U", DAYS[3], "o1", order_status="created"),
        make_change(6, "U", DAYS[4], " "),
    ]
    assert collect_sorted_rows(
        order_status_history(spark, add_rows(tmp_path, order_changes=changes))
    ) == [
        ("o1", 1, "CREATED", DAYS[0], DAYS[2], False, 2),
        ("o1", 2, None, DAYS[2], DAYS[2], False, 1),
        ("o1", 3, "DELETED", DAYS[2], DAYS[3], False, 1),
        ("o1", 4, "CREATED", DAYS[3], None, True, 1),
    ]
