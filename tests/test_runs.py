"""End-to-end tests of published data after a successful run, a failure, an interruption and a config change."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from tests.support import (
    LATER_LOADED_AT,
    add_rows,
    assert_matches_sql,
    make_csv_records,
    make_csv_lines,
    make_customer,
    make_input_df,
    order,
    payment,
    plan_text,
    make_raw_tables,
    collect_sorted_rows,
    make_clean_tables,
)
from tillworks.defaults import AS_OF
from tillworks.descriptions import DESCRIPTIONS
from tillworks.marts.customer_mart import MART_TABLE
from tillworks.marts.sales import payment_mix, sales_by_state_month
from tillworks.plans import daily, models, repair
from tillworks.plans.daily import DailyRun, daily_sales_run, exports_to_mart
from tillworks.plans.gate import REPORT_TABLE, GateClosed, build_with_quality_gate
from tillworks.plans.models import apply_tier_thresholds, model_documentation
from tillworks.plans.repair import repair_and_publish, repaired_table, quarantine_table
from tillworks.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tillworks.sources.lake import Lake
from tillworks.sources.published_table import PublishedTable
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import STAGING_SOURCES, STAGING_VIEW

DAY = date(2024, 6, 28)


def write_to_lake(spark, lake, dataset, lines):
    lake.replace(
        dataset.name,
        make_input_df(
            spark, "csv_records", make_csv_records(dataset.name, "a.csv", *lines)
        ),
        plain=True,
    )


def to_csv_records(tables):
    files = {
        dataset.name: make_csv_lines(dataset, tables.get(dataset.table, []))
        for dataset in STAGING_SOURCES
    }
    return [
        record
        for name, lines in files.items()
        for record in make_csv_records(name, "a.csv", *lines)
    ]


def collect_statuses(log_df):
    return [row.status for row in log_df.collect()]


def stop(*arguments):
    raise InterruptedError


def test_failed_quality_gate_keeps_previous_mart_published(spark, warehouse):
    passed_result = build_with_quality_gate(
        make_raw_tables(spark, **make_clean_tables(4)), warehouse, AS_OF
    )
    passed_result.raise_if_closed()
    assert (
        collect_sorted_rows(passed_result.report, "passed", "published")
        == [(True, True)] * 35
    )

    invalid_tables = make_clean_tables(8)
    invalid_tables["raw_orders"].append(order("o0", order_status="mislaid"))
    failed_result = build_with_quality_gate(
        make_raw_tables(spark, **invalid_tables), warehouse, AS_OF
    )
    with pytest.raises(GateClosed, match="2 data tests failed"):
        failed_result.raise_if_closed()
    assert collect_sorted_rows(
        warehouse.read(REPORT_TABLE).where("NOT passed OR published"),
        "column_name",
        "rule",
    ) == [
        ("order_id", "unique"),
        ("order_status", "accepted_values"),
    ]
    assert collect_sorted_rows(warehouse.read(MART_TABLE), "customer_unique_id") == [
        ("p0",),
        ("p1",),
    ]


def test_interrupted_run_resumes_from_incomplete_step_and_publishes(
    spark, warehouse, monkeypatch
):
    lake = Lake(spark, warehouse.root)
    tables = make_clean_tables(1000)
    for dataset in STAGING_SOURCES:
        write_to_lake(
            spark, lake, dataset, make_csv_lines(dataset, tables[dataset.table])
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "judge_candidate", stop)
        DailyRun(lake, warehouse, DAY).run()
    assert PublishedTable(warehouse, MART_TABLE).read() is None

    for completed_step in ("load_all", "build_mart"):
        monkeypatch.setattr(daily, completed_step, stop)
    log_df = DailyRun(lake, warehouse, DAY).run()
    assert collect_statuses(log_df) == ["success"] * 7
    assert [row.measure for row in log_df.collect()] == [
        lake.size_bytes("orders"),
        18,
        2500,
        1000,
        500,
        0,
        500,
    ]
    assert warehouse.read(MART_TABLE).count() == 500
    assert collect_sorted_rows(
        DailyRun(lake, warehouse, DAY).run()
    ) == collect_sorted_rows(log_df)
    with pytest.raises(InterruptedError):
        DailyRun(lake, warehouse, DAY, fresh=True).run()


def test_failed_step_skips_downstream_steps_and_next_run_restarts(spark, warehouse):
    lake = Lake(spark, warehouse.root)
    write_to_lake(spark, lake, ORDERS, make_csv_lines(ORDERS, [order("o1")]))
    assert (
        collect_statuses(DailyRun(lake, warehouse, DAY).run())
        == ["failed"] + ["skipped"] * 6
    )

    # Large enough to pass the size check, but every record is malformed.
    write_to_lake(
        spark, lake, ORDERS, [*make_csv_lines(ORDERS, []), *["x" * 1000] * 110]
    )
    assert (
        collect_statuses(DailyRun(lake, warehouse, DAY).run())
        == ["success"] * 2 + ["failed"] + ["skipped"] * 4
    )
    assert PublishedTable(warehouse, MART_TABLE).read() is None


def test_empty_export_fails_run_without_reusing_stale_files(spark, tmp_path, warehouse):
    tables = make_clean_tables(1000)
    complete_dir = add_rows(tmp_path / "complete", csv_records=to_csv_records(tables))
    no_orders_dir = add_rows(
        tmp_path / "empty", csv_records=to_csv_records(tables | {"raw_orders": []})
    )
    assert (
        collect_statuses(daily_sales_run(spark, complete_dir, warehouse))
        == ["success"] * 7
    )
    for day in (DAY, DAY + timedelta(1)):
        log_df = daily_sales_run(spark, no_orders_dir, warehouse, execution_date=day)
        assert [row[2:] for row in collect_sorted_rows(log_df)] == [("failed", 0)] + [
            ("skipped", None)
        ] * 6
    assert warehouse.read(MART_TABLE).count() == 500
    assert exports_to_mart(spark, no_orders_dir, warehouse).isEmpty()


def test_repair_accounts_for_every_row_and_passes_quality_gate(
    spark, tmp_path, warehouse
):
    data_dir = add_rows(
        tmp_path,
        raw_customers=[
            make_customer("c1"),
            make_customer("c2", customer_city="braga"),
            make_customer(
                " c2", " p1", customer_city="faro", _loaded_at=LATER_LOADED_AT
            ),
            make_customer("stateless", "p2", customer_state=" "),
            make_customer(None),
        ],
        raw_orders=[
            *[order("o1")] * 3,
            order("o2", "c2"),
            order("o3", "stateless"),
            order("o4", order_status="mislaid"),
            order("o5", order_purchase_timestamp="soon"),
        ],
        raw_payments=[
            payment("o1"),
            payment("o1", _loaded_at=LATER_LOADED_AT),
            payment("o2", 7),
            payment("o2", None),
            payment(" "),
        ],
    )
    expected_counts = {
        "mart_sales_analytics": {"published": 1},
        "raw_customers": {
            "invalid": 1,
            "kept": 1,
            "no_key": 1,
            "readdressed": 1,
            "superseded": 1,
        },
        "raw_orders": {"invalid": 3, "kept": 2, "superseded": 2},
        "raw_payments": {"invalid": 1, "kept": 2, "no_key": 1, "superseded": 1},
    }
    for _ in range(2):
        actual = collect_sorted_rows(repair_and_publish(spark, data_dir, warehouse))
        assert actual == [
            (table, *item)
            for table, counts in expected_counts.items()
            for item in counts.items()
        ]
    assert collect_sorted_rows(
        warehouse.read(MART_TABLE), "customer_city", "monetary_total"
    ) == [("faro", 57)]
    assert ("readdressed", "porto") in collect_sorted_rows(
        warehouse.read(quarantine_table(CUSTOMERS)), "outcome", "customer_city"
    )
    assert collect_sorted_rows(warehouse.read(REPORT_TABLE), "passed") == [(True,)] * 35


def test_repair_scans_each_raw_table_once_to_classify_and_once_to_reconcile(
    spark, tmp_path, warehouse, monkeypatch
):
    def capture_plans(write_fn):
        def wrapper(*arguments):
            plans.append(plan_text(arguments[-1]))
            return write_fn(*arguments)

        return wrapper

    plans = []
    monkeypatch.setattr(repair, "written", capture_plans(repair.written))
    monkeypatch.setattr(warehouse, "replace", capture_plans(warehouse.replace))
    monkeypatch.setattr(
        repair, "concurrently", lambda spark, action, items: list(map(action, items))
    )
    plans.append(
        plan_text(
            repair_and_publish(
                spark, add_rows(tmp_path, **make_clean_tables(4)), warehouse
            )
        )
    )
    assert [
        "".join(plans).count(f"/{dataset.table}.parquet") for dataset in STAGING_SOURCES
    ] == [2, 2, 2]


def test_rejected_rows_are_quarantined_unmodified(spark, warehouse, as_if_large):
    raw_tables = make_raw_tables(
        spark,
        raw_customers=[
            make_customer("c1"),
            *[make_customer("p1", None)] * 2,
            *[{"_loaded_at": LATER_LOADED_AT}] * 2,
        ],
        raw_orders=[
            *[order("o1")] * 9,
            *[order("o2", None)] * 2,
            order("o3", "p1"),
            order(" "),
            order(None),
        ],
        raw_payments=[
            payment(None, -0.0),
            payment(None, 0.0),
            *[payment("o1", float("nan")), payment("o1", None)] * 2,
        ],
    )
    repair.repair(raw_tables, warehouse)
    assert collect_sorted_rows(
        warehouse.read(quarantine_table(CUSTOMERS)),
        "customer_id",
        "customer_city",
        "outcome",
    ) == [
        ("p1", "porto", "invalid"),
        ("p1", "porto", "superseded"),
        *[(None, None, "no_key")] * 2,
    ]
    assert collect_sorted_rows(
        warehouse.read(quarantine_table(ORDERS)), "order_id", "outcome"
    ) == [
        (" ", "no_key"),
        *[("o1", "superseded")] * 8,
        ("o2", "invalid"),
        ("o2", "superseded"),
        ("o3", "invalid"),
        (None, "no_key"),
    ]
    payments_df = warehouse.read(quarantine_table(PAYMENTS))
    assert payments_df.columns == [*raw_tables.payments.columns, "outcome"]
    assert collect_sorted_rows(
        payments_df.selectExpr("string(payment_value)", "outcome")
    ) == [
        ("-0.0", "no_key"),
        ("0.0", "no_key"),
        ("NaN", "superseded"),
        (None, "invalid"),
        (None, "superseded"),
    ]
    assert [
        warehouse.read(repaired_table(dataset)).count() for dataset in STAGING_SOURCES
    ] == [1, 1, 1]


def test_tier_thresholds_apply_to_all_models_and_persist_across_builds(
    spark, tmp_path, warehouse
):
    order_values = {"a": 300, "b": 299.99, "c": 50, "d": 49.99, "e": 0}
    tables = {
        "raw_orders": list(map(order, order_values)),
        "raw_payments": [payment(*pair) for pair in order_values.items()],
    }
    data_dir = add_rows(tmp_path, **tables, csv_records=to_csv_records(tables))
    assert collect_sorted_rows(
        apply_tier_thresholds(spark, data_dir, warehouse).drop("order_month")
    ) == [
        (name, 300, 50, 1, 2, 1)
        for name in ("payment_mix", "sales_by_state_month", "stg_orders")
    ]
    exports_to_mart(spark, data_dir, warehouse)
    for df in (warehouse.read(STAGING_VIEW), order_facts(spark, data_dir, warehouse)):
        tiers = [
            tier.removesuffix("_VALUE")
            for _, tier in collect_sorted_rows(df, "order_id", "order_value_tier")
        ]
        assert tiers == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "ZERO"]


def test_both_report_versions_share_one_staging_and_aggregation_pass(
    spark, dirty_dir, warehouse, monkeypatch
):
    for step in ("read_weighted", "summarise_state_months"):
        monkeypatch.setattr(models, step, Mock(wraps=getattr(models, step)))
    apply_tier_thresholds(spark, dirty_dir, warehouse)
    for name, job in {
        models.STATE_MONTH_TABLE: sales_by_state_month,
        models.PAYMENT_MIX_TABLE: payment_mix,
    }.items():
        table = PublishedTable(warehouse, name)
        before_df, after_df = map(table.read_edition, table.editions())
        assert_matches_sql(before_df, dirty_dir, job.__name__)
        assert after_df.schema == before_df.schema
        assert (
            collect_sorted_rows(before_df)
            != collect_sorted_rows(after_df)
            == collect_sorted_rows(job(spark, dirty_dir, warehouse))
        )
    assert (
        models.read_weighted.call_count,
        models.summarise_state_months.call_count,
    ) == (1, 1)


def test_catalog_documents_every_published_column_after_rebuild(
    spark, tmp_path, warehouse
):
    data_dir = add_rows(
        tmp_path, raw_orders=[order("o1")] * 2, raw_payments=[payment("o1")]
    )
    model_documentation(spark, data_dir, warehouse)
    column_docs = {
        row[1:3]: row
        for row in model_documentation(spark, data_dir, warehouse).collect()
    }
    assert (
        len(
            {
                (row.table_name, row.description)
                for row in column_docs.values()
                if " " in row.description
            }
        )
        == 44
    )
    staging_doc = column_docs["stg_orders", "customer_unique_id"]
    mart_doc = column_docs["mart_sales_analytics", "customer_segment"]
    assert (staging_doc.layer, *staging_doc[3:5], *staging_doc[6:]) == (
        "staging",
        14,
        "string",
        "not_null",
        2,
        2,
    )
    assert (mart_doc.layer, *mart_doc[3:5], *mart_doc[6:]) == (
        "marts",
        12,
        "string",
        "accepted_values,not_null",
        1,
        0,
    )
    for table, descriptions in DESCRIPTIONS.items():
        assert (
            spark.catalog.getTable(warehouse.sql_name(table)).description
            == descriptions.table
        )
