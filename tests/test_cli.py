"""End-to-end CLI tests, from CSV files on disk to the published mart."""

import pytest

from tests.support import (
    add_rows,
    make_csv_lines,
    order,
    payment,
    collect_sorted_rows,
    make_clean_tables,
)
from tillworks.cli import main
from tillworks.jobs import JOBS
from tillworks.marts.customer_mart import MART_TABLE
from tillworks.staging.orders import STAGING_SOURCES


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    tables = make_clean_tables(1000)
    for dataset in STAGING_SOURCES:
        (export_dir / dataset.name).mkdir(parents=True)
        (export_dir / dataset.name / "all.csv").write_text(
            "\n".join(make_csv_lines(dataset, tables[dataset.table]))
        )
    return export_dir


@pytest.fixture
def target(warehouse):
    return ["--warehouse", warehouse.root, "--name", warehouse.name]


def test_land_and_daily_commands_publish_mart(
    spark, exports, warehouse, target, tmp_path
):
    mart_path = str(tmp_path / "mart")
    audit_path = str(tmp_path / "audit")
    assert main(["land", "--source", str(exports), *target]) == 0
    assert main(["daily", "--date", "2024-05-31", *target]) == 0
    assert main(["read", MART_TABLE, "--output", mart_path, *target]) == 0
    assert set(
        collect_sorted_rows(
            spark.read.parquet(mart_path), "recency_days", "state_orders_this_month"
        )
    ) == {(30, 1000)}

    assert (
        main(
            [
                "run",
                "raw_table_audit",
                "--data",
                f"{warehouse.root}/raw",
                "--output",
                audit_path,
            ]
        )
        == 0
    )
    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(audit_path), "table_name", "row_count"
            )
        )["raw_customers"]
        == 500
    )


def test_rebuild_overwrites_mart_without_duplicates(
    exports, warehouse, target, tmp_path
):
    metric_columns = ["recency_days", "frequency_orders", "state_revenue_this_month"]
    data_dir = str(tmp_path / "tables")
    assert (
        main(
            ["build", "--source", str(exports), "--as-of", "2024-05-30T06:00", *target]
        )
        == 0
    )
    assert (
        collect_sorted_rows(warehouse.read(MART_TABLE), *metric_columns)
        == [(29, 2, 509_500)] * 500
    )

    assert main(["records", "--source", str(exports), "--data", data_dir]) == 0
    assert (
        main(
            [
                "run",
                "exports_to_mart",
                "--data",
                data_dir,
                "--as-of",
                "2024-05-31T06:00",
                *target,
            ]
        )
        == 0
    )
    assert (
        collect_sorted_rows(warehouse.read(MART_TABLE), *metric_columns)
        == [(30, 2, 509_500)] * 500
    )


def test_rejected_file_returns_nonzero_exit_code(exports, target, capsys):
    (exports / "orders" / "cut_off.csv").write_text("order_id,cust\n1,2\n")
    (exports / "orders" / "nothing.csv").write_text("")
    assert main(["land", "--source", str(exports), *target]) == 1
    output = capsys.readouterr().out.replace(" ", "")
    assert "|missing_columns|failed|" in output
    assert "|nothing.csv|0|" in output


def test_passes_options_to_job(spark, tmp_path, capsys):
    data_dir = add_rows(
        tmp_path, raw_orders=[order("o1")], raw_payments=[payment("o1", 20)]
    )
    assert (
        main(
            [
                "run",
                "order_value_tiers",
                "--data",
                data_dir,
                "--high",
                "20",
                "--medium",
                "5",
            ]
        )
        == 0
    )
    assert "|LOW_VALUE|HIGH_VALUE|1|20.0|" in capsys.readouterr().out.replace(" ", "")


def test_failed_data_tests_return_nonzero_exit_code(spark, dirty_dir, empty_dir):
    assert main(["run", "source_tests", "--data", dirty_dir]) == 1
    assert main(["run", "source_tests", "--data", empty_dir]) == 0


def test_reading_stored_failure_report_succeeds(spark, warehouse, target):
    warehouse.replace("marts.report", spark.range(1).selectExpr("5 AS failing_rows"))
    assert main(["read", "marts.report", *target]) == 0


def test_missing_source_directory_logs_clear_error(tmp_path, target, caplog):
    assert main(["land", "--source", str(tmp_path / "absent"), *target]) == 1
    assert "there is no folder of exports" in caplog.text


def test_help_shows_docstring_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
