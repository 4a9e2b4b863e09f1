"""Tests for the data stored by landing, loading and archiving. The malformed CSV records are synthetic."""

import zlib
from datetime import datetime

import pytest

from tests.support import (
    FIRST_LOADED_AT,
    add_rows,
    make_csv_records,
    make_csv_lines,
    make_input_df,
    local_path,
    order,
    payment,
    collect_sorted_rows,
    session_settings,
)
from tillworks.defaults import AS_OF
from tillworks.ingest.in_place import (
    ARCHIVE_TABLE,
    archive_orders,
    lake_external_tables,
    query_files_in_place,
)
from tillworks.ingest.landing import LINEAGE_TABLE, land, land_datasets
from tillworks.ingest.lineage import TRACE_TABLE, file_lineage
from tillworks.ingest.loading import failed_files_table, load_dataset, rejects_table
from tillworks.ingest.profiling import CATALOG_TABLE, catalog_column_types
from tillworks.ingest.setup import warehouse_setup
from tillworks.schemas import ORDERS, PAYMENTS, REVIEWS
from tillworks.sources.lake import Lake
from tillworks.sources.landed_tables import register_landed_view, landed_view
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse

PAYMENTS_HEADER = ",".join(PAYMENTS.columns)
REVIEWS_HEADER = ",".join(REVIEWS.columns)
EDGE_CASE_REVIEWS = [
    'r1,o1,5,"","two\nlines, ""quoted""\r\n\\",,',
    'r2,o2,1,"never closed,,,',
    "",
    "r3,o3,+3, padded ,\U0001f600\t,,",
    'r4,o4,2,,"\n\n",,',
]


def records(spark, *files):
    return make_input_df(
        spark, "csv_records", [record for file in files for record in file]
    )


@pytest.mark.parametrize(
    "name",
    ["007", "", "_odd name/100%+é=.csv", "é" * 300],
    ids=["plain", "empty", "odd", "long"],
)
def test_lake_preserves_files_byte_for_byte(spark, tmp_path, name):
    texts = [REVIEWS_HEADER, *EDGE_CASE_REVIEWS * 3]
    input_df = records(spark, make_csv_records("reviews", name, *texts))
    lake = Lake(spark, str(tmp_path), part_records=6, part_bytes=60)
    lake.replace("reviews", input_df)
    parts = {
        int(path.parent.name[5:]): path.read_bytes()
        for path in tmp_path.glob("landed/reviews/*/part=*/part-*")
    }
    stored_bytes = b"".join(parts[part_number] for part_number in sorted(parts))
    assert stored_bytes == "".join(f"{text}\n" for text in texts).encode()
    assert lake.size_bytes("reviews") == len(stored_bytes)
    assert collect_sorted_rows(lake.records().drop("part")) == collect_sorted_rows(
        input_df
    )


def test_part_files_exceed_size_limit_by_at_most_one_record(spark, tmp_path):
    input_df = records(
        spark,
        make_csv_records(
            "reviews", "r.csv", REVIEWS_HEADER, *[f"r1,o1,5,,{'x' * 4900},,"] * 300
        ),
    )
    lake = Lake(spark, str(tmp_path), part_bytes=100_000)
    lake.replace("reviews", input_df, plain=True)
    sizes = [
        path.stat().st_size for path in tmp_path.glob("landed/reviews/*/part=*/part-*")
    ]
    assert len(sizes) == 15 and max(sizes) < 105_000
    assert collect_sorted_rows(lake.records().drop("part")) == collect_sorted_rows(
        input_df
    )


def test_record_order_is_preserved_when_sort_spills_with_constant_file_name(
    spark, tmp_path, request
):
    conf = spark._jsc.sc().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(spill_threshold_key, "70")
    request.addfinalizer(lambda: conf.remove(spill_threshold_key))
    input_df = spark.range(500).selectExpr(
        "'reviews'", "'r.csv' file_name", "id record_no", "string(id) record_text"
    )
    lake = Lake(spark, str(tmp_path))
    lake.replace("reviews", input_df, plain=True)
    assert collect_sorted_rows(lake.records().drop("part")) == collect_sorted_rows(
        input_df
    )


def test_only_valid_files_land_and_get_lineage(spark, warehouse, caplog):
    input_df = records(
        spark,
        make_csv_records(
            "payments",
            "good.csv",
            *make_csv_lines(PAYMENTS, [payment("o1"), payment("o2", kind="")]),
        ),
        make_csv_records("payments", "empty.csv", PAYMENTS_HEADER),
        make_csv_records(
            "orders",
            "renamed.csv",
            "Order_id,customer_id,order_status",
            "o1,c1,created",
        ),
        make_csv_records("coupons", "unknown.csv", "code", "A"),
    )
    assert collect_sorted_rows(
        land(input_df, warehouse, "the shop"), "file_name", "error", "missing_columns"
    ) == [
        ("empty.csv", "empty", ""),
        ("good.csv", None, ""),
        ("renamed.csv", "missing_columns", "order_id,order_purchase_timestamp"),
    ]
    assert set(
        collect_sorted_rows(Lake(spark, warehouse.root).records(), "file_name")
    ) == {("good.csv",)}
    (lineage,) = (
        warehouse.read(LINEAGE_TABLE)
        .where("uploaded_at IS NOT NULL")
        .drop("uploaded_at")
        .collect()
    )
    assert lineage[:7] == (
        "payments",
        "good.csv",
        "the shop",
        2,
        5,
        "land_datasets",
        "payment_type",
    )
    assert local_path(lineage.landed_path).is_dir()
    assert "payments.payment_type is over 10% null" in caplog.text


def test_landing_overwrites_only_the_incoming_dataset(spark, warehouse):
    payments = make_csv_lines(PAYMENTS, [payment("o1")])
    orders = make_csv_lines(ORDERS, [order("o1")])
    land(
        records(
            spark,
            make_csv_records("payments", "old", *payments),
            make_csv_records("orders", "kept", *orders),
        ),
        warehouse,
        "",
    )
    land(records(spark, make_csv_records("payments", "new", *payments)), warehouse, "")
    assert (
        collect_sorted_rows(Lake(spark, warehouse.root).records(), "file_name")
        == [("kept",)] * 2 + [("new",)] * 2
    )
    assert collect_sorted_rows(warehouse.read(LINEAGE_TABLE), "file_name") == [
        ("kept",),
        ("new",),
        ("old",),
    ]


def test_lineage_record_counts_reconcile_after_write_error(
    spark, tmp_path, warehouse, monkeypatch
):
    original_replace = Lake.replace

    def replace_failing_on_orders(lake, dataset, *args):
        if dataset == "orders":
            raise OSError("the disk is full")
        original_replace(lake, dataset, *args)

    files = {
        ("orders", "refused"): make_csv_lines(ORDERS, [order("o1")]),
        ("payments", "empty"): [PAYMENTS_HEADER],
        ("payments", "spoilt"): [PAYMENTS_HEADER, *["bad"] * 101, "o1,1,boleto,1,9.5"],
        ("reviews", "awkward"): [REVIEWS_HEADER, *EDGE_CASE_REVIEWS],
    }
    land(
        records(
            spark, make_csv_records("orders", "stale", *files["orders", "refused"])
        ),
        warehouse,
        "",
    )
    monkeypatch.setattr(Lake, "replace", replace_failing_on_orders)
    data_dir = add_rows(
        tmp_path,
        csv_records=[
            row
            for key, texts in files.items()
            for row in make_csv_records(*key, *texts)
        ],
    )
    checksums = {
        name: sum(zlib.crc32(text.encode()) for text in texts)
        for (_, name), texts in files.items()
    }
    assert collect_sorted_rows(
        file_lineage(spark, data_dir, warehouse).drop("dataset", "landed_path")
    ) == [
        ("awkward", "loaded", AS_OF, checksums["awkward"], 5, 3, 2, 0),
        ("empty", "empty", None, None, 0, 0, 0, 0),
        ("refused", "write_failed", None, None, 1, 0, 0, 1),
        ("spoilt", "over_budget", AS_OF, checksums["spoilt"], 102, 0, 101, 1),
    ]
    trace_rows = collect_sorted_rows(
        warehouse.read(TRACE_TABLE), "intact", "write_error"
    )
    assert trace_rows == [
        (True, None),
        (True, None),
        (None, "the disk is full"),
        (None, None),
    ]
    assert warehouse.raw(ORDERS).isEmpty()
    assert ("refused", "failed") in collect_sorted_rows(
        land_datasets(spark, data_dir, warehouse), "file_name", "status"
    )


def test_landed_order_columns_are_resolved_by_each_file_header(spark, tmp_path):
    well_formed_lines = make_csv_lines(
        ORDERS,
        [
            order("o1"),
            order(" o1"),
            order(" ", order_purchase_timestamp="soon", order_status=""),
        ],
    )
    header = "note,order_purchase_timestamp,order_status,customer_id,order_id"
    csv_records = [
        *make_csv_records("orders", "sound", *well_formed_lines, "too,short"),
        *make_csv_records(
            "orders", "moved", header, '"a\nb",2024-05-31 23:00:00, Delivered,,o2'
        ),
        *make_csv_records("orders", "refused", "order_id", "o3"),
    ]
    assert collect_sorted_rows(
        query_files_in_place(spark, add_rows(tmp_path, csv_records=csv_records))
    ) == [
        (datetime(2024, 5, 1), "DELIVERED", 3, 2, 2, 2),
        (None, None, 1, 0, 1, 1),
    ]


def test_landed_view_persists_across_sessions_and_reflects_latest_landing(
    spark, warehouse
):
    land(
        records(
            spark,
            make_csv_records(
                "products", "old", "product_id,product_category_name", "x1,toys"
            ),
        ),
        warehouse,
        "",
    )
    assert collect_sorted_rows(
        register_landed_view(warehouse, "products"), "product_id"
    ) == [("x1",)]
    new_records = make_csv_records(
        "products", "new", "colour,product_category_name,product_id", '"""red""\n",,x2'
    )
    land(records(spark, new_records), warehouse, "")
    for session in (spark, spark.newSession()):
        view_df = session.table(warehouse.sql_name(landed_view("products")))
        columns = ["file_name", "product_id", "product_category_name", "colour"]
        assert collect_sorted_rows(view_df, *columns) == [
            ("new", "x2", None, '"red"\n')
        ]


def test_second_landing_adds_files_and_evolves_schema(spark, tmp_path):
    csv_records = make_csv_records(
        "payments", "a", PAYMENTS_HEADER, 'o1,1,"a\nb",,9.5', "too,short"
    )
    drifted_header = "Note ,payment_value,payment_type,order_id,order_id"
    csv_records += make_csv_records(
        "payments", "b", drifted_header, '\U0001f600,1,"",o22,other'
    )
    assert collect_sorted_rows(
        lake_external_tables(spark, add_rows(tmp_path, csv_records=csv_records)).drop(
            "dataset"
        )
    ) == [
        (1, "order_id", 1, 1, 2),
        (1, "payment_installments", 1, 0, 0),
        (1, "payment_sequential", 1, 1, 1),
        (1, "payment_type", 1, 1, 3),
        (1, "payment_value", 1, 1, 3),
        (2, "Note ", 2, 1, 1),
        (2, "order_id", 2, 2, 5),
        (2, "payment_installments", 2, 0, 0),
        (2, "payment_sequential", 2, 1, 1),
        (2, "payment_type", 2, 1, 3),
        (2, "payment_value", 2, 2, 4),
    ]


def test_reject_limit_is_per_file_and_reload_is_idempotent(spark, warehouse):
    input_df = records(
        spark,
        make_csv_records(
            "payments", "at.csv", PAYMENTS_HEADER, *["bad"] * 100, "o1,1,boleto,1,9.5"
        ),
        make_csv_records(
            "payments", "over.csv", PAYMENTS_HEADER, *["bad"] * 101, "o2,1,boleto,1,9.5"
        ),
    )
    for _ in range(2):
        loaded_df = load_dataset(input_df, PAYMENTS, warehouse, FIRST_LOADED_AT)
        assert collect_sorted_rows(loaded_df) == [
            ("o1", 1, "boleto", 1, 9.5, FIRST_LOADED_AT, "at.csv")
        ]
        assert warehouse.read(rejects_table(PAYMENTS)).count() == 201
        assert collect_sorted_rows(warehouse.read(failed_files_table(PAYMENTS))) == [
            ("payments", "over.csv", 101)
        ]


def test_every_failed_file_is_reported(spark, warehouse, caplog):
    file_names = [f"{i}.csv" for i in range(10, 35)]
    input_df = records(
        spark,
        *(
            make_csv_records("payments", name, PAYMENTS_HEADER, "bad")
            for name in file_names
        ),
    )
    load_dataset(input_df, PAYMENTS, warehouse, FIRST_LOADED_AT, budget=0)
    assert collect_sorted_rows(warehouse.read(failed_files_table(PAYMENTS))) == [
        ("payments", name, 1) for name in file_names
    ]
    assert "25 payments files are not loaded" in caplog.text


def test_review_text_is_loaded_verbatim(spark, warehouse):
    multi_error_record = f"r5,o5,five,{'x' * 501},,,"
    input_df = records(
        spark,
        make_csv_records(
            "reviews", "r.csv", REVIEWS_HEADER, *EDGE_CASE_REVIEWS, multi_error_record
        ),
    )
    assert collect_sorted_rows(
        load_dataset(input_df, REVIEWS, warehouse, FIRST_LOADED_AT),
        *REVIEWS.columns[2:5],
    ) == [
        (2, None, "\n\n"),
        (3, " padded ", "\U0001f600\t"),
        (5, None, 'two\nlines, "quoted"\r\n\\'),
    ]
    assert collect_sorted_rows(
        warehouse.read(rejects_table(REVIEWS)), "record_no", "reason", "column_name"
    ) == [
        (2, "malformed", None),
        (3, "malformed", None),
        (6, "bad_number", "review_score"),
    ]


def test_recrawl_updates_inferred_types_in_catalog(spark, tmp_path, warehouse):
    for file_name, value, expected_type in (
        ("a", "10", "bigint"),
        ("b", "7.5", "double"),
    ):
        data_dir = add_rows(
            tmp_path,
            csv_records=make_csv_records("coupons", file_name, "percent", value),
        )
        catalog_column_types(spark, data_dir, warehouse)
        assert collect_sorted_rows(
            warehouse.read(CATALOG_TABLE), "column_name", "inferred_type"
        ) == [("percent", expected_type)]


def test_rerunning_setup_preserves_rows_and_bucketing(
    spark, dirty_dir, empty_dir, warehouse
):
    first_result = collect_sorted_rows(warehouse_setup(spark, dirty_dir, warehouse))
    assert (
        collect_sorted_rows(warehouse_setup(spark, empty_dir, warehouse))
        == first_result
    )
    table_metadata = dict(
        row[:2]
        for row in spark.sql(
            f"DESCRIBE EXTENDED {warehouse.sql_name('raw.raw_orders')}"
        ).collect()
    )
    assert (table_metadata["Bucket Columns"], table_metadata["Sort Columns"]) == (
        "[`customer_id`]",
        "[`order_purchase_timestamp`]",
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "eight_buckets", buckets=8)
    orders = [order(f"o{i}", "guest" if i % 2 else f"c{i}") for i in range(8000)]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        warehouse.reload(
            ORDERS,
            make_input_df(spark, "raw_orders", orders).repartition(8, "order_id"),
        )
    rows_per_file = [
        row["count"]
        for row in warehouse.raw(ORDERS)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 8000
    assert max(rows_per_file) < 2000


def test_archiving_does_not_drop_or_duplicate_rows(spark, dirty_dir, warehouse):
    orders_df = read_table(spark, dirty_dir, "raw_orders")
    for cutoff, last_month in (
        (datetime(2024, 4, 1), "2024-03-01"),
        (datetime(2024, 1, 1), "2023-12-01"),
    ):
        assert collect_sorted_rows(
            archive_orders(orders_df, warehouse, cutoff).drop("location")
        ) == collect_sorted_rows(orders_df)
        partition_dirs = local_path(warehouse.path(ARCHIVE_TABLE)).glob(
            "purchase_month=*"
        )
        assert max(partition_dirs).name == f"purchase_month={last_month}"
