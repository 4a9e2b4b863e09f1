"""Test the raw table and source file audits with injected data quality issues. The malformed records are synthetic."""

from datetime import date, datetime, timedelta

from tests.support import (
    LATER_LOADED_AT,
    FIRST_LOADED_AT,
    add_rows,
    assert_rows,
    make_csv_records,
    make_customer,
    make_raw_rows,
    order,
    payment,
    collect_sorted_rows,
)
from tillworks.ingest.landing import landing_null_rates
from tillworks.ingest.profiling import landing_file_sizes, schema_drift
from tillworks.quality.audits import (
    daily_load_volumes,
    order_time_checks,
    orphan_keys,
    repeated_keys,
)
from tillworks.schemas import (
    APPROVED_AT,
    BOUGHT_AT,
    DELIVERED_AT,
    DUE_AT,
    ORDER_TIMES,
    SHIPPED_AT,
)


def test_flags_high_low_missed_and_stopped_loads(spark, tmp_path):
    daily_counts = [10, 10, 10, 20, 0, 8, 0, 0]
    rows = [
        payment("o1", _loaded_at=FIRST_LOADED_AT + timedelta(day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    volumes_df = daily_load_volumes(
        spark, add_rows(tmp_path, raw_payments=rows), as_of=date(2024, 6, 8)
    )
    assert [
        (day.day, *metrics)
        for table, day, *metrics in collect_sorted_rows(volumes_df)
        if table == "raw_payments"
    ] == [
        (1, 10, None, None, "first"),
        (2, 10, 1, 10, "usual"),
        (3, 10, 1, 10, "usual"),
        (4, 20, 1, 10, "high"),
        (5, 0, 1, 12.5, "missed"),
        (6, 8, 2, 12.5, "low"),
        (7, 0, 1, 11.6, "missed"),
        (8, 0, 2, 11.6, "missed"),
    ]
    assert (
        "raw_orders",
        date(2024, 6, 8),
        0,
        None,
        None,
        "missed",
    ) in collect_sorted_rows(volumes_df)


def test_distinguishes_orphan_keys_from_missing_keys(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        raw_customers=[make_customer("c1 "), make_customer("c1"), make_customer("")],
        raw_orders=[
            order("o1", " c1"),
            order("o2", "C1"),
            order("o2", "C1"),
            order("o3", ""),
        ],
        raw_payments=map(payment, ["o1", "o8", " o8", "o9", None]),
        raw_order_items=make_raw_rows(
            "raw_order_items", ("o1", 1, "x1", "s1"), ("o7", 1, "x2", " ")
        ),
        raw_products=make_raw_rows("raw_products", ("x1",)),
    )
    assert_rows(
        orphan_keys(spark, data_dir),
        [
            ("raw_orders", "customer_id", "raw_customers", 4, 1, 2, 1),
            ("raw_payments", "order_id", "raw_orders", 5, 1, 3, 2),
            ("raw_reviews", "order_id", "raw_orders", 0, 0, 0, 0),
            ("raw_order_items", "order_id", "raw_orders", 2, 0, 1, 1),
            ("raw_order_items", "product_id", "raw_products", 2, 0, 1, 1),
            ("raw_order_items", "seller_id", "raw_sellers", 2, 1, 1, 1),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        raw_orders=[
            order("o1"),
            order(" o1", _loaded_at=LATER_LOADED_AT, _source_file="b.csv"),
            *map(order, ["O1", " ", " "]),
        ],
        raw_customers=[
            make_customer("c1", customer_city=city)
            for city in ("porto", "porto ", None, None)
        ],
        raw_products=make_raw_rows("raw_products", ("x1", "toys"), ("x1", "books")),
        raw_reviews=make_raw_rows(
            "raw_reviews", ("r1", "o1"), ("r1", "o1"), (None,), (None,)
        ),
    )
    assert_rows(
        repeated_keys(spark, data_dir),
        [
            ("raw_orders", "o1", 2, 1, FIRST_LOADED_AT, LATER_LOADED_AT),
            ("raw_customers", "c1", 4, 3, FIRST_LOADED_AT, FIRST_LOADED_AT),
            ("raw_products", "x1", 2, 2, FIRST_LOADED_AT, FIRST_LOADED_AT),
            ("raw_reviews", "r1", 2, 1, FIRST_LOADED_AT, FIRST_LOADED_AT),
        ],
    )


def test_classifies_order_timestamps_as_null_blank_parsed_or_unparseable(
    spark, tmp_path
):
    early = datetime(2024, 5, 1)
    late = datetime(2024, 5, 9)

    def make_order_at(*timestamps, **overrides):
        return order(
            "o1",
            **{name: ts and str(ts) for name, ts in zip(ORDER_TIMES, timestamps)},
            **overrides,
        )

    orders = [
        make_order_at(late, early, early, late, " "),
        make_order_at(late, "2024-02-30 00:00:00", late, early, early),
    ]
    orders += [make_order_at(*[None] * 5, _loaded_at=datetime(2024, 5, 31))]
    june = datetime(2024, 6, 1)
    assert_rows(
        order_time_checks(spark, add_rows(tmp_path, raw_orders=orders)),
        [
            *((early, name, 1, 0, 0, 0, 0, None, None) for name in ORDER_TIMES),
            (june, BOUGHT_AT, 0, 0, 2, 0, 0, late, late),
            (june, APPROVED_AT, 0, 0, 1, 1, 1, early, early),
            (june, SHIPPED_AT, 0, 0, 2, 0, 0, early, late),
            (june, DELIVERED_AT, 0, 0, 2, 0, 1, early, late),
            (june, DUE_AT, 0, 1, 1, 0, 1, early, early),
        ],
    )


def test_schema_drift_validates_columns_by_name(spark, tmp_path):
    header = '"order_id",payment_value,payment_type,Payment_sequential,payment_value'
    lines = [
        header,
        'o1,"1,5",boleto,one,x',
        f"o2,n/a,{'x' * 31},2,x",
        "o3,,boleto,3,x",
        "too,short",
    ]
    drift_df = schema_drift(
        spark,
        add_rows(tmp_path, csv_records=make_csv_records("payments", "a.csv", *lines)),
    )
    assert_rows(
        drift_df.drop("dataset", "file_name"),
        [
            ("order_id", 1, 1, "same", 0),
            ("payment_sequential", 2, None, "missing", None),
            ("payment_type", 3, 3, "same", 1),
            ("payment_installments", 4, None, "missing", None),
            ("payment_value", 5, 2, "moved", 2),
            ("Payment_sequential", None, 4, "added", None),
        ],
    )


def test_minimum_file_size_boundary_is_byte_exact(spark, tmp_path):
    records = [
        *make_csv_records("orders", "under", "a", "é" * 52_427),
        *make_csv_records("coupons", "at", "ab", "é" * 52_427),
    ]
    assert_rows(
        landing_file_sizes(spark, add_rows(tmp_path, csv_records=records)),
        [
            ("orders", "under", 104_857, 104_857 / 2**20, "too_small"),
            ("coupons", "at", 104_858, 104_858 / 2**20, "valid"),
        ],
    )


def test_null_rate_warns_only_above_ten_percent(spark, tmp_path):
    lines = [
        "product_category_name,product_id",
        *["toys,x1"] * 7,
        " ,n/a",
        '"",x2',
        "one,too,many",
    ]
    records = [
        *make_csv_records("products", "a.csv", *lines),
        *make_csv_records("products", "failed.csv", "product_id", ""),
    ]
    assert_rows(
        landing_null_rates(spark, add_rows(tmp_path, csv_records=records)).drop(
            "dataset"
        ),
        [
            ("a.csv", "product_id", 10, 1, 10, False),
            ("a.csv", "product_category_name", 10, 2, 20, True),
        ],
    )
