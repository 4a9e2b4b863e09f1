"""Test helpers for building small input tables and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.plain_sql import plain_sql
from tillworks.schemas import BOUGHT_AT, DELIVERED_AT, DUE_AT, TABLE_SCHEMAS, Dataset
from tillworks.session import BROADCAST_ROWS, HOT_KEY_ROWS
from tillworks.sources.tables import RawTables

Record = dict[str, Any]

FIRST_LOADED_AT = datetime(2024, 6, 1, 6)
LATER_LOADED_AT = datetime(2024, 6, 2, 6)

# Force small tables through the large-data code paths: hot-key handling, many partitions and no broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS.key: "6",
    BROADCAST_ROWS.key: "0",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_cases_concurrently(
    func: Callable[[Any], Any], cases: Iterable
) -> dict[Any, Future]:
    """Run ``func`` on each case in a thread pool, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def order(
    order_id: str | None, customer_id: str | None = "c1", **changed: Any
) -> Record:
    """Build a raw order record that defaults to an on-time delivery."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-05-01 10:00:00",
        "order_approved_at": "2024-05-01 11:00:00",
        "order_delivered_carrier_date": "2024-05-02 09:00:00",
        "order_delivered_customer_date": "2024-05-05 12:00:00",
        "order_estimated_delivery_date": "2024-05-10 00:00:00",
        "_loaded_at": FIRST_LOADED_AT,
        **changed,
    }


def make_order_on(
    purchase_date: str,
    order_id: str,
    customer_id: str = "c1",
    days: int = 4,
    **changed: Any,
) -> Record:
    """Build a raw order placed at 10:00 on ``purchase_date``, due in nine days and delivered after ``days`` days."""
    purchased_at = datetime.fromisoformat(f"{purchase_date} 10:00")
    timestamps = {
        BOUGHT_AT: purchased_at,
        DELIVERED_AT: purchased_at + timedelta(days),
        DUE_AT: purchased_at + timedelta(9),
    }
    return order(
        order_id,
        customer_id,
        **({name: str(ts) for name, ts in timestamps.items()} | changed),
    )


def make_customer(
    customer_id: str | None, unique_id: str | None = "p1", **changed: Any
) -> Record:
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id,
        "customer_zip_code": "01234",
        "customer_city": "porto",
        "customer_state": "AA",
        "_loaded_at": FIRST_LOADED_AT,
        **changed,
    }


def payment(
    order_id: str | None,
    value: float | None = 50.0,
    kind: str | None = "boleto",
    **changed: Any,
) -> Record:
    return {
        "order_id": order_id,
        "payment_sequential": 1,
        "payment_type": kind,
        "payment_installments": 1,
        "payment_value": value,
        "_loaded_at": FIRST_LOADED_AT,
        **changed,
    }


def make_raw_rows(
    table: str, *rows: tuple, at: datetime = FIRST_LOADED_AT
) -> list[Record]:
    """Build raw records for ``table`` by mapping each tuple to the leading columns of its schema."""
    column_names = [column.split()[0] for column in TABLE_SCHEMAS[table].split(", ")]
    return [dict(zip(column_names, row), _loaded_at=at) for row in rows]


def make_change(
    change_id: int, kind: str, at: datetime, order_id: str | None, **changed: Any
) -> Record:
    """Build a change feed (CDC) record. ``received_at`` defaults to the change timestamp."""
    metadata = {
        "change_id": change_id,
        "change_type": kind,
        "changed_at": at,
        "received_at": at,
    }
    return {
        **metadata,
        **({"order_id": order_id} if kind == "D" else order(order_id)),
        **changed,
    }


def make_csv_records(dataset: str, file_name: str, *texts: str) -> list[Record]:
    """Build the ``csv_records`` rows for one file. The first text is the header."""
    return [
        {
            "dataset": dataset,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for record_no, text in enumerate(texts)
    ]


def make_csv_lines(dataset: Dataset, records: Iterable[Record]) -> list[str]:
    """Return a CSV header and one line per record. Values must not require quoting."""
    return [
        ",".join(dataset.columns),
        *(",".join(str(row[name]) for name in dataset.columns) for row in records),
    ]


def make_clean_tables(num_orders: int) -> dict[str, list[Record]]:
    """Build raw tables that pass every data test, with two orders per customer."""
    return {
        "raw_orders": [order(f"o{i}", f"c{i // 2}") for i in range(num_orders)],
        "raw_customers": [
            make_customer(f"c{i}", f"p{i}") for i in range(num_orders // 2)
        ],
        "raw_payments": [payment(f"o{i}", 10.0 + i) for i in range(num_orders)],
    }


def make_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from ``records`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def make_raw_tables(spark: SparkSession, **tables: Iterable[Record]) -> RawTables:
    """Build the three staging input tables. Omitted tables are empty."""
    return RawTables(
        *(
            make_input_df(spark, f"raw_{name}", tables.get(f"raw_{name}", ()))
            for name in RawTables._fields
        )
    )


def plan_text(result: DataFrame) -> str:
    """Return the physical plan of ``result`` as printed by ``explain``."""
    with session_settings(
        result.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(io.StringIO()) as buffer:
            result.explain()
    return buffer.getvalue()


def local_path(url: str) -> Path:
    return Path(url.removeprefix("file:"))


def add_rows(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each given input table in ``data_dir``. Other missing tables are created empty."""
    for name in TABLE_SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables.get(name, ())),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(data_dir)


def get_table_shard(
    tables: Mapping[str, Sequence[Record]], shard_index: int, num_shards: int
) -> dict[str, Sequence[Record]]:
    """Return one shard of every table. Shards are disjoint and together cover all rows."""
    return {name: records[shard_index::num_shards] for name, records in tables.items()}


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``result`` as tuples sorted with nulls last, optionally selecting only ``columns``."""
    return _sort_rows(tuple(row) for row in result.select(*columns or "*").collect())


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against the input tables in DuckDB and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = conn.execute(sql)
        return [column[0] for column in cursor.description], _sort_rows(
            cursor.fetchall()
        )


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``result`` has the same columns and rows as the library's reference SQL query ``query_name``."""
    columns, expected = query_duckdb(data_dir, plain_sql(query_name))
    assert result.columns == columns
    assert_rows(result, expected)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` has exactly the expected rows in any order, comparing floats with a tolerance."""
    actual, expected = collect_sorted_rows(result), _sort_rows(expected)
    assert [pair for pair in zip(actual, expected) if not all(map(_is_close, *pair))][
        :3
    ] == []
    assert list(map(len, actual)) == list(map(len, expected))


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
