"""Test reading records from CSV files on disk. The malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tests.support import collect_sorted_rows, session_settings
from tillworks.ingest.landing import land
from tillworks.sources.csv_files import read_export_folder
from tillworks.sources.lake import Lake


def write(export_dir, name, content):
    path = export_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def read_records_by_file(spark, export_dir):
    records_by_file = {}
    for dataset, file_name, record_no, text, error in collect_sorted_rows(
        read_export_folder(spark, str(export_dir))
    ):
        records = records_by_file.setdefault(f"{dataset}/{file_name}", [])
        assert (record_no, error) == (len(records), None)
        records.append(text)
    return records_by_file


def random_record(rng):
    fields = ["".join(rng.choices('ab ,""\n\né', k=rng.randrange(6))) for _ in range(3)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")


def test_preserves_records_across_input_splits(spark, tmp_path, as_if_large):
    rng = random.Random(4)
    records = [random_record(rng) for _ in range(600)]
    write(tmp_path, "reviews/r 1+%.csv", "".join(f"{record}\n" for record in records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_records_by_file(spark, tmp_path) == {"reviews/r 1+%.csv": records}


def test_long_multiline_quoted_field_stays_in_one_record(spark, tmp_path):
    records = ["a,b", '1,"' + "2,looks like a record\n" * 10_010 + '"', "3,fine"]
    write(tmp_path, "reviews/r.csv", "\n".join(records))
    assert read_records_by_file(spark, tmp_path) == {"reviews/r.csv": records}


def test_invalid_encoding_or_oversized_record_fails_entire_file(
    spark, tmp_path, warehouse
):
    header = "product_id,product_category_name\n"
    write(
        tmp_path, "products/latin.csv", f"{header}x1,toys\nx2,são\n".encode("latin-1")
    )
    write(tmp_path, "products/outsize.csv", header + 'x1,"' + "x2,toys\n" * 20 + '"\n')
    write(tmp_path, "products/sound.csv", f'{header}x1,"são\n�"\n')
    summary_df = land(
        read_export_folder(spark, str(tmp_path), max_record_bytes=100), warehouse, ""
    )
    assert collect_sorted_rows(summary_df, "file_name", "error", "status") == [
        ("latin.csv", "not_utf8", "failed"),
        ("outsize.csv", "record_too_large", "failed"),
        ("sound.csv", None, "success"),
    ]
    assert (
        collect_sorted_rows(Lake(spark, warehouse.root).records(), "file_name")
        == [("sound.csv",)] * 2
    )


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder of exports"):
        read_export_folder(spark, str(tmp_path / "exprots"))


def test_handles_external_file_formats_and_directory_layouts(spark, tmp_path):
    write(tmp_path, "orders/windows.csv", '\ufeffa,b\r\n1,"x\r\ny"\r\n2,z')
    write(tmp_path, "orders/packed.csv.gz", gzip.compress(b"a,b\n1,2\n"))
    write(
        tmp_path,
        "orders/unclosed.csv",
        'a,b\n1,"open\n2,fine\n3,"quoted"\n4,"two\nlines"\n',
    )
    for name in (
        "_drafts/ignored.csv",
        "orders/2024/nested.csv",
        "Shop_Order_Payments_1.csv",
        "backorders.csv",
    ):
        write(tmp_path, name, "a\n")
    assert read_records_by_file(spark, tmp_path) == {
        "orders/2024/nested.csv": ["a"],
        "payments/Shop_Order_Payments_1.csv": ["a"],
        "/backorders.csv": ["a"],
        "orders/windows.csv": ["a,b", '1,"x\r\ny"', "2,z"],
        "orders/packed.csv.gz": ["a,b", "1,2"],
        "orders/unclosed.csv": [
            "a,b",
            '1,"open',
            "2,fine",
            '3,"quoted"',
            '4,"two\nlines"',
        ],
    }
