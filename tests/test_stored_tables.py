"""Tests for keyed tables, published tables, the warehouse and scratch storage."""

import random
from types import SimpleNamespace

import pytest

from tests.support import make_input_df, local_path, order, collect_sorted_rows
from tillworks.schemas import ORDERS
from tillworks.scratch import checkpoint_folder, written
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.stored import TableNotPublishedError, read_stored_table
from tillworks.sources.warehouse import Warehouse

SCHEMA = "name string, value int"


def test_merge_applies_upserts_and_deletes_per_batch(spark, warehouse):
    table = KeyedTable(warehouse, "marts.values", ["name"], SCHEMA, compact_after=2)
    rng = random.Random(5)
    keys = [None, *"abcde"]
    snapshots = [{}]
    for batch_id in range(6):
        upserts, deleted_keys = dict.fromkeys(
            rng.sample(keys, 3), batch_id
        ), rng.sample(keys, 2)
        deleted_keys_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "name string"
        )
        table.merge(
            batch_id,
            spark.createDataFrame(list(upserts.items()), SCHEMA),
            deleted_keys_df,
        )
        snapshots.append(
            {
                key: value
                for key, value in snapshots[-1].items()
                if key not in deleted_keys
            }
            | upserts
        )
    for batch_id, expected in enumerate(snapshots[1:]):
        assert sorted(
            collect_sorted_rows(table.read(through=batch_id)), key=str
        ) == sorted(expected.items(), key=str)


def test_merge_is_idempotent_and_ignores_incomplete_batches(spark, warehouse):
    table = KeyedTable(warehouse, "marts.values", ["name"], SCHEMA)
    assert (table.last_batch, collect_sorted_rows(table.read())) == (None, [])
    table.merge(1, spark.createDataFrame([("a", 1)], SCHEMA))
    table.merge(1, spark.createDataFrame([("a", 99)], SCHEMA))
    # Simulate the partial output of an interrupted write.
    incomplete_dir = local_path(warehouse.path("marts.values")) / f"{2:020d}-changes"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.last_batch, collect_sorted_rows(table.read())) == (1, [("a", 1)])
    table.merge(2, spark.createDataFrame([("b", 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_table_version_is_visible_only_after_publish(spark, warehouse):
    table = PublishedTable(warehouse, "marts.numbers")
    first_version = table.write_edition(spark.range(1))
    assert table.read() is None
    table.publish(first_version)
    second_version = table.write_edition(
        spark.range(2).selectExpr("id", "'new' AS added")
    )
    assert collect_sorted_rows(warehouse.read("marts.numbers")) == [(0,)]
    table.publish(second_version)
    assert collect_sorted_rows(warehouse.read("marts.numbers")) == [
        (0, "new"),
        (1, "new"),
    ]
    assert collect_sorted_rows(table.read_edition(first_version)) == [(0,)]


def test_stored_tables_are_readable_without_catalog_entries(spark, warehouse):
    warehouse.replace(
        "marts.plain",
        spark.range(4).selectExpr("id", "id % 2 AS half"),
        partition_by=["half"],
    )
    published_table = PublishedTable(warehouse, "marts.numbers")
    published_table.publish(published_table.write_edition(spark.range(1)))
    published_table.write_edition(spark.range(9))
    PublishedTable(warehouse, "marts.draft").write_edition(spark.range(9))
    keyed_table = KeyedTable(warehouse, "marts.values", ["name"], SCHEMA)
    for batch_id in range(2):
        keyed_table.merge(batch_id, spark.createDataFrame([("a", batch_id)], SCHEMA))

    reopened = Warehouse(
        spark, warehouse.root, f"{warehouse.name}_again", buckets=warehouse.buckets + 1
    )
    assert reopened.buckets == warehouse.buckets
    assert read_stored_table(reopened, "marts.plain").count() == 4
    assert collect_sorted_rows(read_stored_table(reopened, "marts.numbers")) == [(0,)]
    assert collect_sorted_rows(read_stored_table(reopened, "marts.values")) == [
        ("a", 1)
    ]
    with pytest.raises(TableNotPublishedError, match="marts.draft"):
        read_stored_table(reopened, "marts.draft")
    with pytest.raises(FileNotFoundError, match="marts.unknown"):
        read_stored_table(reopened, "marts.unknown")


def test_reading_raw_table_before_reload_preserves_bucketing(spark, warehouse):
    orders_df = make_input_df(spark, "raw_orders", [order("o1")])
    warehouse.reload(ORDERS, orders_df)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    assert collect_sorted_rows(
        read_stored_table(reopened, "raw.raw_orders")
    ) == collect_sorted_rows(orders_df)
    reopened.reload(ORDERS, orders_df)
    assert collect_sorted_rows(
        warehouse.raw(ORDERS).groupBy("customer_id").count()
    ) == [("c1", 1)]


def test_two_directories_cannot_share_warehouse_name(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to another folder"):
        Warehouse(spark, str(tmp_path), warehouse.name)


def test_intermediate_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        local_path(file).is_relative_to(checkpoint_dir)
        for file in written(spark.range(3)).inputFiles()
    } == {True}


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)
