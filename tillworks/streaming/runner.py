"""Helpers for running ``availableNow`` streaming queries and upserting streaming aggregates into tables."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.operators.skew import HotKeys, lookup_join
from tillworks.scratch import checkpointed
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import Warehouse

# Without watermarks, state is never evicted and outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query can copy them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def catch_up(warehouse: Warehouse, writers: Mapping[str, DataStreamWriter]) -> None:
    """Run each table's writer until all available input is processed. Checkpoints are stored in the warehouse."""
    with ExitStack() as stack:
        queries = []
        for table, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{warehouse.root}/streams/{table}"
            ).trigger(availableNow=True)
            with _query_start_lock, _use_state_store_defaults(warehouse.spark):
                queries.append(writer.start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, keeping the first row seen for each key across all batches.

    Spark shuffles all rows for a key to one task, so if there are hot keys, each task first deduplicates locally.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrow_table in map(pa.table, batches):
            indexed_table = arrow_table.append_column(
                "_row", [np.arange(arrow_table.num_rows)]
            )
            first_indices = indexed_table.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield from arrow_table.take(first_indices["_row_min"]).to_batches()

    return (
        stream.mapInArrow(deduplicate_batches, stream.schema) if hot_keys else stream
    ).dropDuplicates(list(key_cols))


def process_aggregate_updates(
    agg_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Run a streaming aggregate in update mode, calling ``batch_handler`` with each batch's updated rows and ID."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Materialise the batch so that every partition commits its state once, however ``batch_handler`` reads it.
        updates.persist().count()
        try:
            batch_handler(updates, batch_id)
        finally:
            updates.unpersist()

    catch_up(
        warehouse,
        {table: agg_df.writeStream.outputMode("update").foreachBatch(process_batch)},
    )


def upsert_aggregate(
    agg_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_cols: Sequence[str],
    unless: Column | None = None,
) -> DataFrame:
    """Upsert each batch of a streaming aggregate into ``table`` and return the table's contents.

    Rows matching the ``unless`` condition are deleted from the table instead.
    """
    target = KeyedTable(warehouse, table, key_cols, agg_df.schema)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if unless is None:
            target.merge(batch_id, updates)
        else:
            target.merge(
                batch_id, updates.where(~unless), touched=updates.where(unless)
            )

    process_aggregate_updates(agg_df, warehouse, table, upsert_batch)
    return target.read()


def accumulate_totals(
    target: KeyedTable,
    batch_id: int,
    df: DataFrame,
    key_cols: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch into the running totals in ``target``, updating only the batch's keys. Replays are idempotent.

    ``agg_funcs`` maps each column to an aggregate function, which must be valid for both input rows and partial totals.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    batch_totals = checkpointed(df.groupBy(*key_cols).agg(*agg_exprs))
    existing_totals = lookup_join(
        target.read(), batch_totals.select(*key_cols), key_cols, "semi", null_safe=True
    )
    target.merge(
        batch_id,
        batch_totals.unionByName(existing_totals).groupBy(*key_cols).agg(*agg_exprs),
    )
