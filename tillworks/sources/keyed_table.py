"""Merge-on-read Parquet tables that upsert by key without rewriting unchanged rows."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.skew import lookup_join
from tillworks.scratch import checkpointed
from tillworks.sources.files import Folder
from tillworks.sources.warehouse import Warehouse

_METADATA_FILE = "_table.json"
_FULL = "full"
_CHANGES = "changes"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class KeyedTable:
    """A table stored as a full snapshot plus subsequent deltas, with one folder per numbered batch.

    A batch is committed once Spark finishes writing its folder, and committed folders are immutable. The table
    therefore tracks its own progress: an interrupted run resumes after :attr:`last_batch`, and replaying an
    earlier batch is a no-op. After ``compact_after`` merges, the next one is compacted into a new snapshot.
    Keys need not be unique, and key comparison is null-safe. Reads shuffle the snapshot only if there are too
    many changed keys to broadcast, and filters on the ``partition_by`` columns prune its partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        key: Sequence[str],
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, warehouse.path(table))
        self._key = list(key)
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._partition_by = list(partition_by)
        self._compact_after = compact_after

    @classmethod
    def find(cls, warehouse: Warehouse, table: str) -> Self | None:
        """Open a table from the metadata saved on its first write, or return ``None`` if there is no such keyed table."""
        folder = Folder(warehouse.spark, warehouse.path(table))
        return (
            cls(warehouse, table, **folder.read_json(_METADATA_FILE))
            if folder.has(_METADATA_FILE)
            else None
        )

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, or ``None`` if the table has never been written."""
        active_folders = self._live_folders()
        return _parse_batch_id(active_folders[-1]) if active_folders else None

    @property
    def next_batch(self) -> int:
        last_batch_id = self.last_batch
        return 0 if last_batch_id is None else last_batch_id + 1

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new snapshot and return its batch ID."""
        batch_id = self.next_batch
        self._write(rows.to(self._schema), batch_id, _FULL)
        return batch_id

    def merge(
        self, batch_id: int, rows: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Delete keys in ``touched`` with no new row."""
        active_folders = self._live_folders()
        if active_folders and batch_id <= _parse_batch_id(active_folders[-1]):
            return
        rows = rows.to(self._schema)
        changes = rows.withColumn("_removed", F.lit(False))
        if touched is not None:
            tombstones = touched.select(*self._key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if not active_folders:
            self._write(rows, batch_id, _FULL)
        elif len(active_folders) > self._compact_after:
            self._write(
                self._without(self.read(), changes).unionByName(rows), batch_id, _FULL
            )
        else:
            self._write(
                changes.withColumn("_batch", F.lit(batch_id).cast("bigint")),
                batch_id,
                _CHANGES,
            )

    def read(
        self, through: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of batch ``through``.

        ``keys``, a stored or checkpointed DataFrame, restricts the result to those keys. The filter runs before
        the deltas are applied, so changes to other keys are not shuffled.
        """
        paths = [f"{self._folder.path}/{name}" for name in self._live_folders(through)]
        snapshot = (
            self._spark.read.schema(self._schema)
            .parquet(*paths[:1])
            .select(*self._schema.names)
        )
        if keys is not None:
            snapshot = self._within(snapshot, keys)
        if len(paths) < 2:
            return snapshot
        change_schema = f"{self._schema.toDDL()}, _removed boolean, _batch bigint"
        changes = self._spark.read.schema(change_schema).parquet(*paths[1:])
        if keys is not None:
            changes = checkpointed(self._within(changes, keys))
        upserts = changes.where(~F.col("_removed"))
        if len(paths) > 2:
            latest_batches = changes.groupBy(*self._key).agg(
                F.max("_batch").alias("_newest")
            )
            upserts = lookup_join(
                upserts, latest_batches, self._key, "inner", null_safe=True
            ).where("_batch = _newest")
        return self._without(snapshot, changes).unionByName(
            upserts.select(*snapshot.columns)
        )

    def keys_merged_after(self, batch_id: int) -> DataFrame | None:
        """Return the keys changed after ``batch_id``, including duplicates.

        Return ``None`` if a later snapshot makes it impossible to tell which keys changed.
        """
        paths = self._paths_after(batch_id)
        if any(path.endswith(_FULL) for path in paths):
            return None
        return self._spark.read.schema(self._schema).parquet(*paths).select(*self._key)

    def rows_merged_after(self, batch_id: int) -> DataFrame:
        """Return the rows in batches after ``batch_id``, including superseded rows. Earlier batches are not read."""
        reader = self._spark.read.schema(f"{self._schema.toDDL()}, _removed boolean")
        return (
            reader.parquet(*self._paths_after(batch_id))
            .where("_removed IS NOT TRUE")
            .select(*self._schema.names)
        )

    def as_sql(self) -> str:
        """Return a subquery over the table's files that selects the rows as of this call, for use in a view."""
        columns = ", ".join(self._schema.names)
        snapshot, *deltas = (
            f"parquet.`{self._folder.path}/{name}`" for name in self._live_folders()
        )
        query = f"(SELECT {columns} FROM {snapshot})"
        join_condition = " AND ".join(f"o.{name} <=> n.{name}" for name in self._key)
        for delta in deltas:
            upserts = f"SELECT {columns} FROM {delta} WHERE NOT _removed"
            query = f"(SELECT * FROM {query} o ANTI JOIN {delta} n ON {join_condition} UNION ALL {upserts})"
        return query

    def _declare(self) -> None:
        if not self._folder.has(_METADATA_FILE):
            metadata = {
                "key": self._key,
                "schema": self._schema.toDDL(),
                "partition_by": self._partition_by,
            }
            self._folder.write_json(_METADATA_FILE, metadata)

    def _within(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(
            rows, keys.select(*self._key), self._key, "semi", null_safe=True
        )

    def _without(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return lookup_join(
            rows,
            changes.select(*self._key).distinct(),
            self._key,
            "anti",
            null_safe=True,
        )

    def _write(self, rows: DataFrame, batch_id: int, batch_type: str) -> None:
        self._declare()
        partition_cols = self._partition_by if batch_type == _FULL else []
        writer = (
            rows.hint("rebalance", *partition_cols) if partition_cols else rows
        ).write.partitionBy(partition_cols)
        writer = writer.options(partitionOverwriteMode="static").option(
            _SUCCESS_MARKER_KEY, True
        )
        writer.parquet(
            f"{self._folder.path}/{batch_id:020d}-{batch_type}", mode="overwrite"
        )

    def _paths_after(self, batch_id: int) -> list[str]:
        return [
            f"{self._folder.path}/{name}"
            for name in self._live_folders()
            if _parse_batch_id(name) > batch_id
        ]

    def _live_folders(self, through: int | None = None) -> list[str]:
        """List the folders of the latest committed snapshot and the committed deltas after it, oldest first."""
        active_folders: list[str] = []
        for name in reversed(self._folder.subfolders()):
            is_candidate = name.endswith((_FULL, _CHANGES)) and (
                through is None or _parse_batch_id(name) <= through
            )
            if is_candidate and self._folder.has(f"{name}/_SUCCESS"):
                active_folders.insert(0, name)
                if name.endswith(_FULL):
                    break
        return active_folders


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
