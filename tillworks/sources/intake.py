"""Per-file watermarks for incremental ingestion of growing input tables."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import instant
from tillworks.operators.skew import lookup_join
from tillworks.scratch import checkpointed
from tillworks.sources.tables import empty_dataframe, read_table, table_path
from tillworks.sources.warehouse import Warehouse

_FILE = ["_table", "_file", "_size", "_modified"]
_SCHEMA = "_table string, _file string, _size bigint, _modified bigint, _taken_through timestamp_ntz"


class FileWatermarks:
    """Tracks, for each input file, the timestamp up to which its rows have been ingested.

    A single global watermark is not enough, because a late-arriving file may contain rows with any timestamp. A
    rewritten file counts as one missing file and one new file. ``note`` holds the metadata that the job stored with
    its last :meth:`commit`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        data_dir: str,
        tables: Sequence[str],
        time_column: str,
    ) -> None:
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._time = F.col(time_column)
        self._journal = warehouse.journal(name)
        self._folder = f"{warehouse.root}/intake/{name}"
        state = self._journal.latest()
        self.note: Any = state and state["note"]
        watermarks = (
            self._stored(state["files"])
            if state
            else empty_dataframe(self._spark, _SCHEMA)
        )
        reader = self._spark.read.format("binaryFile")
        listings = [
            _with_file_identity(reader.load(table_path(data_dir, table)), table)
            for table in tables
        ]
        current_files = reduce(
            DataFrame.union,
            (df.select(*_FILE, F.lit(True).alias("_present")) for df in listings),
        )
        self._take_stock(checkpointed(current_files.join(watermarks, _FILE, "full")))

    def is_behind(self, cutoff: datetime = datetime.max) -> bool:
        """Return whether there may be unprocessed rows at or before ``cutoff``."""
        return any(
            state.first_new is not None or (state.taken or cutoff) < cutoff
            for state in self._tables.values()
        )

    def has_lost_files(self) -> bool:
        return any(state.lost for state in self._tables.values())

    def pending(self, table: str, cutoff: datetime = datetime.max) -> DataFrame:
        """Return the unprocessed rows at or before ``cutoff``, without opening fully ingested files."""
        df = read_table(self._spark, self._data_dir, table)
        state = self._tables.get(table)
        if state is None:
            return df.limit(0)
        with_metadata = _with_file_identity(df, table).where(
            self._time <= instant(cutoff)
        )
        is_recent = (
            F.lit(False)
            if state.first_new is None
            else F.col("_modified") >= state.first_new
        )
        candidates = with_metadata.where(is_recent)
        if (state.taken or cutoff) < cutoff:
            candidates = candidates.union(
                with_metadata.where(~is_recent & (self._time > instant(state.taken)))
            )
        is_pending = F.coalesce(self._time > F.col("_taken_through"), F.lit(True))
        return (
            lookup_join(candidates, self._files, _FILE, "inner")
            .where(is_pending)
            .select(*df.columns)
        )

    def commit(
        self, cutoff: datetime = datetime.max, note: Any = None, afresh: bool = False
    ) -> None:
        """Advance every file's watermark to at least ``cutoff``, or reset it to ``cutoff`` if ``afresh`` is set."""
        watermark = (
            instant(cutoff) if afresh else F.greatest("_taken_through", instant(cutoff))
        )
        snapshot_id = uuid.uuid4().hex
        watermarks = self._files.where("_present").select(
            *_FILE, watermark.alias("_taken_through")
        )
        watermarks.write.parquet(f"{self._folder}/{snapshot_id}")
        self._journal.append({"files": snapshot_id, "note": note})
        self.note = note
        self._take_stock(self._stored(snapshot_id).withColumn("_present", F.lit(True)))

    def _stored(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._folder}/{name}")

    def _take_stock(self, files: DataFrame) -> None:
        table_stats = files.groupBy("_table").agg(
            F.expr("min(if(_taken_through IS NULL, _modified, NULL)) AS first_new"),
            F.expr("min(if(_present, _taken_through, NULL)) AS taken"),
            F.expr("count_if(_present IS NULL) AS lost"),
        )
        self._files, self._tables = files, {
            row["_table"]: row for row in table_stats.collect()
        }


def _with_file_identity(df: DataFrame, table: str) -> DataFrame:
    modified_at = F.unix_micros("_metadata.file_modification_time")
    key_columns = [
        F.lit(table),
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size"),
        modified_at,
    ]
    return df.select(
        "*", *(column.alias(name) for name, column in zip(_FILE, key_columns))
    )
