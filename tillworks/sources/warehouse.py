"""The warehouse: three layers of Parquet tables under one root folder, registered in Spark's catalog."""

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.descriptions import TableDescription
from tillworks.functions.text import sql_string_literal
from tillworks.schemas import DATASETS, SOURCE_FILE, TYPED_ORDERS, Dataset
from tillworks.scratch import scratch_path
from tillworks.sources.files import Folder, VersionedState

LAYERS = ("raw", "staging", "marts")
_LAYOUT_FILE = "_layout.json"
_RAW_TABLES = {f"raw.{dataset.table}": dataset for dataset in (*DATASETS, TYPED_ORDERS)}


class Warehouse:
    """Opens the warehouse at ``root``, creating its layers if they do not exist.

    Tables are addressed as ``layer.table``, stored in ``<root>/<layer>/<table>.parquet``, and exposed to SQL as
    ``<name>_<layer>.<table>``. The files are the source of truth: a session without a metastore re-registers each
    table on first use. The number of ``buckets`` for raw tables defaults to the number of cores and is fixed
    when the warehouse is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "retail",
        buckets: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name consists of lower-case letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        folder = Folder(spark, root)
        self.root = folder.path
        for layer in LAYERS:
            self._create_layer(layer)
        if not folder.has(_LAYOUT_FILE):
            folder.write_json(
                _LAYOUT_FILE,
                {"buckets": buckets or spark.sparkContext.defaultParallelism},
            )
        self.buckets: int = folder.read_json(_LAYOUT_FILE)["buckets"]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the checkpoint folder, for runs that do not specify a target."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}"
        )

    def _create_layer(self, layer: str) -> None:
        database = f"{self.name}_{layer}"
        location = f"{self.root}/{layer}"
        quoted_location = sql_string_literal(location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {quoted_location} LOCATION {quoted_location}"
        )
        if self.spark.catalog.getDatabase(database).description != location:
            raise ValueError(
                f"database {database} belongs to another folder; give this warehouse another name"
            )

    def sql_name(self, table: str) -> str:
        return f"{self.name}_{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}.parquet"

    def create_raw_table(self, dataset: Dataset, traced: bool = False) -> str:
        """Create the raw table for ``dataset`` if it does not exist, and return its SQL name.

        Loads store the source file of every row. If the table's schema omits that column, ``traced`` returns a
        companion table over the same files that exposes it.
        """
        path = self.path(f"raw.{dataset.table}")
        name = self.sql_name(f"raw.{dataset.table}")
        schema = dataset.schema
        bucket_clause = ""
        if traced and not dataset.keeps_source_file:
            name = f"{name}_traced"
            schema = f"{schema}, {SOURCE_FILE} string"
        if dataset.distribute_by:
            bucket_clause = f"CLUSTERED BY ({dataset.distribute_by}) SORTED BY ({dataset.sort_by}) INTO {self.buckets} BUCKETS"
        Folder(self.spark, path).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {bucket_clause} LOCATION {sql_string_literal(path)}"
        )
        return name

    def raw(self, dataset: Dataset, traced: bool = False) -> DataFrame:
        """Refresh a raw table and return its current rows."""
        name = self.create_raw_table(dataset, traced)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def reload(self, dataset: Dataset, rows: DataFrame) -> None:
        """Overwrite all rows of a raw table, preserving its table definition."""
        name = self.create_raw_table(dataset, traced=SOURCE_FILE in rows.columns)
        if dataset.distribute_by:
            # One writer per bucket keeps the file count low; unlike repartition, rebalance splits skewed buckets.
            rows = rows.hint("rebalance", self.buckets, dataset.distribute_by)
        rows.select(*self.spark.table(name).columns).write.insertInto(
            name, overwrite=True
        )
        self.spark.catalog.refreshTable(self.create_raw_table(dataset))

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return the stored rows."""
        writer = (
            rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else rows.write
        )
        writer = writer.options(path=self.path(table), partitionOverwriteMode="static")
        writer.saveAsTable(self.sql_name(table), format="parquet", mode="overwrite")
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        rows.write.parquet(self.path(table), mode="append")
        self.point(table, self.path(table), rows.schema.toDDL())

    def replace_partitions(
        self, table: str, rows: DataFrame, column: str, values: Iterable[object]
    ) -> DataFrame:
        """Overwrite the partitions listed in ``values``, truncating those that have no data in ``rows``."""
        writer = rows.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), mode="overwrite", partitionBy=column)
        written_partitions = {
            row[column] for row in rows.select(column).distinct().collect()
        }
        for value in set(values) - written_partitions:
            rows.drop(column).limit(0).write.parquet(
                f"{self.path(table)}/{column}={value}", mode="overwrite"
            )
        self._register(table)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read a stored table or view."""
        if table in _RAW_TABLES:
            return self.raw(_RAW_TABLES[table])
        if not self.spark.catalog.tableExists(self.sql_name(table)):
            self._register(table)
        return self.spark.table(self.sql_name(table))

    def _register(self, table: str) -> None:
        """Register a table's files in the catalog and recover any partitions."""
        name = self.sql_name(table)
        folder = Folder(self.spark, self.path(table))
        if not folder.has(""):
            raise FileNotFoundError(
                f"the warehouse at {self.root} stores no table {table}"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {sql_string_literal(folder.path)}"
        )
        if any("=" in entry for entry in folder.subfolders()):
            self.spark.catalog.recoverPartitions(name)

    def point(
        self,
        table: str,
        path: str,
        schema: str,
        description: TableDescription | None = None,
        using: str = "parquet",
    ) -> str:
        """Set the location of external ``table`` to ``path`` in one step, without copying data; return its SQL name."""
        name = self.sql_name(table)
        target_schema = StructType.fromDDL(schema)
        for field in target_schema:
            field.metadata = (
                {"comment": description.columns[field.name]}
                if description and field.name in description.columns
                else {}
            )
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == target_schema:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string_literal(path)}"
                )
                return name
            # A schema change requires recreating the table. It is external, so dropping it keeps the files.
            self.spark.sql(f"DROP TABLE {name}")
        comment = (
            f"COMMENT {sql_string_literal(description.table)}" if description else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({target_schema.toDDL()}) USING {using} {comment} LOCATION {sql_string_literal(path)}"
        )
        return name

    def publish_view(
        self, view: str, query: str, description: TableDescription | None = None
    ) -> None:
        """Create or replace a view over stored tables. ``description`` must list all of its columns, in order."""
        comment_clauses = ""
        if description:
            columns = ", ".join(
                f"{name} COMMENT {sql_string_literal(comment)}"
                for name, comment in description.columns.items()
            )
            comment_clauses = (
                f"({columns}) COMMENT {sql_string_literal(description.table)}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(view)} {comment_clauses} AS {query}"
        )

    def journal(self, name: str) -> VersionedState:
        """Return the versioned state store for a setting or a job's progress."""
        return VersionedState(self.spark, f"{self.root}/journals/{name}")
