"""The landing zone: CSV files stored byte for byte, one folder per dataset."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.schemas import DATASET_NAMES, RECORD_SCHEMA
from tillworks.session import concurrently
from tillworks.sources.files import Folder, VersionedState
from tillworks.sources.tables import empty_dataframe

PART_METADATA_PATH = "_notes/parts"
PART_SCHEMA = "file string, part bigint"
PART_METADATA_SCHEMA = (
    f"{PART_SCHEMA}, file_name string, spans array<struct<first: int, lines: int>>"
)

_PART_KEY = ["file", "part"]
_LANDED_MARKER = "_LANDED"
_RUNNING_WINDOW_SQL = "OVER (PARTITION BY file, section ORDER BY place, record_no ROWS UNBOUNDED PRECEDING)"


class Lake:
    """Stores landed files under ``<root>/landed/<dataset>/file=<name>/part=<first record number>/``.

    Each file is split into parts that reproduce it when concatenated in order. A part has at most ``part_records``
    records and exceeds ``part_bytes`` by at most its last record, so even very large files are written and read in
    parallel with little memory. A sidecar table holds metadata for the parts that need it: the original name of a
    file whose name was sanitized, and each record's line span in parts with multiline records. Readers therefore
    never have to infer record boundaries, and an unbalanced quote cannot corrupt subsequent records.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        part_records: int = 50_000,
        part_bytes: int = 8 << 20,
    ) -> None:
        self._spark = spark
        self._root = f"{root}/landed"
        self._deliveries = VersionedState(spark, f"{self._root}/_deliveries")
        self._part_records = part_records
        self._part_bytes = part_bytes

    def folder(self, dataset: str) -> Folder:
        return Folder(self._spark, f"{self._root}/{dataset}")

    def file_path(self) -> Column:
        """Return the folder path for each row's ``dataset`` and ``file_name``."""
        return F.concat(
            F.lit(f"{self._root}/"), "dataset", F.lit("/file="), _folder_name()
        )

    def has(self, dataset: str) -> bool:
        """Return whether ``dataset`` has been fully landed."""
        return self.folder(dataset).has(_LANDED_MARKER)

    def record_delivery(self, digests: Mapping[str, int]) -> None:
        """Record the datasets landed by the latest delivery, each with a digest of its files."""
        self._deliveries.append(digests)

    def last_delivery(self) -> dict[str, int | None]:
        """Return the digests from the last :meth:`record_delivery`, or else map every landed dataset to ``None``."""
        digests = self._deliveries.latest()
        return (
            dict.fromkeys(filter(self.has, DATASET_NAMES))
            if digests is None
            else digests
        )

    def replace(self, dataset: str, records: DataFrame, plain: bool = False) -> None:
        """Overwrite the dataset with the files in ``records``.

        ``plain`` skips the metadata pass. Set it only if all file names are safe and no record contains a line feed.
        """
        folder = self.folder(dataset)
        parts = self._in_parts(records)
        sorted_parts = parts.sortWithinPartitions(*_PART_KEY, "place", "record_no")
        writer = sorted_parts.select(*_PART_KEY, "record_text").write.partitionBy(
            *_PART_KEY
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
            folder.path, compression="none"
        )
        if not plain:
            _build_part_metadata(parts).write.parquet(
                f"{folder.path}/{PART_METADATA_PATH}"
            )
        folder.mark(_LANDED_MARKER)

    def records(self, datasets: Iterable[str] = tuple(DATASET_NAMES)) -> DataFrame:
        """Read the landed records of ``datasets``, numbered within each file starting at 0 for the header.

        Each record includes its ``part``; filtering on that column prunes the other parts.
        """
        dataset_dfs = concurrently(
            self._spark, self._dataset_records, filter(self.has, datasets)
        )
        return reduce(
            DataFrame.unionByName,
            dataset_dfs,
            empty_dataframe(self._spark, f"{RECORD_SCHEMA}, part bigint"),
        )

    def size_bytes(self, dataset: str) -> int:
        """Return the total size of the dataset's files from file system metadata, without reading them."""
        if not self.has(dataset):
            return 0
        files = self._spark.read.option("recursiveFileLookup", True).load(
            self.folder(dataset).path, "binaryFile"
        )
        return files.agg(F.sum("length")).first()[0] or 0

    def _in_parts(self, records: DataFrame) -> DataFrame:
        """Split files into sections by record number, then split each section into parts by byte offset."""
        # The explode hides a constant file name from the optimizer; otherwise the writer could lose the sort order.
        file_col = F.explode(F.array(_folder_name())).alias("file")
        sectioned = records.select(
            "file_name", "record_no", "record_text", file_col
        ).selectExpr(
            "*",
            "abs(record_no) AS place",
            f"abs(record_no) div {self._part_records} AS section",
        )
        size = "(octet_length(record_text) + 1)"
        chunked = sectioned.selectExpr(
            "*",
            f"(sum({size}) {_RUNNING_WINDOW_SQL} - {size}) div {self._part_bytes} AS cut",
        )
        # The running max selects the current ``cut``; negating ``place`` selects that cut's first record number.
        return chunked.selectExpr(
            "*",
            f"-(max(named_struct('cut', cut, 'before', -place)) {_RUNNING_WINDOW_SQL}).before AS part",
        )

    def _dataset_records(self, dataset: str) -> DataFrame:
        folder = self.folder(dataset)
        parts = self._spark.read.schema(f"value string, {PART_SCHEMA}").text(
            folder.path, wholetext=True
        )
        if folder.has(PART_METADATA_PATH):
            metadata = self._spark.read.schema(PART_METADATA_SCHEMA).parquet(
                f"{folder.path}/{PART_METADATA_PATH}"
            )
        else:
            metadata = empty_dataframe(self._spark, PART_METADATA_SCHEMA)
        records = self._spark.sql(
            records_sql("{parts}", "{notes}"), parts=parts, notes=metadata
        )
        return records.select(F.lit(dataset).alias("dataset"), "*")


def records_sql(parts_relation: str, metadata_relation: str) -> str:
    """Build a subquery that splits parts into rows of ``file_name``, ``record_no``, ``record_text`` and ``part``."""
    # The single-element explode evaluates the split once per part instead of once per record.
    return rf"""(
        SELECT coalesce(file_name, file) AS file_name, part + index AS record_no, record_text, part
        FROM {parts_relation} LEFT JOIN {metadata_relation} USING (file, part)
        LATERAL VIEW explode(array(split(value, '\n'))) AS lines
        LATERAL VIEW posexplode(coalesce(
            transform(spans, span -> array_join(slice(lines, span.first, span.lines), '\n')),
            slice(lines, 1, size(lines) - 1)
        )) AS index, record_text
    )"""


def has_safe_file_name() -> Column:
    """Check whether ``file_name`` is safe to use as a folder name on any file system."""
    return F.col("file_name").rlike(r"^[\w.-]{1,200}+\z")


def _folder_name() -> Column:
    """Return ``file_name`` unchanged if it is safe; otherwise sanitize it and append a hash for uniqueness."""
    sanitized = F.substring(F.regexp_replace("file_name", r"[^\w.-]", "_"), 1, 100)
    return F.when(has_safe_file_name(), F.col("file_name")).otherwise(
        F.concat(sanitized, F.lit("~"), F.md5("file_name"))
    )


def _build_part_metadata(parts: DataFrame) -> DataFrame:
    """Return the file name and record line spans for each part with multiline records or an unsafe file name."""
    with_line_counts = parts.withColumn(
        "lines", F.regexp_count("record_text", F.lit("\n")) + 1
    )
    last_line = F.sum("lines").over(
        Window.partitionBy(*_PART_KEY, "section").orderBy("place", "record_no")
    )
    with_first_line = with_line_counts.withColumn(
        "first", (last_line - F.col("lines") + 1).cast("int")
    )
    spans = F.sort_array(F.collect_list(F.struct("first", "lines"))).alias("spans")
    per_part = with_first_line.groupBy(*_PART_KEY, "file_name", "section").agg(
        spans, F.max("lines").alias("longest")
    )
    return per_part.where((F.col("longest") > 1) | ~has_safe_file_name()).drop(
        "section", "longest"
    )
