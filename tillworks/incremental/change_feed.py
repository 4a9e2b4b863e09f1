"""Change data capture (CDC) for orders: upsert the change feed into an orders table and build a status history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import normalize_code, has_text
from tillworks.functions.times import instant
from tillworks.operators.latest import max_row_per_key
from tillworks.operators.ordered import next_value, running_total, scan_groups
from tillworks.schemas import LOADED_AT, ORDERS, TABLE_SCHEMAS
from tillworks.scratch import checkpointed, written
from tillworks.sources.intake import FileWatermarks
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import find_hot_ids

MERGED_TABLE = "raw.merged_orders"
KEYLESS_TABLE = "raw.keyless_changes"
HISTORY_TABLE = "staging.order_status_history"


def is_delete() -> Column:
    return F.col("change_type") == "D"


def status_after_change() -> Column:
    """Return the order's status after the change is applied."""
    return F.when(is_delete(), "DELETED").otherwise(normalize_code("order_status"))


def filter_keyed_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-blank ``order_id`` and trim the id."""
    return changes.where(has_text("order_id")).withColumn(
        "order_id", F.trim("order_id")
    )


class MergedOrders:
    """An orders table initialized from the orders export and updated from the change feed.

    The latest version of each order is retained, and deleted orders are kept as tombstones. The result is therefore
    independent of batching, arrival order and replays, and a stale change cannot restore a deleted order.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = f"{ORDERS.data_schema}, version_at timestamp_ntz, change_id bigint, deleted boolean, spelling string"
        self._warehouse = warehouse
        self._table = KeyedTable(warehouse, MERGED_TABLE, ["order_id"], schema)
        self.keyless = KeyedTable(
            warehouse, KEYLESS_TABLE, ["change_id"], TABLE_SCHEMAS["order_changes"]
        )

    @property
    def last_batch(self) -> int | None:
        return self._table.last_batch

    def catch_up(
        self, data_dir: str, received_by: datetime = datetime.max, batches: int = 1
    ) -> None:
        """Merge unprocessed exported orders, then unprocessed changes received up to ``received_by``."""
        exports = FileWatermarks(
            self._warehouse,
            f"{MERGED_TABLE}.exports",
            data_dir,
            ["raw_orders"],
            LOADED_AT,
        )
        if exports.is_behind() or self._table.last_batch is None:
            self.merge_export(exports.pending("raw_orders"))
            exports.commit()
        feed = FileWatermarks(
            self._warehouse,
            f"{MERGED_TABLE}.feed",
            data_dir,
            ["order_changes"],
            "received_at",
        )
        if feed.is_behind(received_by):
            self.merge_changes(
                written(feed.pending("order_changes", received_by)), batches
            )
            feed.commit(received_by)

    def merge_export(self, raw_orders: DataFrame) -> None:
        """Upsert exported rows, using their load time as the version timestamp."""
        metadata = {
            "version_at": F.col(LOADED_AT),
            "change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        self._offer(raw_orders.withColumns(metadata))

    def merge_changes(self, changes: DataFrame, batches: int) -> None:
        """Upsert ``changes`` in ``batches`` equal ``received_at`` intervals, quarantining rows with no order id."""
        if batches < 1:
            raise ValueError(f"batches must be positive, got {batches}")
        received = F.col("received_at")
        is_keyless = ~has_text("order_id")
        start, end, keyless_count = changes.agg(
            F.min(received), F.max(received), F.count_if(is_keyless)
        ).first()
        if end is None:
            return
        if keyless_count:
            self.keyless.merge(
                self.keyless.next_batch, changes.where(is_keyless).distinct()
            )
        pending = changes.withColumns(
            {"version_at": F.col("changed_at"), "deleted": is_delete()}
        )
        for batch_end in sorted(
            {end - (end - start) * i / batches for i in range(batches)}
        ):
            self._offer(pending.where(received <= instant(batch_end)))
            pending = pending.where(received > instant(batch_end))

    def ids_changed_after(self, batch: int) -> DataFrame | None:
        """Return the order ids inserted, updated or deleted after ``batch``, or ``None`` if no longer available."""
        return self._table.keys_merged_after(batch)

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the current non-deleted orders, optionally filtered to the ``order_id`` values in ``ids``."""
        return (
            self._table.read(keys=ids)
            .where(~F.col("deleted"))
            .drop("deleted", "spelling")
        )

    def as_raw(self, ids: DataFrame | None = None) -> DataFrame:
        """Return :meth:`read` with the schema that staging expects."""
        return self.read(ids).withColumnRenamed("version_at", LOADED_AT)

    def as_raw_after(self, batch: int) -> DataFrame:
        """Return :meth:`as_raw` for :meth:`ids_changed_after`. Batches hold full rows, so only later ones are read."""
        latest = _get_latest_versions(self._table.rows_merged_after(batch))
        return (
            latest.where(~F.col("deleted"))
            .drop("deleted", "spelling")
            .withColumnRenamed("version_at", LOADED_AT)
        )

    def as_raw_sql(self) -> str:
        """Return :meth:`as_raw` as a SQL subquery."""
        return f"(SELECT *, version_at AS {LOADED_AT} FROM {self._table.as_sql()} WHERE NOT deleted)"

    def _offer(self, versions: DataFrame) -> None:
        id_columns = {"order_id": F.trim("order_id"), "spelling": F.col("order_id")}
        keyed = versions.where(has_text("order_id")).withColumns(id_columns)
        latest = _get_latest_versions(
            keyed.select(
                *ORDERS.columns, "version_at", "change_id", "deleted", "spelling"
            )
        )
        if self._table.last_batch is not None:
            incoming = checkpointed(latest)
            existing = self._table.read(keys=incoming).withColumn("stored", F.lit(True))
            # Write only new or superseding versions, so stale and duplicate changes add no merge work on read.
            merged = _get_latest_versions(
                incoming.withColumn("stored", F.lit(False)).unionByName(existing)
            )
            latest = merged.where(~F.col("stored")).drop("stored")
        self._table.merge(self._table.next_batch, latest)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order.

    On equal timestamps, an exported row takes precedence over a change. Ties within an export are broken by the
    raw column values.
    """
    flagged = versions.withColumn("exported", F.isnull("change_id"))
    return max_row_per_key(
        flagged, ["order_id"], ["version_at", "exported", "change_id", "spelling"]
    ).drop("exported")


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing each order's consecutive equal statuses into one validity interval."""
    hot_ids = find_hot_ids(changes, "order_id")
    order_by = ["changed_at", "change_id"]
    events = (
        filter_keyed_changes(changes)
        .select("order_id", *order_by, status_after_change().alias("order_status"))
        .distinct()
    )
    events = events.withColumn("step", F.struct("order_status", "changed_at"))
    with_next = scan_groups(
        events, ["order_id"], order_by, {"next": next_value("step")}, hot_ids
    )
    ends_run = F.col("next").isNull() | ~F.col("next.order_status").eqNullSafe(
        F.col("order_status")
    )
    flagged = with_next.select(
        "order_id",
        "order_status",
        *order_by,
        ends_run.cast("int").alias("ends_run"),
        F.when(ends_run, F.col("next.changed_at")).alias("valid_to"),
    )
    numbered = scan_groups(
        flagged,
        ["order_id"],
        order_by,
        {"runs_ended": running_total(F.col("ends_run"))},
        hot_ids,
    )
    version_no = F.col("runs_ended") - F.col("ends_run") + 1
    return numbered.groupBy(
        "order_id", version_no.alias("version_no"), "order_status"
    ).agg(
        F.min("changed_at").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.max("valid_to").isNull().alias("is_current"),
        F.count("*").alias("changes"),
    )


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the change feed into the stored orders table, replacing the daily full reload.

    The table is initialized from the raw orders. Each order then reflects its latest change, regardless of arrival
    order; a rerun processes only new files. Returns one row per non-deleted order.
    """
    orders = MergedOrders(warehouse or Warehouse.scratch(spark))
    orders.catch_up(data_dir, batches=batches)
    return orders.read()


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each order's status history with validity intervals (SCD Type 2).

    Returns one numbered version per run of consecutive equal statuses in the change feed. The current version has
    a null ``valid_to``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        HISTORY_TABLE,
        build_status_history(read_table(spark, data_dir, "order_changes")),
    )
