"""File-level lineage from source files through the data lake to the raw tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.ingest.landing import checksum, land_delivery
from tillworks.ingest.loading import (
    MAX_REJECTS_PER_FILE,
    compute_control_totals,
    load_all,
)
from tillworks.ingest.records import read_known_records
from tillworks.schemas import FILE_KEY
from tillworks.sources.lake import Lake
from tillworks.sources.tables import table_path
from tillworks.sources.warehouse import Warehouse

TRACE_TABLE = "raw.file_lineage"

log = logging.getLogger(__name__)


def build_file_lineage(
    files: DataFrame, landed_records: DataFrame, control_totals: DataFrame
) -> DataFrame:
    """Build one lineage row per delivered file from its landed records and the control totals of its load."""
    landed_checksums = landed_records.groupBy(*FILE_KEY).agg(
        checksum().alias("landed_checksum")
    )
    joined = files.join(landed_checksums, FILE_KEY, "left").join(
        control_totals, FILE_KEY, "left"
    )
    return joined.fillna(0, ["loaded_rows", "bad_records"]).select(
        *FILE_KEY,
        F.coalesce(
            "error", F.when(F.col("status") == "failed", "over_budget"), F.lit("loaded")
        ).alias("outcome"),
        "landed_path",
        "uploaded_at",
        "landed_checksum",
        F.col("row_count").alias("source_records"),
        "loaded_rows",
        F.col("bad_records").alias("rejected_records"),
        (F.col("row_count") - F.col("loaded_rows") - F.col("bad_records")).alias(
            "withheld_records"
        ),
        F.when(
            F.isnotnull("landed_path"), F.equal_null("checksum", "landed_checksum")
        ).alias("intact"),
        "write_error",
    )


def file_lineage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    uploaded_at: datetime = AS_OF,
    budget: int = MAX_REJECTS_PER_FILE,
) -> DataFrame:
    """Land and load the source files, and count their loaded, rejected and withheld records.

    Returns one row per file with its lake path and the checksum of the data read back from that path. The
    ``raw.file_lineage`` table also stores whether the checksum matches the source (``intact``) and any write error.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_path = table_path(data_dir, "csv_records")
    files = land_delivery(
        read_known_records(spark, data_dir),
        warehouse,
        source_path,
        "file_lineage",
        uploaded_at,
    )
    lake = Lake(spark, warehouse.root)
    landed_records = lake.records(lake.last_delivery())
    load_all(landed_records, warehouse, uploaded_at, budget)
    lineage = warehouse.replace(
        TRACE_TABLE,
        build_file_lineage(
            files,
            landed_records,
            compute_control_totals(landed_records, warehouse, budget),
        ),
    )
    if mismatch_count := lineage.where(~F.col("intact")).count():
        log.error(
            "%d landed files differ from their source, see %s",
            mismatch_count,
            TRACE_TABLE,
        )
    return lineage.drop("intact", "write_error")
