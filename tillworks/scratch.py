"""Materialize intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: all its executors see the same temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not shared_dir and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tillworks-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so it can be reused without recomputation."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics and allows column pruning.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
