"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CHECKPOINT_CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="lendlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for a job without its own store.

    If Spark's checkpoint cleanup is enabled, the path is deleted when the application exits.
    """
    parent = ensure_checkpoint_dir(spark)
    if spark.conf.get(CHECKPOINT_CLEANUP_SETTING, "false").lower() == "true":
        parent = FileSystem(spark, parent).create_temporary_folder(parent)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage to avoid recomputing it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
