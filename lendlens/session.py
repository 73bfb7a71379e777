"""SparkSession setup with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them, and scratch directories on shutdown.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression is slow on 120-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per loan or applicant, too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# HotSpot does not JIT-compile methods above this bytecode size, so they are interpreted per row.
_MAX_COMPILED_BYTES = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``.

    The settings only affect performance: the library gives the same results on any session.
    """
    builder = SparkSession.builder.appName("lendlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for JIT compilation.

    Encoding about 80 features can exceed that size. A limit already set on the session is kept.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, _MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)
