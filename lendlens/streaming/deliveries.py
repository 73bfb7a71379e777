"""Upsert bureau files into the stored loan table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.loan_updates import upsert_reports
from lendlens.plans.ingestion import BureauStore
from lendlens.sources.schemas import BUREAU_FILES
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.tables import stream_batches
from lendlens.streaming.runner import StreamJob


def bureau_upsert_job(
    spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that upserts incoming bureau reports into the loan table.

    The stored table serves as the stream's state, so stale or replayed reports are ignored.
    If the store also has features, they are kept in sync with the loans.
    """
    store = BureauStore(spark, root)
    store.start_loans(data_dir)
    has_features = store.features.exists()
    file_stream, read_batch = stream_batches(
        spark, data_dir, BUREAU_FILES, files_per_batch
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        reports = store.take_in(read_batch(batch_df), batch_name)
        if has_features:
            store.refresh_features(data_dir, reports)
        upsert_reports(store.loans, reports)

    return StreamJob(root, file_stream, write_batch, store.loans.read)


def stream_bureau_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered files and return the latest report for each bureau loan."""
    return bureau_upsert_job(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).catch_up()
