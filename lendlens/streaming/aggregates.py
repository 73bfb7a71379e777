"""Incrementally update per-loan and per-applicant aggregates as history rows arrive.

The streams run the same aggregations as the batch jobs. They set no watermark because late data
must always be included, and their state is only a few numbers per key. Each micro-batch upserts
only the keys that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.balances import summarize_balances
from lendlens.operators.history import payment_rollup
from lendlens.sources.schemas import (
    APPLICANT_ID,
    BUREAU_BALANCE,
    BUREAU_LOAN_ID,
    INSTALLMENTS_PAYMENTS,
)
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.stores import KeyedTable
from lendlens.sources.tables import stream_table
from lendlens.streaming.runner import StreamJob


def _build_upsert_job(summary: DataFrame, root: str, key: str) -> StreamJob:
    table = KeyedTable(summary.sparkSession, f"{root}/summary", key)
    return StreamJob(
        root, summary, lambda updates, _: table.upsert(updates), table.read
    )


def balance_summary_job(
    spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None
) -> StreamJob:
    balances = stream_table(
        spark, data_dir, BUREAU_BALANCE, files_per_batch, codes=["status"]
    )
    return _build_upsert_job(summarize_balances(balances), root, BUREAU_LOAN_ID)


def payment_features_job(
    spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None
) -> StreamJob:
    payments = stream_table(spark, data_dir, INSTALLMENTS_PAYMENTS, files_per_batch)
    return _build_upsert_job(payment_rollup(payments), root, APPLICANT_ID)


def stream_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all balances and return each bureau loan's latest status and months past due."""
    return balance_summary_job(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return each applicant's payment delay and underpayment rate."""
    return payment_features_job(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).catch_up()
