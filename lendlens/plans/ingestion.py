"""Load the raw tables, ingest bureau files, and incrementally update loans and features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlens.concurrency import run_concurrently
from lendlens.functions.reshape import union_all
from lendlens.operators.history import join_rollups, bureau_rollup
from lendlens.operators.loan_updates import (
    to_loan_reports,
    upsert_reports,
    refresh_bureau_features,
)
from lendlens.operators.profiling import COLUMN_ID, audit_columns
from lendlens.operators.scoping import KeyScope
from lendlens.sources import deliveries
from lendlens.sources.deliveries import LINE_ID
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_FILES,
    BUREAU_LOAN_ID,
    RAW_TABLES,
)
from lendlens.sources.scratch import checkpoint, new_scratch_path
from lendlens.sources.stores import BatchLog, KeyedTable
from lendlens.sources.tables import read_table, read_tables


def load_raw_tables(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Copy the raw tables into a new data folder as typed Parquet, so that CSV is parsed only once.

    Returns control totals of every column as stored, to reconcile with the source.
    """
    write_tasks = [
        partial(table.write.parquet, f"{target_dir}/{name}.parquet")
        for name, table in read_tables(spark, data_dir, RAW_TABLES).items()
    ]
    run_concurrently(spark, write_tasks)
    audit = audit_columns(read_tables(spark, target_dir, RAW_TABLES))
    return audit.select(
        *COLUMN_ID, "data_type", "n_rows", "n_null", "n_distinct", "total"
    )


class BureauStore:
    """Storage for the current bureau loans, their features, and a log of all ingested lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.loans = KeyedTable(spark, f"{root}/loans", BUREAU_LOAN_ID)
        self.features = KeyedTable(spark, f"{root}/features", APPLICANT_ID)
        self.reports = BatchLog(spark, f"{root}/reports", "intake")
        self.quarantine = BatchLog(spark, f"{root}/quarantine", "intake")
        self.applied_files = BatchLog(spark, f"{root}/applied_files", "intake")

    def start_loans(self, data_dir: str) -> None:
        """Initialize the loan table from the raw bureau table if it does not exist."""
        if not self.loans.exists():
            self.loans.replace(
                to_loan_reports(read_table(self.spark, data_dir, BUREAU))
            )

    def start_features(self, data_dir: str) -> None:
        """Initialize the applicant feature table from the stored loans if it does not exist."""
        if not self.features.exists():
            applicants = read_table(self.spark, data_dir, APPLICATION_TRAIN).select(
                APPLICANT_ID
            )
            balances = read_table(self.spark, data_dir, BUREAU_BALANCE)
            self.features.replace(
                join_rollups(applicants, bureau_rollup(self.loans.read(), balances))
            )

    def refresh_features(self, data_dir: str, reports: DataFrame) -> DataFrame:
        """Update the features before ``reports`` are merged; return the affected applicants."""
        balances = read_table(self.spark, data_dir, BUREAU_BALANCE)
        return refresh_bureau_features(
            self.features, self.loans.read(), balances, reports
        )

    def take_in(self, files: DataFrame, batch_id: str) -> DataFrame:
        """Ingest files under ``batch_id``, quarantine rejected lines and return accepted ones."""
        parsed = checkpoint(deliveries.parse_deliveries(files))
        self.quarantine.write(batch_id, deliveries.get_rejected_lines(parsed))
        return self.reports.write(batch_id, deliveries.get_accepted_reports(parsed))


def merge_deliveries(store: BureauStore, data_dir: str) -> DataFrame | None:
    """Upsert unprocessed files into the loan table, initializing it from the raw loans if needed.

    If the store has features, refresh them and return the affected applicants. Files are
    marked as applied last, so an interrupted run is retried under the same batch ID. Every step
    is idempotent.
    """
    store.start_loans(data_dir)
    files = read_table(store.spark, data_dir, BUREAU_FILES)
    if n_completed_batches := store.applied_files.n_batches():
        pending_ids = files.select("file_id").join(
            store.applied_files.read_all(), "file_id", "anti"
        )
        files = KeyScope(checkpoint(pending_ids), "file_id").restrict(files)
    batch_id = f"run_{n_completed_batches:06d}"
    reports = store.take_in(files, batch_id)
    affected_ids = (
        store.refresh_features(data_dir, reports) if store.features.exists() else None
    )
    upsert_reports(store.loans, reports)
    store.applied_files.write(batch_id, files.select("file_id", "file_name"))
    return affected_ids


def apply_deliveries(store: BureauStore, data_dir: str) -> DataFrame:
    """Update the stored loans and training applicants' features; return the affected applicants."""
    store.start_loans(data_dir)
    store.start_features(data_dir)
    return merge_deliveries(store, data_dir)


def _ingest_all_files(store: BureauStore, data_dir: str) -> DataFrame:
    return store.take_in(read_table(store.spark, data_dir, BUREAU_FILES), "all")


def bureau_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files and return each line, typed if accepted or with its reject reason."""
    store = BureauStore(spark, new_scratch_path(spark, "bureau"))
    lines = union_all([_ingest_all_files(store, data_dir), store.quarantine.read_all()])
    return lines.select(*LINE_ID, "reject_reason", *BUREAU.columns)


def latest_file_scan(
    spark: SparkSession, data_dir: str, prefix: str = "bureau_"
) -> DataFrame:
    """Return the accepted lines of the delivered file with the latest version in its name."""
    files = read_table(spark, data_dir, BUREAU_FILES)
    file_id, file_name = deliveries.get_latest_file(files, prefix)
    parsed = deliveries.parse_deliveries(files.filter(col("file_id") == file_id))
    return deliveries.get_accepted_reports(checkpoint(parsed)).select(
        "file_id", lit(file_name).alias("file_name"), "line_no", *BUREAU.columns
    )


def bureau_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the loan table and return the latest report for each loan."""
    store = BureauStore(spark, new_scratch_path(spark, "bureau"))
    store.start_loans(data_dir)
    upsert_reports(store.loans, _ingest_all_files(store, data_dir))
    return store.loans.read()


def bureau_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries and return the bureau features, with affected rows flagged ``touched``."""
    store = BureauStore(spark, new_scratch_path(spark, "bureau"))
    affected_ids = apply_deliveries(store, data_dir).withColumn("touched", lit(True))
    return (
        store.features.read()
        .join(affected_ids, APPLICANT_ID, "left")
        .fillna({"touched": False})
    )
