"""Test that streaming results match the batch jobs regardless of micro-batching or restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendlens.plans import features_sql, ingestion_sql
from lendlens.plans.ingestion import BureauStore
from lendlens.streaming import aggregates, applications, deliveries
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import link_raw_tables, write_part_files


def run_interrupted_stream(spark, make_job, table_name, source_dir, work_dir):
    """Stream a table as three files, failing after the second is written and then restarting."""
    data_dir = link_raw_tables(source_dir, work_dir / "data", table_name)
    state_dir = str(work_dir / "state")
    source_table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    landing_dir = Path(data_dir, f"{table_name}.parquet")
    write_part_files(source_table, landing_dir, 3, only=range(2))
    job = make_job(spark, data_dir, state_dir, files_per_batch=1)
    written_batches = []

    def write_then_fail(batch_df, batch_name):
        job.write_batch(batch_df, batch_name)
        written_batches.append(batch_name)
        if len(written_batches) == 2:
            raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, write_batch=write_then_fail).catch_up()
    write_part_files(source_table, landing_dir, 3, only=range(2, 3))
    return make_job(spark, data_dir, state_dir).catch_up()


def test_balance_summaries_match_batch_after_restart(spark, tiny_dir, tmp_path):
    make_job = aggregates.balance_summary_job
    result_df = run_interrupted_stream(
        spark, make_job, "bureau_balance", tiny_dir, tmp_path
    )
    assert_matches_sql(result_df, features_sql.BUREAU_BALANCE_SUMMARY_SQL, tiny_dir)


def test_payment_features_match_batch_after_restart(spark, tiny_dir, tmp_path):
    make_job = aggregates.payment_features_job
    result_df = run_interrupted_stream(
        spark, make_job, "installments_payments", tiny_dir, tmp_path
    )
    assert_matches_sql(result_df, features_sql.PAYMENT_SUMMARY_SQL, tiny_dir)


def test_application_features_match_batch_after_restart(spark, tiny_dir, tmp_path):
    make_job = applications.application_features_job
    result_df = run_interrupted_stream(
        spark, make_job, "application_test", tiny_dir, tmp_path
    )
    assert_matches_sql(
        result_df.drop("batch"), f"FROM {features_sql.SCORING_MART}", tiny_dir
    )


def test_bureau_upserts_and_quarantine_match_batch_after_restart(
    spark, small_dir, tmp_path
):
    make_job = deliveries.bureau_upsert_job
    result_df = run_interrupted_stream(
        spark, make_job, "bureau_files", small_dir, tmp_path
    )
    assert_matches_sql(result_df, ingestion_sql.BUREAU_UPSERT_SQL, small_dir)
    quarantine_df = BureauStore(spark, str(tmp_path / "state")).quarantine.read_all()
    rejected_sql = f"""SELECT file_id, line_no, reject_reason
                   FROM ({ingestion_sql.BUREAU_CSV_INGEST_SQL}) WHERE reject_reason IS NOT NULL"""
    assert_matches_sql(
        quarantine_df.drop("intake", "raw_line"), rejected_sql, small_dir
    )


def test_stream_refreshes_stored_bureau_features(spark, rough_dir, tmp_path):
    store = BureauStore(spark, str(tmp_path))
    store.start_loans(rough_dir)
    store.start_features(rough_dir)
    deliveries.bureau_upsert_job(
        spark, rough_dir, str(tmp_path), files_per_batch=2
    ).catch_up()
    expected_sql = (
        f"SELECT * EXCLUDE (touched) FROM ({ingestion_sql.BUREAU_FEATURES_REFRESH_SQL})"
    )
    assert_matches_sql(store.features.read(), expected_sql, rough_dir)


def test_running_stream_picks_up_new_files(spark, tiny_dir, tmp_path):
    balances = pq.read_table(Path(tiny_dir, "bureau_balance.parquet"))
    landing_dir = tmp_path / "bureau_balance.parquet"
    write_part_files(balances, landing_dir, 2, only=range(1))
    write_part_files(balances, tmp_path / "late", 2, only=range(1, 2))
    job = aggregates.balance_summary_job(spark, str(tmp_path), str(tmp_path / "state"))
    query = job.start(interval="200 milliseconds")
    try:
        query.processAllAvailable()
        (landing_dir / "part-1.parquet").hardlink_to(
            tmp_path / "late" / "part-1.parquet"
        )
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), features_sql.BUREAU_BALANCE_SUMMARY_SQL, tiny_dir)


def test_single_csv_file_can_be_streamed(spark, tmp_path):
    csv_text = "STATUS,MONTHS_BALANCE,SK_ID_BUREAU\n1,-2,7\nC,-1,7\n"
    (tmp_path / "bureau_balance.csv").write_text(csv_text)
    assert collect_sorted_rows(
        aggregates.stream_balance_summary(spark, str(tmp_path))
    ) == [(7, -1, "Closed", 1)]


def test_streamed_multiline_csv_is_split_into_partitions(
    spark, configure, tiny_dir, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    data_dir = link_raw_tables(tiny_dir, tmp_path / "data", "application_test")
    batch = pq.read_table(Path(tiny_dir, "application_test.parquet"))
    note = "made up\n" * 200
    batch = batch.append_column("note", [[note] * 50])
    pyarrow.csv.write_csv(batch, f"{data_dir}/application_test.csv")
    stored_df = applications.application_features_job(
        spark, data_dir, str(tmp_path / "s")
    ).catch_up()
    assert (
        collect_sorted_rows(stored_df.select("note")) == [(note,)] * 50
        and len(stored_df.inputFiles()) > 1
    )
