from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from lendlens.operators import loan_updates
from lendlens.operators.history import join_rollups, bureau_rollup
from lendlens.plans import ingestion_sql
from lendlens.plans.ingestion import BureauStore, apply_deliveries
from lendlens.sources.schemas import APPLICANT_ID, BUREAU, BUREAU_BALANCE, BUREAU_FILES
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import link_raw_tables, make_raw_table, write_part_files

COLUMNS = "sk_id_bureau sk_id_curr days_credit_update credit_active credit_currency"

# (loan ID, applicant ID, report day) for the stored loans and two synthetic input files.
STORED = [(10, 1, -5), (11, 1, -5), (20, 2, -5), (40, 4, -5)]
FILES = {
    1: [(10, 1, -9), (11, 1, -5), (20, 3, -1), (50, 5, "")],
    2: [(10, 1, ""), (11, 1, -5), (11, 1, -5), (20, 2, -2)],
}


@pytest.fixture
def store(spark, tmp_path):
    store = BureauStore(spark, str(tmp_path))
    bureau_df = make_raw_table(
        spark, BUREAU, COLUMNS, *((*loan, "Active", "currency 1") for loan in STORED)
    )
    store.loans.replace(loan_updates.to_loan_reports(bureau_df))
    return store


def ingest_files(store, *file_ids):
    def to_csv(records):
        lines = (
            ",".join(map(str, (*record, "Active", "currency 1"))) for record in records
        )
        return "\n".join([COLUMNS.replace(" ", ","), *lines])

    files = [(file_id, "a.csv", to_csv(FILES[file_id])) for file_id in file_ids]
    files_df = make_raw_table(
        store.spark, BUREAU_FILES, "file_id file_name csv_text", *files
    )
    return store.take_in(files_df, "intake")


@pytest.mark.parametrize(
    "arrivals", [[(1, 2)], [(2,), (1,), (2,)]], ids=["at once", "shuffled"]
)
def test_upsert_keeps_latest_report_regardless_of_arrival_order(store, arrivals):
    for file_ids in arrivals:
        loan_updates.upsert_reports(store.loans, ingest_files(store, *file_ids))
    assert collect_sorted_rows(
        store.loans.read().select(*COLUMNS.split()[:3], "file_id", "line_no")
    ) == [
        (10, 1, -5, None, None),
        (11, 1, -5, 2, 4),
        (20, 3, -1, 1, 4),
        (40, 4, -5, None, None),
        (50, 5, None, 1, 5),
    ]


def test_reassigned_loan_counts_only_for_new_applicant(spark, table, store):
    balances_df = make_raw_table(
        spark, BUREAU_BALANCE, "sk_id_bureau months_balance status", (11, -1, "C")
    )
    applicants_df = table(zip([1, 2, 3, 4]), f"{APPLICANT_ID} bigint")
    store.features.replace(
        join_rollups(applicants_df, bureau_rollup(store.loans.read(), balances_df))
    )
    affected_applicants_df = loan_updates.refresh_bureau_features(
        store.features, store.loans.read(), balances_df, ingest_files(store, 1)
    )
    assert collect_sorted_rows(affected_applicants_df) == [(1,), (2,), (3,), (5,)]
    features_df = store.features.read().select(
        APPLICANT_ID, "cnt_active_loan", "last_days_update"
    )
    assert collect_sorted_rows(features_df) == [
        (1, 1, -5),
        (2, 0, None),
        (3, 1, -1),
        (4, 1, -5),
    ]


def test_files_are_applied_exactly_once_across_interruptions_and_reruns(
    spark, small_dir, tmp_path
):
    data_dir = link_raw_tables(small_dir, tmp_path / "data", without=BUREAU_FILES.name)
    files = pq.read_table(f"{small_dir}/bureau_files.parquet")
    store = BureauStore(spark, str(tmp_path / "store"))
    write_part_files(files, Path(data_dir, "bureau_files.parquet"), 2, only=range(1))
    apply_deliveries(store, data_dir)

    write_part_files(files, Path(data_dir, "bureau_files.parquet"), 2, only=range(1, 2))
    failing_write = patch.object(
        store.applied_files, "write", side_effect=InterruptedError
    )
    with failing_write, pytest.raises(InterruptedError):
        apply_deliveries(store, data_dir)
    assert not apply_deliveries(store, data_dir).isEmpty()
    assert apply_deliveries(store, data_dir).isEmpty()

    features_sql = (
        f"SELECT * EXCLUDE (touched) FROM ({ingestion_sql.BUREAU_FEATURES_REFRESH_SQL})"
    )
    assert_matches_sql(store.features.read(), features_sql, small_dir)
    assert_matches_sql(store.loans.read(), ingestion_sql.BUREAU_UPSERT_SQL, small_dir)
    n_lines = store.reports.read_all().count() + store.quarantine.read_all().count()
    assert n_lines == run_sql(ingestion_sql.BUREAU_CSV_INGEST_SQL, small_dir).num_rows
