"""Boundary tests for the cleaning and feature rules, using hand-built credit histories."""

import pytest

from lendlens.operators import balances, cleaning, history
from lendlens.operators.scoping import KeyScope
from lendlens.sources import schemas
from lendlens.sources.schemas import APPLICANT_ID, MissingColumnsError
from lendlens.sources.tables import CreditHistory
from tests.comparison import collect_sorted_rows
from tests.made_up import make_raw_table

# Expected values per feature: (applicant 1, applicant 2, applicants without usable history).
EXPECTED = {
    "is_bereau_history": (True, True, False),
    "cnt_active_loan": (1, 1, 0),
    "last_days_update": (-2189, 0, None),
    "cnt_active_loan_past_due": (1, 0, None),
    "cnt_closed_loan_past_due": (1, None, None),
    "total_credit_day_overdue": (5, 0, None),
    "max_days_credit_enddate": (100, None, None),
    "min_days_enddate_fact": (-20, None, None),
    "total_amt_credit_sum_debt": (750, 0, None),
    "is_prev_app_history": (True, True, False),
    "is_all_loan_approved": (False, True, False),
    "is_loan_refused_within_curr_period": (True, False, False),
    "is_loan_canceled_within_curr_period": (False, False, False),
    "latest_loan_approval": (-538, 0, None),
    "ratio_last_appl_to_last_appr": (0.5, None, None),
    "max_amt_credit": (9000, 0, None),
    "min_days_last_due": (-100, None, None),
    "is_req_ins_on_appr": (True, False, False),
    "cnt_mth_past_due": (2, 0, None),
    "mean_day_of_payment_bf_deadline": (-13, 31, None),
    "ratio_payment_short": (0.5, 0, None),
}


@pytest.fixture(scope="module")
def past(spark) -> CreditHistory:
    return CreditHistory(
        make_raw_table(
            spark,
            schemas.BUREAU,
            "sk_id_curr sk_id_bureau credit_active credit_currency days_credit_update "
            "credit_day_overdue days_credit_enddate days_enddate_fact amt_credit_sum_debt",
            (1, 10, "Active", "currency 1", -10, 0, 100, -20, 500),
            (1, 11, "Active", "currency 1", -2189, 5, -30, None, 250),
            (1, 12, "Active", "currency 1", -2190, 9, 900, None, 999),
            (2, 20, "Sold", "currency 1", 0, 0, None, None, None),
            (3, 30, "Active", "currency 1", -5, 0, 10, None, 70),
            (3, 31, "Active", "currency 2", -5, 0, 10, None, 70),
            (3, 32, "Closed", "currency 1", 1, 0, -10, -10, 0),
            (9, 90, "Active", "currency 1", -5, 0, 10, None, 70),
        ),
        make_raw_table(
            spark,
            schemas.BUREAU_BALANCE,
            "sk_id_bureau months_balance status",
            (10, 0, "C"),
            (10, -71, "2"),
            (11, -72, "C"),
            (20, -1, "0"),
            (20, -72, "5"),
            (30, -1, "X"),
        ),
        make_raw_table(
            spark,
            schemas.PREVIOUS_APPLICATION,
            "sk_id_curr sk_id_prev name_contract_type flag_last_appl_per_contract "
            "name_contract_status days_decision amt_credit days_last_due nflag_insured_on_approval",
            (1, 100, "Cash loans", "Y", "Approved", -538, 1000, -100, 1),
            (1, 101, "Cash loans", "Y", "Refused", -269, 9000, None, None),
            (1, 102, "Consumer loans", "Y", "Canceled", -270, 0, None, None),
            (2, 200, "Revolving loans", "Y", "Approved", 0, 0, 99999, None),
            (3, 300, "XNA", "Y", "Approved", -5, 10, -1, 1),
            (3, 301, "Cash loans", "N", "Approved", -5, 10, -1, 1),
        ),
        make_raw_table(
            spark,
            schemas.POS_CASH_BALANCE,
            "sk_id_curr sk_id_prev months_balance sk_dpd",
            (1, 100, -71, 3),
            (1, 101, -71, 1),
            (2, 200, -1, 0),
            (3, 300, -72, 8),
        ),
        make_raw_table(
            spark,
            schemas.INSTALLMENTS_PAYMENTS,
            "sk_id_curr sk_id_prev num_instalment_number days_instalment days_entry_payment "
            "amt_instalment amt_payment",
            (1, 100, 1, -100, -150, 100, 150),
            (1, 100, 2, -70, -65, 100, 60),
            (2, 200, 1, -100, -10, 100, 99.9995),
            (3, 300, None, -100, -100, 100, 10),
        ),
    )


@pytest.fixture(scope="module")
def applicants(table):
    return table([(1,), (2,), (3,), (4,)], f"{APPLICANT_ID} bigint")


def assert_expected_features(features_df):
    assert features_df.columns == [APPLICANT_ID, *EXPECTED]
    first, second, no_history = zip(*EXPECTED.values())
    assert collect_sorted_rows(features_df) == [
        (1, *first),
        (2, *second),
        (3, *no_history),
        (4, *no_history),
    ]


def test_history_features_at_boundary_values(applicants, past):
    assert_expected_features(
        history.join_rollups(applicants, *history.history_rollups(past))
    )


def test_combined_rollup_of_filtered_history_matches_expected_features(
    applicants, past
):
    rollup = history.combined_rollup(history.filter_history_to_batch(past, applicants))
    assert_expected_features(history.join_rollups(applicants, rollup))


def test_strict_cleaning_drops_loans_with_inconsistent_end_date_and_status(past):
    def get_retained_loan_ids(strict):
        loans_df = cleaning.clean_bureau_loans(
            past.bureau, past.bureau_balance, strict_end_dates=strict
        )
        return sorted(row.sk_id_bureau for row in loans_df.collect())

    assert get_retained_loan_ids(strict=False) == [10, 11, 20, 90]
    assert get_retained_loan_ids(strict=True) == [20, 90]


def test_loan_status_uses_max_status_of_latest_month(spark):
    statuses = [None, "", "0", "5", "C", "C ", "D", "X", "Xx", "c", "é"]
    pairs = [(low, high) for i, low in enumerate(statuses) for high in statuses[i:]]
    rows = [
        (loan_id, -3, status) for loan_id, pair in enumerate(pairs) for status in pair
    ]
    rows += [
        (loan_id, month, "é") for loan_id in range(len(pairs)) for month in (-4, None)
    ]
    balances_df = make_raw_table(
        spark, schemas.BUREAU_BALANCE, "sk_id_bureau months_balance status", *rows
    )
    expected = [
        {"C": "Closed", "X": "Unknown"}.get(high, "Active") for _, high in pairs
    ]
    for summarize in (balances.summarize_balances, balances.latest_statuses):
        statuses_df = summarize(balances_df).select("sk_id_bureau", "status_ref")
        assert collect_sorted_rows(statuses_df) == list(enumerate(expected))


def test_cleaning_clamps_days_employed_and_preserves_nulls(spark):
    rows = [(1, 99999), (2, -5), (3, None)]
    applications_df = make_raw_table(
        spark, schemas.APPLICATION_TRAIN, "sk_id_curr days_employed", *rows
    )
    cleaned_df = cleaning.clean_applications(applications_df)
    assert len(cleaned_df.columns) == 96
    assert collect_sorted_rows(cleaned_df.select(APPLICANT_ID, "days_employed")) == [
        (1, 0),
        (2, -5),
        (3, None),
    ]
    with pytest.raises(MissingColumnsError, match="flag_mobil"):
        cleaning.clean_applications(applications_df.drop("flag_mobil"))


def test_key_scope_returns_same_rows_above_broadcast_limit(applicants, past):
    small_scope, large_scope = (
        KeyScope(applicants, APPLICANT_ID, broadcast_limit=n) for n in (4, 3)
    )
    assert small_scope.is_small and not large_scope.is_small
    expected = collect_sorted_rows(small_scope.restrict(past.bureau))
    assert collect_sorted_rows(large_scope.restrict(past.bureau)) == expected
    assert (
        collect_sorted_rows(large_scope.restrict(past.bureau, row_id="sk_id_bureau"))
        == expected
    )
    assert small_scope.prefilter(past.bureau).count() == 7
    assert large_scope.prefilter(past.bureau) is past.bureau
