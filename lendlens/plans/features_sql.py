"""SQL definitions of the expected output of the feature reports."""

from __future__ import annotations

from lendlens.plans.cleaning_sql import (
    CLEAN_INSTALLMENTS_SQL,
    CLEAN_PREVIOUS_SQL,
    CLEANED_TYPES,
    STATUS_TO_STATE_SQL,
    balance_summary,
    cleaned_applications,
    valid_loans,
)
from lendlens.plans.tables_sql import BUREAU_LOANS, TEST, TRAIN, unpivot_sql, union_all

# The 21 history features in table order, with their types.
HISTORY_TYPES = {
    "is_bereau_history": "boolean",
    "cnt_active_loan": "bigint",
    "last_days_update": "int",
    "cnt_active_loan_past_due": "bigint",
    "cnt_closed_loan_past_due": "bigint",
    "total_credit_day_overdue": "bigint",
    "max_days_credit_enddate": "double",
    "min_days_enddate_fact": "double",
    "total_amt_credit_sum_debt": "double",
    "is_prev_app_history": "boolean",
    "is_all_loan_approved": "boolean",
    "is_loan_refused_within_curr_period": "boolean",
    "is_loan_canceled_within_curr_period": "boolean",
    "latest_loan_approval": "int",
    "ratio_last_appl_to_last_appr": "double",
    "max_amt_credit": "double",
    "min_days_last_due": "double",
    "is_req_ins_on_appr": "boolean",
    "cnt_mth_past_due": "bigint",
    "mean_day_of_payment_bf_deadline": "double",
    "ratio_payment_short": "double",
}

MART_TYPES = {**CLEANED_TYPES, **HISTORY_TYPES}
FEATURE_TYPES = {
    name: t for name, t in MART_TYPES.items() if name not in ("sk_id_curr", "target")
}
NUMERIC_FEATURES = [
    *(name for name, data_type in CLEANED_TYPES.items() if data_type == "double"),
    *(name for name, data_type in HISTORY_TYPES.items() if data_type != "boolean"),
]


def bureau_features(
    applications: str, loans: str = BUREAU_LOANS, n_years: int = 6
) -> str:
    return f"""
        SELECT sk_id_curr,
               count(sk_id_bureau) > 0 AS is_bereau_history,
               count(*) FILTER (credit_status = 'Active') AS cnt_active_loan,
               min(days_credit_update) AS last_days_update,
               (sum(past_due) FILTER (credit_status = 'Active'))::BIGINT
                   AS cnt_active_loan_past_due,
               (sum(past_due) FILTER (credit_status = 'Closed'))::BIGINT
                   AS cnt_closed_loan_past_due,
               sum(overdue)::BIGINT AS total_credit_day_overdue,
               max(days_credit_enddate) AS max_days_credit_enddate,
               min(days_enddate_fact) FILTER (credit_status = 'Closed') AS min_days_enddate_fact,
               sum(debt) AS total_amt_credit_sum_debt
        FROM (SELECT sk_id_curr FROM {applications})
        LEFT JOIN (
            SELECT *, if(credit_day_overdue > 0 OR count_month_dpd > 0, 1, 0) AS past_due,
                   coalesce(credit_day_overdue, 0) AS overdue,
                   coalesce(amt_credit_sum_debt, 0) AS debt
            FROM {valid_loans(loans, n_years)}) USING (sk_id_curr)
        GROUP BY sk_id_curr"""


def _previous_features(applications: str) -> str:
    return f"""
        SELECT sk_id_curr,
               count(sk_id_prev) > 0 AS is_prev_app_history,
               count(*) FILTER (name_contract_status = 'Approved') = count(*)
                   AS is_all_loan_approved,
               count(*) FILTER (name_contract_status = 'Refused' AND days_decision > -270) > 0
                   AS is_loan_refused_within_curr_period,
               count(*) FILTER (name_contract_status = 'Canceled' AND days_decision > -270) > 0
                   AS is_loan_canceled_within_curr_period,
               max(days_decision) FILTER (name_contract_status = 'Approved')
                   AS latest_loan_approval,
               max(days_decision) / nullif(latest_loan_approval, 0) AS ratio_last_appl_to_last_appr,
               max(amt_credit) AS max_amt_credit,
               min(days_last_due) AS min_days_last_due,
               count(*) FILTER (nflag_insured_on_approval <> 0) > 0 AS is_req_ins_on_appr
        FROM (SELECT sk_id_curr FROM {applications})
        LEFT JOIN ({CLEAN_PREVIOUS_SQL}) USING (sk_id_curr)
        GROUP BY sk_id_curr"""


def _pos_features(applications: str, n_years: int = 6) -> str:
    return f"""
        SELECT sk_id_curr, cnt_mth_past_due
        FROM {applications} LEFT JOIN (
            SELECT sk_id_curr, count(*) FILTER (sk_dpd > 0) AS cnt_mth_past_due
            FROM pos_cash_balance WHERE months_balance > -12 * {n_years}
            GROUP BY sk_id_curr) USING (sk_id_curr)"""


PAYMENT_SUMMARY_SQL = f"""
    SELECT sk_id_curr, count(*) AS n_payments,
           avg(days_diff) AS mean_day_of_payment_bf_deadline,
           avg(is_short::INTEGER) AS ratio_payment_short
    FROM ({CLEAN_INSTALLMENTS_SQL})
    GROUP BY sk_id_curr"""


def _installment_features(applications: str) -> str:
    return f"""
        SELECT sk_id_curr, mean_day_of_payment_bf_deadline, ratio_payment_short
        FROM {applications} LEFT JOIN ({PAYMENT_SUMMARY_SQL}) USING (sk_id_curr)"""


def _mart(applications: str) -> str:
    return f"""(
        WITH applications AS {applications}
        SELECT * FROM {cleaned_applications("applications")}
        JOIN ({bureau_features("applications")}) USING (sk_id_curr)
        JOIN ({_previous_features("applications")}) USING (sk_id_curr)
        JOIN ({_pos_features("applications")}) USING (sk_id_curr)
        JOIN ({_installment_features("applications")}) USING (sk_id_curr))"""


TRAINING_MART = _mart(TRAIN)
SCORING_MART = _mart(TEST)

LATEST_STATUS_SQL = f"""
    SELECT sk_id_bureau, months_balance, status, {STATUS_TO_STATE_SQL} AS status_ref
    FROM bureau_balance
    WHERE months_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau ORDER BY months_balance DESC, status DESC NULLS LAST) = 1"""

BUREAU_BALANCE_SUMMARY_SQL = balance_summary()
BUREAU_FEATURES_SQL = bureau_features("application_train")
PREVIOUS_FEATURES_SQL = _previous_features("application_train")
POS_FEATURES_SQL = _pos_features("application_train")
INSTALLMENT_FEATURES_SQL = _installment_features("application_train")

CREDIT_RATIO_SQL = f"""
    SELECT sk_id_curr, amt_credit, max_amt_credit,
           amt_credit / nullif(max_amt_credit, 0) AS ratio_max_amt_credit
    FROM {TRAIN} JOIN ({PREVIOUS_FEATURES_SQL}) USING (sk_id_curr)"""

FEATURE_MART_SQL = unpivot_sql(TRAINING_MART, MART_TYPES)

FEATURE_TABLE_EXPORT_SQL = unpivot_sql(
    SCORING_MART, FEATURE_TYPES, text="nullif({}, '')"
)

LOOKBACK_FEATURES_SQL = "SELECT * FROM " + union_all(
    f"""SELECT sk_id_curr, {n_years} AS n_years, * EXCLUDE (sk_id_curr)
        FROM ({bureau_features("application_train", n_years=n_years)})
        JOIN ({_pos_features("application_train", n_years)}) USING (sk_id_curr)"""
    for n_years in (1, 3, 6)
)
