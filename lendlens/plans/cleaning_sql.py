"""SQL equivalents of the cleaning reports."""

from __future__ import annotations

from lendlens.operators.cleaning import PLAN_DAY_COLUMNS, UNINFORMATIVE_COLUMNS
from lendlens.operators.outliers import CAPPED_COLUMNS
from lendlens.plans.tables_sql import (
    BUREAU_LOANS,
    PAYMENTS,
    PREVIOUS_APPLICATIONS,
    TEST,
    TRAIN,
    unpivot_sql,
)
from lendlens.sources.schemas import APPLICATION_TRAIN, INSTALLMENTS_PAYMENTS

CLEANED_TYPES = {
    name: data_type
    for name, data_type in APPLICATION_TRAIN.types.items()
    if name not in UNINFORMATIVE_COLUMNS
}

STATUS_TO_STATE_SQL = (
    "CASE status WHEN 'C' THEN 'Closed' WHEN 'X' THEN 'Unknown' ELSE 'Active' END"
)

_IS_LOAN = "name_contract_type IN ('Consumer loans', 'Cash loans', 'Revolving loans')"
_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in INSTALLMENTS_PAYMENTS.columns
)


def cleaned_applications(applications: str) -> str:
    return f"""(
        SELECT * EXCLUDE ({", ".join(UNINFORMATIVE_COLUMNS)})
                 REPLACE (if(days_employed > 0, 0, days_employed) AS days_employed)
        FROM {applications})"""


def balance_summary(lookback_years: int = 6) -> str:
    return f"""
        SELECT sk_id_bureau,
               months_balance AS month_latest_update,
               {STATUS_TO_STATE_SQL} AS status_ref,
               count(if(status IN ('1', '2', '3', '4', '5'), status, NULL))
                   OVER (PARTITION BY sk_id_bureau) AS count_month_dpd
        FROM bureau_balance
        WHERE months_balance > -12 * {lookback_years}
        QUALIFY row_number() OVER (
            PARTITION BY sk_id_bureau ORDER BY months_balance DESC, status DESC NULLS LAST) = 1"""


def _reconciled_loans(loans: str = BUREAU_LOANS, lookback_years: int = 6) -> str:
    return f"""(
        SELECT *, coalesce(status_ref, credit_active) AS credit_status
        FROM {loans} LEFT JOIN ({balance_summary(lookback_years)}) USING (sk_id_bureau))"""


def valid_loans(loans: str = BUREAU_LOANS, lookback_years: int = 6) -> str:
    return f"""(
        SELECT * FROM {_reconciled_loans(loans, lookback_years)}
        WHERE credit_currency = 'currency 1'
          AND days_credit_update BETWEEN 1 - 365 * {lookback_years} AND 0
          AND credit_status IN ('Active', 'Closed'))"""


def _fences(source: str, column: str) -> str:
    return f"""(
        SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3
              FROM {source}))"""


def _capped(train_table: str) -> str:
    return ", ".join(
        f"""if(a.{name} IS NULL, NULL, least(
                greatest(a.{name}, (SELECT lower_fence FROM {_fences(train_table, name)})),
                (SELECT upper_fence FROM {_fences(train_table, name)}))) AS {name}"""
        for name in CAPPED_COLUMNS
    )


CLEAN_APPLICATION_SQL = unpivot_sql(cleaned_applications(TRAIN), CLEANED_TYPES)

CLEAN_BUREAU_SQL = f"""
    SELECT * FROM {valid_loans()}
    WHERE sk_id_curr IN (SELECT sk_id_curr FROM application_train)"""

CLEAN_BUREAU_STRICT_SQL = f"""
    SELECT * FROM ({CLEAN_BUREAU_SQL})
    WHERE ((days_credit_enddate >= 0) = (credit_status = 'Active')) IS NOT FALSE"""

CLEAN_PREVIOUS_SQL = f"""
    SELECT * REPLACE ({", ".join(f"if({c} > 0, NULL, {c}) AS {c}" for c in PLAN_DAY_COLUMNS)})
    FROM {PREVIOUS_APPLICATIONS}
    WHERE {_IS_LOAN} AND flag_last_appl_per_contract = 'Y'"""

CLEAN_INSTALLMENTS_SQL = f"""
    SELECT * EXCLUDE (gap) REPLACE (if(gap > 1e-3, amt_instalment, amt_payment) AS amt_payment),
           greatest(-31, least(31, days_entry_payment - days_instalment)) AS days_diff,
           gap < -1e-3 AS is_short
    FROM (SELECT *, amt_payment - amt_instalment AS gap FROM {PAYMENTS} WHERE {_IS_COMPLETE})"""

IQR_CAP_SQL = f"""
    WITH training AS {TRAIN}
    SELECT sk_id_curr, {_capped("training")} FROM training AS a"""

IQR_FILTER_SQL = f"""
    WITH training AS {TRAIN}
    SELECT sk_id_curr, target, amt_income_total, lower_fence, upper_fence
    FROM training JOIN {_fences("training", "amt_income_total")}
      ON amt_income_total BETWEEN lower_fence AND upper_fence"""

OUTLIER_FENCES_REPLAY_SQL = f"""
    WITH training AS {TRAIN},
    income AS {_fences("training", "amt_income_total")},
    ordinary AS (
        SELECT training.* FROM training
        JOIN income ON amt_income_total BETWEEN lower_fence AND upper_fence)
    SELECT sk_id_curr,
           EXISTS (FROM income WHERE a.amt_income_total NOT BETWEEN lower_fence AND upper_fence)
               AS income_outlier,
           {_capped("ordinary")}
    FROM {TEST} AS a"""

STATUS_RECONCILIATION_SQL = f"""
    SELECT credit_active, coalesce(status_ref, 'None') AS status_ref, credit_status,
           count(*) AS n_loans,
           count(*) FILTER (credit_status = 'Active' AND days_credit_enddate < 0
                         OR credit_status = 'Closed' AND days_credit_enddate >= 0)
               AS n_end_date_conflicts
    FROM {_reconciled_loans()}
    GROUP BY ALL"""

CLEANING_FUNNEL_SQL = f"""
    WITH checked (table_name, outcome) AS (
        SELECT 'bureau', CASE
            WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train) THEN 'scope'
            WHEN (credit_currency = 'currency 1') IS NOT TRUE THEN 'currency'
            WHEN (days_credit_update BETWEEN -2189 AND 0) IS NOT TRUE THEN 'update_day'
            WHEN (credit_status IN ('Active', 'Closed')) IS NOT TRUE THEN 'status'
            ELSE 'kept' END
        FROM {_reconciled_loans()}
        UNION ALL
        SELECT 'previous_application', CASE
            WHEN ({_IS_LOAN}) IS NOT TRUE THEN 'contract_type'
            WHEN (flag_last_appl_per_contract = 'Y') IS NOT TRUE THEN 'last_application'
            ELSE 'kept' END
        FROM previous_application
        UNION ALL
        SELECT 'bureau_balance', if(months_balance > -72, 'kept', 'look_back') FROM bureau_balance
        UNION ALL
        SELECT 'pos_cash_balance', if(months_balance > -72, 'kept', 'look_back')
        FROM pos_cash_balance
        UNION ALL
        SELECT 'installments_payments', if({_IS_COMPLETE}, 'kept', 'completeness') FROM {PAYMENTS}),
    possible (table_name, outcomes) AS (VALUES
        ('bureau', ['scope', 'currency', 'update_day', 'status', 'kept']),
        ('previous_application', ['contract_type', 'last_application', 'kept']),
        ('bureau_balance', ['look_back', 'kept']),
        ('pos_cash_balance', ['look_back', 'kept']),
        ('installments_payments', ['completeness', 'kept']))
    SELECT table_name, outcome, count(checked.outcome) AS n_rows
    FROM (SELECT table_name, unnest(outcomes) AS outcome FROM possible)
    LEFT JOIN checked USING (table_name, outcome)
    GROUP BY ALL"""
