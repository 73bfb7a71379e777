"""SQL definitions of the expected output of the raw record lookups."""

from __future__ import annotations

from lendlens.plans.exploration_sql import ORDERED_HISTORY_SQL, SUSPECT_PAYMENTS_SQL
from lendlens.plans.tables_sql import BUREAU_LOANS, PREVIOUS_APPLICATIONS

LOAN_HISTORY_SQL = f"""
    SELECT 'installments_payments' AS table_name, sk_id_prev AS loan_id, seq_no::BIGINT AS seq_no,
           * EXCLUDE (sk_id_prev, seq_no)
    FROM ({ORDERED_HISTORY_SQL})
    WHERE sk_id_prev IN (SELECT sk_id_prev FROM ({SUSPECT_PAYMENTS_SQL}))
    UNION ALL BY NAME
    SELECT 'bureau_balance' AS table_name, sk_id_bureau AS loan_id,
           row_number() OVER (
               PARTITION BY sk_id_bureau
               ORDER BY months_balance DESC NULLS LAST, status DESC NULLS LAST) AS seq_no,
           months_balance, status
    FROM bureau_balance
    WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE credit_active = 'Active')
    QUALIFY bool_or(status = 'C') OVER (PARTITION BY sk_id_bureau)"""

APPLICANT_LOANS_SQL = f"""
    SELECT table_name, sk_id_curr, * EXCLUDE (table_name, sk_id_curr)
    FROM (SELECT 'bureau' AS table_name, * FROM {BUREAU_LOANS}
          UNION ALL BY NAME
          SELECT 'previous_application' AS table_name, * FROM {PREVIOUS_APPLICATIONS})
    WHERE sk_id_curr IN (SELECT sk_id_curr FROM bureau WHERE credit_day_overdue > 90)"""
