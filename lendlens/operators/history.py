"""Aggregate credit histories into one row of features per applicant.

Each table is aggregated before it is joined to the applications, so all joins are one-to-one.
Partial aggregation handles skew: even an applicant with a third of all rows is reduced to one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from lendlens.functions.reshape import union_all
from lendlens.operators import cleaning
from lendlens.operators.balances import (
    ACTIVE,
    CLOSED,
    LOOK_BACK_YEARS,
    within_look_back,
)
from lendlens.operators.scoping import KeyScope
from lendlens.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from lendlens.sources.tables import CreditHistory

# A refusal or cancellation counts as recent for this many days.
RECENT_DAYS = 270

# Defaults for applicants with no valid history. Their other features stay null.
NO_HISTORY_DEFAULTS = {
    "is_bereau_history": False,
    "cnt_active_loan": 0,
    "is_prev_app_history": False,
    "is_all_loan_approved": False,
    "is_loan_refused_within_curr_period": False,
    "is_loan_canceled_within_curr_period": False,
    "is_req_ins_on_appr": False,
}


def _aggregate_by_applicant(
    df: DataFrame, by: Sequence[str] = (), **features: Column
) -> DataFrame:
    return df.groupBy(APPLICANT_ID, *by).agg(
        *(f.alias(name) for name, f in features.items())
    )


def bureau_rollup(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    n_years: int | Column = LOOK_BACK_YEARS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each applicant's exposure and arrears at other lenders."""
    is_active, is_closed = (col("credit_status") == state for state in (ACTIVE, CLOSED))
    in_arrears = (col("credit_day_overdue") > 0) | (col("count_month_dpd") > 0)
    past_due = when(in_arrears, 1).otherwise(0)
    return _aggregate_by_applicant(
        cleaning.clean_bureau_loans(bureau, bureau_balance, n_years, by),
        by,
        is_bereau_history=lit(True),
        cnt_active_loan=count_if(is_active),
        last_days_update=F.min("days_credit_update"),
        cnt_active_loan_past_due=F.sum(when(is_active, past_due)),
        cnt_closed_loan_past_due=F.sum(when(is_closed, past_due)),
        total_credit_day_overdue=coalesce(F.sum("credit_day_overdue"), lit(0)),
        max_days_credit_enddate=F.max("days_credit_enddate"),
        min_days_enddate_fact=F.min(when(is_closed, col("days_enddate_fact"))),
        total_amt_credit_sum_debt=coalesce(F.sum("amt_credit_sum_debt"), lit(0.0)),
    )


def previous_rollup(previous: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Aggregate the outcomes, recency and amounts of previous applications to this lender."""
    status = col("name_contract_status")
    decision_day = col("days_decision")
    last_approval = F.max(when(status == "Approved", decision_day))

    def has_recent_outcome(outcome: str) -> Column:
        return count_if((status == outcome) & (decision_day > -recent_days)) > 0

    return _aggregate_by_applicant(
        cleaning.clean_previous_applications(previous),
        is_prev_app_history=lit(True),
        is_all_loan_approved=bool_and(status.eqNullSafe("Approved")),
        is_loan_refused_within_curr_period=has_recent_outcome("Refused"),
        is_loan_canceled_within_curr_period=has_recent_outcome("Canceled"),
        latest_loan_approval=last_approval,
        ratio_last_appl_to_last_appr=try_divide(F.max(decision_day), last_approval),
        max_amt_credit=F.max("amt_credit"),
        min_days_last_due=F.min("days_last_due"),
        is_req_ins_on_appr=count_if(col("nflag_insured_on_approval") != 0) > 0,
    )


def pos_rollup(
    pos_cash: DataFrame, n_years: int | Column = LOOK_BACK_YEARS, by: Sequence[str] = ()
) -> DataFrame:
    """Count recent loan-months in arrears on previous point-of-sale and cash loans."""
    recent = pos_cash.filter(within_look_back(n_years))
    return _aggregate_by_applicant(
        recent, by, cnt_mth_past_due=count_if(col("sk_dpd") > 0)
    )


def payment_rollup(installments: DataFrame) -> DataFrame:
    """Compute the payment count, mean delay and underpayment rate. Supports streaming input."""
    return _aggregate_by_applicant(
        cleaning.clean_payments(installments),
        n_payments=count("*"),
        mean_day_of_payment_bf_deadline=avg("days_diff"),
        ratio_payment_short=count_if("is_short") / count("*"),
    )


def history_rollups(
    history: CreditHistory, n_years: int = LOOK_BACK_YEARS
) -> list[DataFrame]:
    """Return the four rollups that together hold the 21 history features."""
    return [
        bureau_rollup(history.bureau, history.bureau_balance, n_years),
        previous_rollup(history.previous),
        pos_rollup(history.pos_cash, n_years),
        payment_rollup(history.installments).drop("n_payments"),
    ]


def combined_rollup(
    history: CreditHistory, n_years: int = LOOK_BACK_YEARS
) -> DataFrame:
    """Combine all rollups into one row per applicant with any history."""
    unioned = union_all(history_rollups(history, n_years))
    features = unioned.drop(APPLICANT_ID).columns
    return _aggregate_by_applicant(unioned, **{name: F.max(name) for name in features})


def join_rollups(
    applications: DataFrame, *rollups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join rollups to applications, filling in defaults for applicants with no history."""
    joined = reduce(
        lambda a, b: a.join(b, [APPLICANT_ID, *by], "left"), rollups, applications
    )
    rollup_columns = {name for rollup in rollups for name in rollup.columns}
    return joined.withColumns(
        {
            name: coalesce(name, lit(NO_HISTORY_DEFAULTS[name]))
            for name in NO_HISTORY_DEFAULTS
            if name in rollup_columns
        }
    )


def filter_history_to_batch(history: CreditHistory, batch: DataFrame) -> CreditHistory:
    """If the batch is small, filter history to its applicants to avoid aggregating unused rows."""
    scope = KeyScope(batch, APPLICANT_ID)
    if not scope.is_small:
        return history
    loans = scope.restrict(history.bureau)
    return CreditHistory(
        bureau=loans,
        bureau_balance=KeyScope(loans, BUREAU_LOAN_ID).prefilter(
            history.bureau_balance
        ),
        previous=scope.restrict(history.previous),
        pos_cash=scope.restrict(history.pos_cash),
        installments=scope.restrict(history.installments),
    )


def build_mart(
    applications: DataFrame, history: CreditHistory, n_years: int = LOOK_BACK_YEARS
) -> DataFrame:
    """Build the wide feature table: one cleaned application per row, with its 21 history features.

    Rollups are first joined to the keys alone, so the wide rows go through one join, not four.
    """
    features = join_rollups(
        applications.select(APPLICANT_ID), *history_rollups(history, n_years)
    )
    return cleaning.clean_applications(applications).join(
        features, APPLICANT_ID, "left"
    )


def with_credit_ratio(features: DataFrame) -> DataFrame:
    """Add the ratio of requested credit to the largest previous credit; null if the latter is 0."""
    return features.withColumn(
        "ratio_max_amt_credit", try_divide("amt_credit", "max_amt_credit")
    )


def look_back_comparison(
    applicants: DataFrame,
    bureau: DataFrame,
    bureau_balance: DataFrame,
    pos_cash: DataFrame,
    look_backs: Sequence[int],
) -> DataFrame:
    """Compute the look-back-dependent features for each ``n_years``, in one scan per table."""

    def replicate(df: DataFrame) -> DataFrame:
        return df.withColumn("n_years", explode(lit(sorted(set(look_backs)))))

    n_years, by = col("n_years"), ["n_years"]
    in_range = within_look_back(max(look_backs))
    return join_rollups(
        replicate(applicants),
        bureau_rollup(
            replicate(bureau), replicate(bureau_balance.filter(in_range)), n_years, by
        ),
        pos_rollup(replicate(pos_cash.filter(in_range)), n_years, by),
        by=by,
    )
