"""Cleaning rules for applications and histories.

Row filters are defined as named predicates, so cleaning stays consistent with the funnel report
that counts the dropped rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from lendlens.functions.expressions import (
    all_of,
    clamp,
    holds,
    nullify_future_days,
    quoted,
)
from lendlens.functions.reshape import explode_zipped, string_array_literal
from lendlens.operators import balances
from lendlens.operators.balances import ACTIVE, CLOSED, LOOK_BACK_YEARS
from lendlens.sources.schemas import require_columns

# Unused application columns that are nearly constant or mostly null.
UNINFORMATIVE_COLUMNS = tuple("""
    fondkapremont_mode housetype_mode wallsmaterial_mode emergencystate_mode
    flag_mobil flag_cont_mobile
    flag_document_2 flag_document_4 flag_document_5 flag_document_7 flag_document_9
    flag_document_10 flag_document_11 flag_document_12 flag_document_13 flag_document_14
    flag_document_15 flag_document_16 flag_document_17 flag_document_18 flag_document_19
    flag_document_20 flag_document_21
    amt_req_credit_bureau_hour amt_req_credit_bureau_day amt_req_credit_bureau_week
    """.split())

# The currency and previous contract types included in the features.
HOME_CURRENCY = "currency 1"
LOAN_CONTRACT_TYPES = ("Consumer loans", "Cash loans", "Revolving loans")

# Day offsets in a previous loan's repayment plan. A positive value is a sentinel for "no date yet".
PLAN_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Tolerance for comparing amounts, and the cap on how many days early or late a payment counts as.
AMOUNT_TOLERANCE = 0.001
MAX_DELAY_DAYS = 31.0

Requirements = Mapping[str, Column]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns like ``DataFrame.drop``, but raise an error if any are missing."""
    require_columns(df.columns, columns, "the table")
    return df.drop(*columns)


def clean_applications(
    applications: DataFrame, columns_to_drop: Sequence[str] = UNINFORMATIVE_COLUMNS
) -> DataFrame:
    """Drop the given columns and replace the "not employed" sentinel with 0 days."""
    days_employed = clamp(col("days_employed"), high=0.0)
    return drop_columns(applications, columns_to_drop).withColumn(
        "days_employed", days_employed
    )


def bureau_report_requirements(n_years: int | Column = LOOK_BACK_YEARS) -> Requirements:
    update_day = col("days_credit_update")
    return {
        "currency": col("credit_currency") == HOME_CURRENCY,
        "update_day": (update_day > -365 * n_years) & (update_day <= 0),
    }


def bureau_status_requirements() -> Requirements:
    return {"status": col("credit_status").isin(ACTIVE, CLOSED)}


def clean_bureau_loans(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    n_years: int | Column = LOOK_BACK_YEARS,
    by: Sequence[str] = (),
    strict_end_dates: bool = False,
) -> DataFrame:
    """Keep recently reported home-currency loans whose reconciled status is active or closed.

    ``strict_end_dates`` also drops loans whose planned end date conflicts with that status.
    """
    reported = bureau.filter(all_of(bureau_report_requirements(n_years).values()))
    summary = balances.summarize_balances(bureau_balance, n_years, by)
    reconciled = balances.reconcile_status(reported, summary, by)
    valid = reconciled.filter(all_of(bureau_status_requirements().values()))
    return (
        valid.filter(~holds(balances.end_date_conflicts()))
        if strict_end_dates
        else valid
    )


def previous_requirements() -> Requirements:
    return {
        "contract_type": col("name_contract_type").isin(*LOAN_CONTRACT_TYPES),
        "last_application": col("flag_last_appl_per_contract") == "Y",
    }


def clean_previous_applications(previous: DataFrame) -> DataFrame:
    """Keep the last application for each previous loan and replace sentinel days with null."""
    latest = previous.filter(all_of(previous_requirements().values()))
    return latest.withColumns(
        {name: nullify_future_days(col(name)) for name in PLAN_DAY_COLUMNS}
    )


def monthly_requirements(n_years: int = LOOK_BACK_YEARS) -> Requirements:
    return {"look_back": balances.within_look_back(n_years)}


def payment_requirements(payments: DataFrame) -> Requirements:
    return {
        "completeness": all_of(
            col(quoted(name)).isNotNull() for name in payments.columns
        )
    }


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop rows with nulls, cap payments at the amount due, and add ``days_diff``, ``is_short``."""
    due = col("amt_instalment")
    paid = col("amt_payment")
    delay = col("days_entry_payment") - col("days_instalment")
    return payments.filter(all_of(payment_requirements(payments).values())).withColumns(
        {
            "amt_payment": when(paid - due > AMOUNT_TOLERANCE, due).otherwise(paid),
            "days_diff": clamp(delay, -MAX_DELAY_DAYS, MAX_DELAY_DAYS),
            "is_short": paid - due < -AMOUNT_TOLERANCE,
        }
    )


def count_outcomes(
    df: DataFrame, requirements: Requirements, weight: Column | None = None
) -> DataFrame:
    """Count rows by their first failed requirement, or as 'kept'. Zero counts are included.

    If ``df`` is pre-aggregated, ``weight`` is the number of source rows each row represents.
    """
    names = [*requirements, "kept"]
    failures = [
        when(~holds(rule), index) for index, rule in enumerate(requirements.values())
    ]
    checked = df.select(
        coalesce(*failures, lit(len(requirements))).alias("place"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    counts = [F.sum(when(col("place") == i, col("weight"))) for i in range(len(names))]
    totals = checked.agg(array(*counts).alias("counts"))
    outcomes = totals.select(
        explode_zipped(outcome=string_array_literal(names), n_rows=col("counts"))
    )
    return outcomes.fillna(0, ["n_rows"])
