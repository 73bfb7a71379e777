"""Derive the status and arrears of bureau loans from their monthly balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, struct, when

from lendlens.sources.schemas import BUREAU_LOAN_ID

LOOK_BACK_YEARS = 6

ACTIVE = "Active"
CLOSED = "Closed"
UNKNOWN = "Unknown"

# Monthly status codes: closed, unknown, and the five delinquency buckets.
CLOSED_CODE = "C"
UNKNOWN_CODE = "X"
PAST_DUE_CODES = ("1", "2", "3", "4", "5")

# The closed and unknown codes split the sorted status strings into five ranges. This maps each
# range index to a loan state.
_STATUS_RANGE_STATES = (ACTIVE, CLOSED, ACTIVE, UNKNOWN, ACTIVE)


def _status_range_index(status: Column) -> Column:
    return (
        when(status > UNKNOWN_CODE, 4)
        .when(status == UNKNOWN_CODE, 3)
        .when(status > CLOSED_CODE, 2)
        .when(status == CLOSED_CODE, 1)
        .otherwise(0)
    )


def _state(range_index: Column) -> Column:
    return lit(list(_STATUS_RANGE_STATES))[range_index.cast("int")]


def within_look_back(n_years: int | Column = LOOK_BACK_YEARS) -> Column:
    """Return a predicate for monthly rows within the look-back period."""
    return col("months_balance") > -12 * n_years


def latest_statuses(balances: DataFrame) -> DataFrame:
    """Return each loan's latest month and status, breaking ties by the highest status code."""
    latest = F.max(struct("months_balance", "status"))
    return (
        balances.filter(col("months_balance").isNotNull())
        .groupBy(BUREAU_LOAN_ID)
        .agg(latest.alias("latest"))
        .select(BUREAU_LOAN_ID, "latest.*")
        .withColumn("status_ref", _state(_status_range_index(col("status"))))
    )


def summarize_balances(
    balances: DataFrame, n_years: int | Column = LOOK_BACK_YEARS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate recent balances into each loan's latest month, latest state and months past due.

    Month and status are packed into one integer sort key. That keeps the aggregation buffer
    fixed-width, so Spark uses hash rather than sort aggregation. It also works on a stream.
    """
    month = col("months_balance")
    status = col("status")
    n_ranges = len(_STATUS_RANGE_STATES)
    latest = F.max(month.cast("bigint") * n_ranges + _status_range_index(status))
    return (
        balances.filter(within_look_back(n_years))
        .groupBy(BUREAU_LOAN_ID, *by)
        .agg(
            F.max(month).alias("month_latest_update"),
            _state(pmod(latest, lit(n_ranges))).alias("status_ref"),
            count_if(status.isin(*PAST_DUE_CODES)).alias("count_month_dpd"),
        )
    )


def reconcile_status(
    loans: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the balance summary and add ``credit_status``, falling back to the reported state."""
    joined = loans.join(summary, [BUREAU_LOAN_ID, *by], "left")
    return joined.withColumn("credit_status", coalesce("status_ref", "credit_active"))


def end_date_conflicts() -> Column:
    """Flag reconciled loans that are active after their planned end date, or closed before it."""
    status = col("credit_status")
    end = col("days_credit_enddate")
    return ((status == ACTIVE) & (end < 0)) | ((status == CLOSED) & (end >= 0))
