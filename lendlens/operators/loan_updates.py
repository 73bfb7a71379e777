"""Incrementally update stored loans and their derived features from new bureau reports.

Both updates scan the stored tables once, and shuffle and write only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from lendlens.operators.history import join_rollups, bureau_rollup
from lendlens.operators.scoping import KeyScope
from lendlens.sources.deliveries import LINE_ID
from lendlens.sources.schemas import APPLICANT_ID, BUREAU, BUREAU_LOAN_ID
from lendlens.sources.scratch import checkpoint
from lendlens.sources.stores import KeyedTable


def _report_precedence() -> Column:
    """Return the report sort key: update day, then file, then line. Nulls sort lowest in each."""
    return struct("days_credit_update", *LINE_ID)


def to_loan_reports(bureau: DataFrame) -> DataFrame:
    """Convert the original loan rows to the report schema, with null file ID and line number."""
    return bureau.selectExpr(
        *BUREAU.columns, "bigint(NULL) AS file_id", "int(NULL) AS line_no"
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each loan's latest report. Partial aggregation reduces hot keys before the shuffle."""
    latest_report = max_by(struct(*reports.columns), _report_precedence())
    return (
        reports.groupBy(BUREAU_LOAN_ID)
        .agg(latest_report.alias("winner"))
        .select("winner.*")
    )


def upsert_reports(loans: KeyedTable, reports: DataFrame) -> None:
    """Upsert reports that are newer than the stored ones. Idempotent and order-independent."""
    incoming = checkpoint(get_latest_reports(reports))
    stored = KeyScope(incoming, BUREAU_LOAN_ID).prefilter(loans.read())
    stored_precedence = stored.select(
        BUREAU_LOAN_ID, _report_precedence().alias("rival")
    )
    updates = incoming.join(stored_precedence, BUREAU_LOAN_ID, "left").filter(
        col("rival").isNull() | (_report_precedence() > col("rival"))
    )
    loans.upsert(updates.drop("rival"))


def get_affected_applicants(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the IDs of applicants who appear in a report or currently hold a reported loan."""
    current_holders = KeyScope(reports, BUREAU_LOAN_ID).restrict(
        loans.select(BUREAU_LOAN_ID, APPLICANT_ID)
    )
    return (
        current_holders.select(APPLICANT_ID)
        .union(reports.select(APPLICANT_ID))
        .distinct()
    )


def refresh_bureau_features(
    features: KeyedTable,
    loans: DataFrame,
    bureau_balance: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Recompute stored features for the applicants affected by ``reports`` and return their IDs.

    ``loans`` must be the pre-merge snapshot, as only it identifies a reassigned loan's previous
    holder. Refresh before merging so that a failure between the two steps loses no updates.
    """
    affected_applicants = checkpoint(get_affected_applicants(loans, reports))
    scope = KeyScope(affected_applicants, APPLICANT_ID)
    existing_loans = scope.restrict(loans, row_id=BUREAU_LOAN_ID)
    latest_reports = checkpoint(get_latest_reports(existing_loans.unionByName(reports)))
    rollup = bureau_rollup(
        latest_reports,
        KeyScope(latest_reports, BUREAU_LOAN_ID).prefilter(bureau_balance),
    )
    features.upsert(
        join_rollups(scope.restrict(features.read().select(APPLICANT_ID)), rollup)
    )
    return affected_applicants
