"""Cleaned tables and reports on the effect of the cleaning rules."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lendlens.functions.reshape import melt, union_named
from lendlens.operators import balances, cleaning, outliers
from lendlens.operators.outliers import CAPPED_COLUMNS, INCOME, OutlierTreatment
from lendlens.operators.scoping import KeyScope
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_LOAN_ID,
    INSTALLMENTS_PAYMENTS,
    LABEL,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.stores import RevisionStore
from lendlens.sources.tables import CreditHistory, read_history, read_table


def cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training applications with the rules shared by training and scoring."""
    return cleaning.clean_applications(read_table(spark, data_dir, APPLICATION_TRAIN))


def clean_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned applications to one row per application and column."""
    return melt(cleaned_applications(spark, data_dir), APPLICANT_ID)


def clean_bureau(
    spark: SparkSession, data_dir: str, strict_end_dates: bool = False
) -> DataFrame:
    """Return training applicants' valid bureau loans, with status reconciled against balances."""
    applicant_scope = KeyScope(
        read_table(spark, data_dir, APPLICATION_TRAIN), APPLICANT_ID
    )
    loans = applicant_scope.restrict(
        read_table(spark, data_dir, BUREAU), row_id=BUREAU_LOAN_ID
    )
    monthly_balances = read_table(spark, data_dir, BUREAU_BALANCE)
    return cleaning.clean_bureau_loans(
        loans, monthly_balances, strict_end_dates=strict_end_dates
    )


def clean_bureau_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bureau loans, dropping those whose planned end date and reconciled status conflict."""
    return clean_bureau(spark, data_dir, strict_end_dates=True)


def clean_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last previous application per loan contract, with sentinel days set to null."""
    return cleaning.clean_previous_applications(
        read_table(spark, data_dir, PREVIOUS_APPLICATION)
    )


def clean_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments without nulls, capped at the amount due, with delay and underpayment flag."""
    return cleaning.clean_payments(read_table(spark, data_dir, INSTALLMENTS_PAYMENTS))


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each outlier-prone application column at its IQR fences."""
    df = read_table(spark, data_dir, APPLICATION_TRAIN).select(
        APPLICANT_ID, *CAPPED_COLUMNS
    )
    return outliers.cap_outliers(df, outliers.fit_fences(df, CAPPED_COLUMNS))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications whose income is within the IQR fences."""
    incomes = read_table(spark, data_dir, APPLICATION_TRAIN).select(
        APPLICANT_ID, LABEL, INCOME
    )
    fences = outliers.fit_fences(incomes, [INCOME]).get(INCOME)
    lower, upper = (lit(fence).cast("double") for fence in fences or (None, None))
    inliers = incomes.filter(outliers.within(INCOME, fences))
    return inliers.withColumns({"lower_fence": lower, "upper_fence": upper})


def outlier_fences_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and flag outliers in the scoring batch using fences persisted at training time."""
    store = RevisionStore(spark, new_scratch_path(spark, "fences"))
    store.commit(
        asdict(OutlierTreatment.fit(read_table(spark, data_dir, APPLICATION_TRAIN)))
    )
    treatment = OutlierTreatment.from_dict(store.newest().manifest)
    treated = treatment.for_scoring(read_table(spark, data_dir, APPLICATION_TEST))
    return treated.select(APPLICANT_ID, "income_outlier", *CAPPED_COLUMNS)


def _reconcile_loans(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    return balances.reconcile_status(
        bureau, balances.summarize_balances(bureau_balance)
    )


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bureau loans and end date conflicts by reported, balance and reconciled status."""
    loans = _reconcile_loans(
        read_table(spark, data_dir, BUREAU), read_table(spark, data_dir, BUREAU_BALANCE)
    )
    return (
        loans.fillna({"status_ref": "None"})
        .groupBy("credit_active", "status_ref", "credit_status")
        .agg(
            count("*").alias("n_loans"),
            count_if(balances.end_date_conflicts()).alias("n_end_date_conflicts"),
        )
    )


def _bureau_outcomes(applications: DataFrame, history: CreditHistory) -> DataFrame:
    """Count loans by cleaning outcome, aggregating per applicant before the join to avoid skew."""
    rules = {
        **cleaning.bureau_report_requirements(),
        **cleaning.bureau_status_requirements(),
    }
    outcomes = (
        _reconcile_loans(history.bureau, history.bureau_balance)
        .groupBy(
            APPLICANT_ID, *(condition.alias(name) for name, condition in rules.items())
        )
        .count()
        .join(
            applications.select(APPLICANT_ID, lit(True).alias("scope")),
            APPLICANT_ID,
            "left",
        )
    )
    requirements = {name: col(name) for name in ("scope", *rules)}
    return cleaning.count_outcomes(outcomes, requirements, weight=col("count"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and the rows dropped by each cleaning rule, per history table."""
    history = read_history(spark, data_dir)
    monthly_rules = cleaning.monthly_requirements()
    tables_with_rules = {
        BUREAU_BALANCE.name: (history.bureau_balance, monthly_rules),
        PREVIOUS_APPLICATION.name: (history.previous, cleaning.previous_requirements()),
        POS_CASH_BALANCE.name: (history.pos_cash, monthly_rules),
        INSTALLMENTS_PAYMENTS.name: (
            history.installments,
            cleaning.payment_requirements(history.installments),
        ),
    }
    outcomes = {
        BUREAU.name: _bureau_outcomes(
            read_table(spark, data_dir, APPLICATION_TRAIN), history
        ),
        **{
            name: cleaning.count_outcomes(*args)
            for name, args in tables_with_rules.items()
        },
    }
    return union_named(outcomes, "table_name")
