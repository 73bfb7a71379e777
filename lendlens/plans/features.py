"""Build loan-level and application-level history features and join them into the feature mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.functions.reshape import melt
from lendlens.operators import balances, history
from lendlens.sources.csv_files import read_csv, write_csv
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.tables import read_history, read_table

COMPARED_LOOKBACK_YEARS = (1, 3, 6)


def _read_applicant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATION_TRAIN).select(APPLICANT_ID)


def training_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart of cleaned training applications with their 21 history features."""
    # Select only schema columns to prevent leakage: others may be known only after the decision.
    applications = read_table(spark, data_dir, APPLICATION_TRAIN).selectExpr(
        *APPLICATION_TRAIN.columns
    )
    return history.build_mart(applications, read_history(spark, data_dir))


def scoring_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart for the scoring batch, using the same logic as for training."""
    batch = read_table(spark, data_dir, APPLICATION_TEST)
    return history.build_mart(
        batch, history.filter_history_to_batch(read_history(spark, data_dir), batch)
    )


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau loan's latest monthly status, with no lookback limit."""
    return balances.latest_statuses(read_table(spark, data_dir, BUREAU_BALANCE))


def bureau_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau loan's latest state and months past due over a six-year lookback."""
    return balances.summarize_balances(read_table(spark, data_dir, BUREAU_BALANCE))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's exposure and arrears at other lenders."""
    rollup = history.bureau_rollup(
        read_table(spark, data_dir, BUREAU), read_table(spark, data_dir, BUREAU_BALANCE)
    )
    return history.join_rollups(_read_applicant_keys(spark, data_dir), rollup)


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval, recency and amount features from each applicant's previous applications."""
    rollup = history.previous_rollup(read_table(spark, data_dir, PREVIOUS_APPLICATION))
    return history.join_rollups(_read_applicant_keys(spark, data_dir), rollup)


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's loan-months in arrears on previous loans over a six-year lookback."""
    rollup = history.pos_rollup(read_table(spark, data_dir, POS_CASH_BALANCE))
    return history.join_rollups(_read_applicant_keys(spark, data_dir), rollup)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean payment delay and underpayment rate."""
    rollup = history.payment_rollup(read_table(spark, data_dir, INSTALLMENTS_PAYMENTS))
    return history.join_rollups(
        _read_applicant_keys(spark, data_dir), rollup.drop("n_payments")
    )


def credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of requested credit to the applicant's largest previous credit."""
    requested_credit = read_table(spark, data_dir, APPLICATION_TRAIN).select(
        APPLICANT_ID, "amt_credit"
    )
    rollup = history.previous_rollup(read_table(spark, data_dir, PREVIOUS_APPLICATION))
    max_credit = rollup.select(APPLICANT_ID, "max_amt_credit")
    return history.with_credit_ratio(history.join_rollups(requested_credit, max_credit))


def feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the training mart to one row per application and column."""
    return melt(training_mart(spark, data_dir), APPLICANT_ID)


def lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bureau and arrears features for lookback windows of one, three and six years."""
    return history.look_back_comparison(
        _read_applicant_keys(spark, data_dir),
        read_table(spark, data_dir, BUREAU),
        read_table(spark, data_dir, BUREAU_BALANCE),
        read_table(spark, data_dir, POS_CASH_BALANCE),
        COMPARED_LOOKBACK_YEARS,
    )


def feature_table_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the scoring mart as CSV, then read it back and return it in long format."""
    path = path or new_scratch_path(spark, "export")
    mart = scoring_mart(spark, data_dir)
    write_csv(mart, path)
    return melt(read_csv(spark, path, dict(mart.dtypes)), APPLICANT_ID)
