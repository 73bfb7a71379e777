"""Look up the raw history of individual loans and applicants, and explain their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc_nulls_last, map_from_arrays

from lendlens.functions.reshape import string_array_literal, union_all, union_named
from lendlens.operators.attribution import Attributions
from lendlens.operators.balances import ACTIVE, CLOSED_CODE
from lendlens.operators.history import build_mart, filter_history_to_batch
from lendlens.operators.metrics import PROB
from lendlens.operators.ordering import with_row_number
from lendlens.operators.scoping import Keys, filter_by_keys
from lendlens.plans import training
from lendlens.plans.exploration import (
    SERIOUS_OVERDUE_DAYS,
    number_payments,
    suspect_payments,
)
from lendlens.plans.training import Predictor, Preparation
from lendlens.sources.model_store import ModelStore
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_LOAN_ID,
    INSTALLMENTS_PAYMENTS,
    LABEL,
    PREVIOUS_APPLICATION,
    PREVIOUS_LOAN_ID,
    TableSchema,
)
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_history, read_table


def _read_schema_columns(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    return read_table(spark, data_dir, schema).selectExpr(*schema.columns)


def get_loan_histories(
    spark: SparkSession,
    data_dir: str,
    earlier_loans: Keys = (),
    bureau_loans: Keys = (),
) -> DataFrame:
    """Return the payments of ``earlier_loans`` and the monthly balances of ``bureau_loans``.

    Within each loan, payments are numbered in installment order and balances latest first.
    """
    payments = _read_schema_columns(spark, data_dir, INSTALLMENTS_PAYMENTS)
    payments = checkpoint(
        filter_by_keys(payments, PREVIOUS_LOAN_ID, earlier_loans, "days_instalment")
    )
    balances = _read_schema_columns(spark, data_dir, BUREAU_BALANCE)
    balances = checkpoint(
        filter_by_keys(balances, BUREAU_LOAN_ID, bureau_loans, "months_balance")
    )
    latest_first = [desc_nulls_last("months_balance"), desc_nulls_last("status")]
    rows = union_named(
        {
            INSTALLMENTS_PAYMENTS.name: number_payments(payments),
            BUREAU_BALANCE.name: with_row_number(
                balances, BUREAU_LOAN_ID, latest_first, "seq_no"
            ),
        },
        "table_name",
    )
    detail_columns = rows.drop("table_name", PREVIOUS_LOAN_ID, BUREAU_LOAN_ID).columns
    loan_id = coalesce(PREVIOUS_LOAN_ID, BUREAU_LOAN_ID).alias("loan_id")
    return rows.select("table_name", loan_id, *detail_columns)


def get_applicant_loans(
    spark: SparkSession, data_dir: str, applicants: Keys
) -> DataFrame:
    """Return all raw bureau loans and previous applications for the given applicants."""
    loans_by_table = {
        schema.name: filter_by_keys(
            _read_schema_columns(spark, data_dir, schema),
            APPLICANT_ID,
            applicants,
            loan_key,
        )
        for schema, loan_key in (
            (BUREAU, BUREAU_LOAN_ID),
            (PREVIOUS_APPLICATION, PREVIOUS_LOAN_ID),
        )
    }
    rows = union_named(loans_by_table, "table_name")
    return rows.select(
        "table_name", APPLICANT_ID, *rows.drop("table_name", APPLICANT_ID).columns
    )


def explain_scores(store: ModelStore, data_dir: str, applicants: Keys) -> DataFrame:
    """Return the published model's score and feature contributions for each requested application.

    Training applications include their label. Features and attributions are computed only for
    the requested applications; unknown IDs produce no rows.
    """
    version = store.version(store.published().version)
    predictor = Predictor.load(version)
    train_df, test_df = (
        filter_by_keys(
            _read_schema_columns(store.spark, data_dir, schema),
            APPLICANT_ID,
            applicants,
        )
        for schema in (APPLICATION_TRAIN, APPLICATION_TEST)
    )
    batch = checkpoint(
        union_all([train_df, test_df.join(train_df, APPLICANT_ID, "left_anti")])
    )
    mart = build_mart(
        batch, filter_history_to_batch(read_history(store.spark, data_dir), batch)
    )
    encoding = predictor.encoding
    raw_feature_map = map_from_arrays(
        string_array_literal(encoding.unique_names), encoding.unscaled()
    )
    prepared = Preparation.load(version).replay(mart).withColumn("raw", raw_feature_map)
    encoded = encoding.apply(prepared, [APPLICANT_ID, LABEL, "raw"])
    return (
        Attributions.of_model(predictor.model, encoded)
        .breakdown()
        .withColumn("raw_value", col("raw")[col("feature")])
        .select(
            APPLICANT_ID,
            "contribution_rank",
            "feature",
            "raw_value",
            "feature_value",
            "contribution",
            "base_value",
            PROB,
            LABEL,
        )
    )


def _get_seriously_overdue_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = read_table(spark, data_dir, BUREAU)
    overdue_loans = loans.filter(col("credit_day_overdue") > SERIOUS_OVERDUE_DAYS)
    return checkpoint(overdue_loans.select(APPLICANT_ID).distinct())


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of loans with a suspect payment and active loans once reported closed."""
    suspect_ids = suspect_payments(spark, data_dir).select(PREVIOUS_LOAN_ID).distinct()
    active_loans = read_table(spark, data_dir, BUREAU).filter(
        col("credit_active") == ACTIVE
    )
    closed_balances = read_table(spark, data_dir, BUREAU_BALANCE).filter(
        col("status") == CLOSED_CODE
    )
    inconsistent_ids = active_loans.select(BUREAU_LOAN_ID).join(
        closed_balances.select(BUREAU_LOAN_ID).distinct(), BUREAU_LOAN_ID
    )
    return get_loan_histories(
        spark, data_dir, checkpoint(suspect_ids), checkpoint(inconsistent_ids)
    )


def applicant_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans and previous applications of applicants seriously overdue at another lender."""
    return get_applicant_loans(
        spark, data_dir, _get_seriously_overdue_applicants(spark, data_dir)
    )


def explain_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then explain its scores for the seriously overdue applicants."""
    store = training.scratch_store(spark)
    training.train(store, data_dir)
    return explain_scores(
        store, data_dir, _get_seriously_overdue_applicants(spark, data_dir)
    )
