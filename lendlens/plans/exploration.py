"""Profiling reports on the contents, distributions and data quality of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, when

from lendlens.functions.expressions import any_of, holds
from lendlens.functions.reshape import VALUE, union_named
from lendlens.operators import keys, profiling, sketches
from lendlens.operators.balances import ACTIVE, CLOSED
from lendlens.operators.cleaning import AMOUNT_TOLERANCE, PLAN_DAY_COLUMNS
from lendlens.operators.drift import compare_batch
from lendlens.operators.ordering import with_row_number
from lendlens.operators.profiling import COLUMN_ID, Tables
from lendlens.operators.pruning import MAX_NULL_SHARE
from lendlens.operators.scoping import Keys, filter_by_keys
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    HISTORY_TABLES,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    PREVIOUS_LOAN_ID,
    RAW_TABLES,
)
from lendlens.sources.tables import read_columns, read_table, read_tables

# Prefixes of externally sourced application columns: scores and building measurements.
EXTERNAL_PREFIXES = tuple("""
    ext_source_ apartments_ basementarea_ years_beginexpluatation_ years_build_ commonarea_
    elevators_ entrances_ floorsmax_ floorsmin_ landarea_ livingapartments_ livingarea_
    nonlivingapartments_ nonlivingarea_ totalarea_
    """.split())

# History columns whose distributions inform the cleaning rules.
MONITORED_COLUMNS = (
    (
        BUREAU,
        (
            "days_credit_update",
            "credit_day_overdue",
            "days_credit_enddate",
            "days_enddate_fact",
        ),
    ),
    (PREVIOUS_APPLICATION, ("days_last_due",)),
    (POS_CASH_BALANCE, ("sk_dpd",)),
)

# Day offset columns that should never fall after the application date.
PAST_DAY_COLUMNS = (
    (APPLICATION_TRAIN, ("days_employed",)),
    (BUREAU, ("days_credit_update",)),
    (PREVIOUS_APPLICATION, PLAN_DAY_COLUMNS),
)

# Thresholds above which a loan is seriously overdue or a payment is flagged for review.
SERIOUS_OVERDUE_DAYS = 90
SUSPECT_OVERPAYMENT = 2
SUSPECT_DELAY_DAYS = 1000

_APPLICATION_MEASURES = (APPLICATION_TRAIN, APPLICATION_TRAIN.columns_of("double"))
_APPLICANT_KEYED_TABLES = [
    schema for schema in HISTORY_TABLES if APPLICANT_ID in schema.types
]


def _read_numeric_columns(spark: SparkSession, data_dir: str) -> Tables:
    """Read the application measures and all numeric non-ID columns of the history tables."""
    history_columns = [
        (schema, schema.columns_of("int", "double")) for schema in HISTORY_TABLES
    ]
    return read_columns(spark, data_dir, [_APPLICATION_MEASURES, *history_columns])


def _read_categorical_columns(spark: SparkSession, data_dir: str) -> Tables:
    """Read the categorical application columns, the label and the history string columns."""
    columns = [(APPLICATION_TRAIN, APPLICATION_TRAIN.columns_of("string", "int"))]
    columns += [
        (s, s.columns_of("string"))
        for s in (BUREAU, BUREAU_BALANCE, PREVIOUS_APPLICATION)
    ]
    return read_columns(spark, data_dir, columns)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, null distribution and column types of each raw table."""
    return profiling.describe_tables(read_tables(spark, data_dir, RAW_TABLES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, null count and null rate of each raw column that contains nulls."""
    nulls = profiling.count_nulls(read_tables(spark, data_dir, RAW_TABLES)).filter(
        "n_null > 0"
    )
    return nulls.selectExpr(
        *COLUMN_ID, "column_role", "n_null", "n_null / n_rows AS null_share"
    )


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, role, null and distinct counts, range and mode of every raw column."""
    return profiling.audit_columns(read_tables(spark, data_dir, RAW_TABLES)).drop(
        "total"
    )


def null_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the application measures that are mostly null, externally sourced, or both."""
    sparse = col("n_null") > MAX_NULL_SHARE * col("n_rows")
    external = any_of(
        col("column_name").startswith(prefix) for prefix in EXTERNAL_PREFIXES
    )
    filters = {
        "n_sparse": sparse,
        "n_external": external,
        "n_sparse_external": sparse & external,
    }
    nulls = profiling.count_nulls(
        read_columns(spark, data_dir, [_APPLICATION_MEASURES])
    )
    return nulls.agg(
        *(count_if(c).cast("int").alias(name) for name, c in filters.items())
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw table's natural key is unique."""
    tables = read_tables(spark, data_dir, RAW_TABLES)
    counts = {s.name: keys.count_keys(tables[s.name], s.key) for s in RAW_TABLES}
    return union_named(counts, "table_name")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate composite keys in the history tables and whether their rows conflict."""
    table_keys = [(PREVIOUS_APPLICATION, (PREVIOUS_LOAN_ID, APPLICANT_ID))]
    table_keys += [
        (s, s.key) for s in (BUREAU_BALANCE, POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS)
    ]
    duplicates = {
        schema.name: keys.find_duplicate_keys(
            read_table(spark, data_dir, schema), key
        ).selectExpr(
            f"{key[0]} AS loan_id",
            f"bigint({key[1]}) AS second_key",
            "n_rows",
            "n_versions",
        )
        for schema, key in table_keys
    }
    return union_named(duplicates, "table_name")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched applicants and orphan rows for each history table with an applicant ID."""
    applications = read_tables(spark, data_dir, APPLICATION_TABLES)
    return keys.coverage(
        applications,
        read_tables(spark, data_dir, _APPLICANT_KEYED_TABLES),
        APPLICANT_ID,
    )


def sentinel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentinel and future values in day offset columns that should be in the past."""
    counts = profiling.count_positive_values(
        read_columns(spark, data_dir, PAST_DAY_COLUMNS)
    )
    return counts.withColumnRenamed(VALUE, "day_value")


def suspect_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed the overpayment or delay threshold, for review."""
    overpaid = col("amt_payment") - col("amt_instalment") > SUSPECT_OVERPAYMENT
    very_late = col("days_entry_payment") - col("days_instalment") > SUSPECT_DELAY_DAYS
    anomalies = read_table(spark, data_dir, INSTALLMENTS_PAYMENTS).filter(
        overpaid | very_late
    )
    return anomalies.withColumns(
        {"overpaid": holds(overpaid), "very_late": holds(very_late)}
    )


def number_payments(payments: DataFrame) -> DataFrame:
    """Number each loan's payments from 1, in instalment order."""
    numeric_columns = INSTALLMENTS_PAYMENTS.columns_of("int", "double")
    sort_order = [asc_nulls_last(name) for name in (*numeric_columns, APPLICANT_ID)]
    numbered = with_row_number(payments, PREVIOUS_LOAN_ID, sort_order, "seq_no")
    return numbered.select(PREVIOUS_LOAN_ID, "seq_no", APPLICANT_ID, *numeric_columns)


def ordered_history(
    spark: SparkSession, data_dir: str, loans: Keys | None = None
) -> DataFrame:
    """Return payments with a per-loan sequence number, optionally filtered to ``loans``."""
    payments = read_table(spark, data_dir, INSTALLMENTS_PAYMENTS)
    if loans is not None:
        payments = filter_by_keys(payments, PREVIOUS_LOAN_ID, loans, "days_instalment")
    return number_payments(payments).withColumn("seq_no", col("seq_no").cast("int"))


def scoring_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between the training data and the scoring batch."""
    training = read_table(spark, data_dir, APPLICATION_TRAIN)
    return compare_batch(training, read_table(spark, data_dir, APPLICATION_TEST))


def nominal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality and null count of each categorical column."""
    return profiling.describe_nominal(_read_categorical_columns(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of each categorical column, including the label's class balance."""
    return profiling.count_values(_read_categorical_columns(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of every numeric column."""
    return profiling.describe_numeric(_read_numeric_columns(spark, data_dir))


def history_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions of end dates by loan status, overpayments and payment timing."""
    status = col("credit_active")
    end_date = col("days_credit_enddate")
    unpaid = col("amt_instalment") - col("amt_payment")
    measures = {
        BUREAU.name: read_table(spark, data_dir, BUREAU).select(
            when(status == ACTIVE, end_date).alias("active_enddate"),
            when(status == CLOSED, end_date).alias("closed_enddate"),
        ),
        INSTALLMENTS_PAYMENTS.name: read_table(
            spark, data_dir, INSTALLMENTS_PAYMENTS
        ).select(
            when(unpaid < AMOUNT_TOLERANCE, unpaid).alias("amount_gap"),
            (col("days_instalment") - col("days_entry_payment")).alias("day_gap"),
        ),
    }
    profile = profiling.describe_numeric(measures).drop("table_name", "n_null")
    return profile.withColumnRenamed("column_name", "measure_name")


def numeric_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of the application measures and monitored history columns."""
    tables = read_columns(spark, data_dir, [_APPLICATION_MEASURES, *MONITORED_COLUMNS])
    return profiling.compute_histograms(tables, n_bins)


def grouped_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute histograms of planned end dates for active credit cards and other active loans."""
    is_card = col("credit_type").eqNullSafe("Credit card")
    end = col("days_credit_enddate")
    groups = (
        read_table(spark, data_dir, BUREAU)
        .filter(col("credit_active") == ACTIVE)
        .select(
            when(is_card, end).alias("Credit card"), when(~is_card, end).alias("Other")
        )
    )
    bins = profiling.compute_histograms({BUREAU.name: groups}, n_bins).drop(
        "table_name"
    )
    return bins.withColumnRenamed("column_name", "loan_group")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the outlier-prone columns."""
    outlier_columns = (
        APPLICATION_TRAIN,
        ("cnt_children", "amt_income_total", "days_employed"),
    )
    tables = read_columns(spark, data_dir, [outlier_columns, *MONITORED_COLUMNS])
    seriously_overdue = col("credit_day_overdue") > SERIOUS_OVERDUE_DAYS
    tables[BUREAU.name] = tables[BUREAU.name].withColumn(
        "overdue_enddate", when(seriously_overdue, col("days_credit_enddate"))
    )
    stats = profiling.compute_boxplot_stats(tables).drop("table_name")
    return stats.withColumnRenamed("column_name", "series_name")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of every numeric column in a single pass."""
    return sketches.estimate_quartiles(_read_numeric_columns(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every history column in a single pass."""
    return sketches.estimate_distinct(read_tables(spark, data_dir, HISTORY_TABLES))


def approx_heavy_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants with over 1% of a history table's rows, which would cause join skew."""
    tables = read_tables(spark, data_dir, _APPLICANT_KEYED_TABLES)
    hot_keys = {
        name: sketches.find_heavy_hitters(table, APPLICANT_ID)
        for name, table in tables.items()
    }
    return union_named(hot_keys, "table_name").withColumnRenamed("n_rows", "est_rows")
