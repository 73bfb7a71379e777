"""Reports on the discriminatory power of external risk scores and individual features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, posexplode

from lendlens.functions.reshape import (
    SERIES,
    VALUE,
    explode_zipped,
    small_table,
    string_array_literal,
    union_named,
)
from lendlens.operators import metrics
from lendlens.operators.metrics import DEFAULT_THRESHOLD
from lendlens.operators.ordering import top_k
from lendlens.plans.features import training_mart
from lendlens.plans.training import SCORING_THRESHOLD
from lendlens.sources.schemas import APPLICATION_TRAIN, LABEL, get_columns_by_role
from lendlens.sources.tables import read_table

# Scores range from 0 to 1 and higher is safer, so risk is 1 - score.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
RISK = "risk"

# Decision thresholds: tuned for recall, published for scoring, and the classifier default.
OPERATING_THRESHOLDS = (0.04, SCORING_THRESHOLD, DEFAULT_THRESHOLD)

SEGMENT_COLUMNS = (
    "code_gender",
    "name_contract_type",
    "name_education_type",
    "occupation_type",
    "organization_type",
)

_BY_SCORE = ["score_name"]


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and risk, one row per training application and external score."""
    risks = explode_zipped(
        score_name=string_array_literal(EXTERNAL_SCORES),
        risk=array(*(1 - col(name) for name in EXTERNAL_SCORES)),
    )
    return read_table(spark, data_dir, APPLICATION_TRAIN).select(LABEL, risks)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of each external score."""
    return metrics.roc_points(_read_risk_scores(spark, data_dir), _BY_SCORE, RISK)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve of each external score."""
    return metrics.precision_recall_points(
        _read_risk_scores(spark, data_dir), _BY_SCORE, RISK
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score. All-null scores still get a row."""
    auc_df = metrics.exact_auc(_read_risk_scores(spark, data_dir), _BY_SCORE, RISK)
    score_names = small_table(spark, zip(EXTERNAL_SCORES), "score_name string")
    return score_names.join(broadcast(auc_df), _BY_SCORE, "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external score's AUC to within 0.002 using a fixed-size histogram."""
    applications = read_table(spark, data_dir, APPLICATION_TRAIN)
    auc_by_score = {
        name: metrics.binned_auc(
            applications.select(LABEL, (1 - col(name)).alias(RISK)), RISK
        )
        for name in EXTERNAL_SCORES
    }
    return union_named(auc_by_score, "score_name").withColumnRenamed("auc", "est_auc")


def best_fbeta_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F-beta per external score (beta=4, favoring recall)."""
    return metrics.find_best_threshold(
        _read_risk_scores(spark, data_dir), _BY_SCORE, RISK
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and metrics per external score and operating threshold."""
    group_keys = [*_BY_SCORE, "threshold"]
    risk_df = _read_risk_scores(spark, data_dir).withColumn(
        "threshold", explode(lit([*OPERATING_THRESHOLDS]))
    )
    report = metrics.confusion_report(risk_df, group_keys, RISK, col("threshold"))
    combinations = [
        (name, threshold)
        for name in EXTERNAL_SCORES
        for threshold in OPERATING_THRESHOLDS
    ]
    combinations_df = small_table(
        spark, combinations, "score_name string, threshold double"
    )
    return combinations_df.join(broadcast(report), group_keys, "left").fillna(0)


def segment_performance(
    spark: SparkSession, data_dir: str, score: str = "ext_source_2"
) -> DataFrame:
    """Report a score's AUC, precision and recall for each applicant segment."""
    segments = explode_zipped(
        column_name=string_array_literal(SEGMENT_COLUMNS),
        category=array(*SEGMENT_COLUMNS),
    )
    risk_df = read_table(spark, data_dir, APPLICATION_TRAIN).select(
        LABEL, (1 - col(score)).alias(RISK), segments
    )
    group_keys = ["column_name", "category"]
    report = metrics.performance_report(risk_df, group_keys, RISK, SCORING_THRESHOLD)
    return report.withColumn("n_flagged", col("tp") + col("fp")).select(
        *group_keys,
        "n_rows",
        "n_positive",
        "n_flagged",
        "auc",
        "precision_score",
        "recall_score",
    )


def top_features_by_auc(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` numeric features whose univariate AUC is furthest above or below 0.5."""
    mart = training_mart(spark, data_dir)
    numeric_columns = get_columns_by_role(mart.dtypes, "numeric")
    long_df = mart.select(
        LABEL, posexplode(array(*numeric_columns)).alias(SERIES, VALUE)
    )
    auc_df = (
        metrics.exact_auc(long_df, [SERIES], VALUE)
        .filter(col("auc").isNotNull())
        .select(
            string_array_literal(numeric_columns)[col(SERIES)].alias("feature"),
            expr("n_positive + n_negative AS n_values"),
            "auc",
        )
    )
    # Round so that floating-point error does not break ties between equal AUCs.
    separation = F.round(F.abs(col("auc") - 0.5), 9)
    return top_k(auc_df, k, [separation.desc(), "feature"], "feature_rank")
