"""Evaluate risk scores against binary labels: ROC/PR curves, AUC, thresholds and confusion counts.

Functions take scored rows and compute metrics per ``by`` group, so one job covers many models,
splits or segments. Rows without a score are ignored. A single scan counts the rows per distinct
score, and only those counts are sorted, partitioned into slices of the score range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from lendlens.functions.expressions import holds, ratio_or_zero
from lendlens.operators import ordering
from lendlens.operators.ordering import SLICE, running_totals, sum_preceding
from lendlens.sources.schemas import LABEL
from lendlens.sources.scratch import checkpoint

PROB = "prob"

# The default decision threshold of a binary classifier.
DEFAULT_THRESHOLD = 0.5

# Beta for the F-beta score. Favours recall, as a missed default costs far more than a false positive.
RECALL_WEIGHT = 4

# This many quantile bins keep the AUC approximation error below 0.002.
AUC_BINS = 512


def with_prediction(
    scored: DataFrame,
    threshold: float | Column = DEFAULT_THRESHOLD,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``pred``: 1 if the probability exceeds the threshold, or equals it when ``inclusive``."""
    predicted_pos = col(PROB) >= threshold if inclusive else col(PROB) > threshold
    return scored.withColumn("pred", predicted_pos.cast("int"))


def _select_scores(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    return df.select(*by, col(score_col).cast("double").alias("threshold"), LABEL)


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("pos"),
        count_if(col(LABEL) == 0).alias("neg"),
    ]


def _count_by_score(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Count positives and negatives per distinct score, and assign slices by descending score."""
    counts = checkpoint(
        _select_scores(df, by, score_col)
        .groupBy(*by, "threshold")
        .agg(*_class_counts())
    )
    # Filter after the checkpoint so that Spark does not compute the model score twice per row.
    counts = counts.dropna(subset="threshold")
    cuts = ordering.quantile_cuts(counts, "threshold")
    binned = ordering.with_bucket(counts, "threshold", cuts, "bin")
    return ordering.assign_slices(binned, by, -col("bin"))


def _descending_threshold() -> Column:
    return -col("threshold")


def _with_cumulative_counts(score_counts: DataFrame) -> DataFrame:
    """Add ``tp`` and ``fp`` at or above each threshold, with ``tp_total`` and ``fp_total``."""
    return running_totals(
        score_counts, [_descending_threshold()], tp=col("pos"), fp=col("neg")
    )


def _merge_score_counts(
    score_counts: DataFrame,
    by: Sequence[str],
    order_by: Column,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum counts and concordant pairs per group. ``order_by`` must sort by descending score."""
    positives_above = sum_preceding(
        "pos", Window.partitionBy(*by).orderBy(order_by)
    ).cast("double")
    return (
        score_counts.withColumn("wins", col("wins") + positives_above * col("neg"))
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("pos", "neg", "wins", *count_cols)))
    )


def _with_tie_credit(score_counts: DataFrame) -> DataFrame:
    return score_counts.withColumn("wins", 0.5 * col("pos") * col("neg"))


def _aggregate_group_totals(
    score_counts: DataFrame, by: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate score counts in two stages: per slice, then per group."""
    slice_totals = _merge_score_counts(
        _with_tie_credit(score_counts),
        [*by, SLICE],
        _descending_threshold(),
        count_cols,
    )
    return _merge_score_counts(slice_totals, by, col(SLICE), count_cols)


def _auc_expr() -> Column:
    return try_divide("wins", col("pos").cast("double") * col("neg")).alias("auc")


def _select_auc(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    class_sizes = col("pos").alias("n_positive"), col("neg").alias("n_negative")
    return totals.select(*by, *class_sizes, _auc_expr())


def exact_auc(
    df: DataFrame, by: Sequence[str] = (), score_col: str = PROB
) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs; ties count as half."""
    return _select_auc(
        _aggregate_group_totals(_count_by_score(df, by, score_col), by), by
    )


def binned_auc(
    df: DataFrame, score_col: str = PROB, n_bins: int = AUC_BINS
) -> DataFrame:
    """Estimate the AUC from a fixed-size histogram, without shuffling any scores.

    The cut points are quantiles of the positive class, and each gets its own bin. Only pairs
    between adjacent cut points are miscounted as ties, so the error stays below ``1 / n_bins``.
    """
    scored = _select_scores(df, (), score_col).dropna(subset="threshold")
    cuts = ordering.quantile_cuts(scored.filter(col(LABEL) == 1), "threshold", n_bins)
    cuts += [math.nextafter(cut, math.inf) for cut in cuts]
    binned = ordering.with_bucket(scored, "threshold", cuts, "bin")
    histogram = binned.groupBy("bin").agg(*_class_counts())
    return _select_auc(
        _merge_score_counts(_with_tie_credit(histogram), (), -col("bin")), ()
    )


def _prepend_origin(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepend point 0, which has no positive predictions, to each group's curve."""
    point = "struct(point_no, threshold, tp, fp)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    expanded = expr(
        f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))"
    )
    return points.select(*by, "tp_total", "fp_total", expanded)


def roc_points(
    df: DataFrame, by: Sequence[str] = (), score_col: str = PROB
) -> DataFrame:
    """Compute the ROC curve, dropping intermediate points between two identical steps."""
    step = struct("pos", "neg")
    steps = ordering.with_lead(
        _count_by_score(df, by, score_col), _descending_threshold(), step, "next_step"
    )
    is_first = (col("tp") == col("pos")) & (col("fp") == col("neg"))
    corners = _with_cumulative_counts(steps).filter(
        is_first | ~holds(step == col("next_step"))
    )
    numbered = running_totals(
        checkpoint(corners), [_descending_threshold()], point_no=lit(1)
    )
    return _prepend_origin(numbered, by).select(
        *by,
        "point_no",
        "threshold",
        "fp",
        "tp",
        try_divide("fp", "fp_total").alias("fpr"),
        try_divide("tp", "tp_total").alias("tpr"),
    )


def precision_recall_points(
    df: DataFrame, by: Sequence[str] = (), score_col: str = PROB
) -> DataFrame:
    """Compute precision and recall at each distinct score, starting from precision 1, recall 0."""
    increments = {"tp": col("pos"), "fp": col("neg"), "point_no": lit(1)}
    points = running_totals(
        _count_by_score(df, by, score_col), [_descending_threshold()], **increments
    )
    tp = col("tp")
    is_origin = col("point_no") == 0
    return _prepend_origin(points, by).select(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        when(is_origin, 1.0).otherwise(tp / (tp + col("fp"))).alias("precision_score"),
        when(is_origin, 0.0)
        .otherwise(try_divide(tp, "tp_total"))
        .alias("recall_score"),
    )


def find_best_threshold(
    df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = PROB,
    beta: float = RECALL_WEIGHT,
) -> DataFrame:
    """Find the inclusive threshold that maximises F-beta, choosing the lowest on ties."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    f_beta = ratio_or_zero((1 + beta**2) * tp, (1 + beta**2) * tp + beta**2 * fn + fp)
    candidates = (
        _with_cumulative_counts(_count_by_score(df, by, score_col))
        .withColumn("fn", col("tp_total") - tp)
        .withColumn("f_beta", f_beta)
    )
    best = max_by(
        struct("threshold", "f_beta", "tp", "fp", "fn"),
        struct("f_beta", _descending_threshold()),
    )
    return (
        candidates.groupBy(*by)
        .agg(best.alias("best"))
        .select(*by, "best.*")
        .withColumn("precision_score", ratio_or_zero(tp, tp + fp))
        .withColumn("recall_score", ratio_or_zero(tp, tp + fn))
    )


def _with_rates(confusion_counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return confusion_counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + tn + fp + fn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_report(
    df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = PROB,
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 at an exclusive threshold."""
    predicted_pos = col(score_col) > threshold
    actual_pos = col(LABEL) == 1
    counts = df.groupBy(*by).agg(
        count_if(~predicted_pos & ~actual_pos).alias("tn"),
        count_if(predicted_pos & ~actual_pos).alias("fp"),
        count_if(~predicted_pos & actual_pos).alias("fn"),
        count_if(predicted_pos & actual_pos).alias("tp"),
    )
    return _with_rates(counts)


def performance_report(
    df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = PROB,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute row counts, AUC and confusion metrics per group, including groups with null keys."""
    predicted_pos = (col("threshold") > threshold).cast("int")
    counts = {
        "tn": col("neg") * (1 - predicted_pos),
        "fp": col("neg") * predicted_pos,
        "fn": col("pos") * (1 - predicted_pos),
        "tp": col("pos") * predicted_pos,
    }
    totals = _aggregate_group_totals(
        _count_by_score(df, by, score_col).withColumns(counts), by, list(counts)
    )
    sizes = expr("pos + neg AS n_rows"), expr("pos AS n_positive")
    return _with_rates(totals.select(*by, *sizes, _auc_expr(), *counts))
