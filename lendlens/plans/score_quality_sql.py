"""Reference SQL for the exact score quality reports."""

from __future__ import annotations

from lendlens.plans.features_sql import NUMERIC_FEATURES, TRAINING_MART
from lendlens.plans.score_quality import EXTERNAL_SCORES, SEGMENT_COLUMNS
from lendlens.plans.tables_sql import TRAIN, unpivot_columns

_RISKS = f"""(
    SELECT column_name AS score_name, target, 1 - value AS risk
    FROM {unpivot_columns(TRAIN, EXTERNAL_SCORES, keep="target")})"""

_POINTS = f"""(
    SELECT score_name, risk AS threshold, sum(target) AS pos, sum(1 - target) AS neg,
           (sum(sum(target)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - target)) OVER falling)::BIGINT AS fp,
           (sum(sum(target)) OVER score)::BIGINT AS n_positive,
           (sum(sum(1 - target)) OVER score)::BIGINT AS n_negative
    FROM {_RISKS} WHERE risk IS NOT NULL
    GROUP BY score_name, risk
    WINDOW score AS (PARTITION BY score_name),
           falling AS (PARTITION BY score_name ORDER BY risk DESC))"""


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _auc(source: str, group_keys: str, score: str) -> str:
    """Build a query that computes AUC with the rank-sum formula, using average ranks for ties."""
    return f"""
        SELECT {group_keys}, count({score}) FILTER (target = 1) AS n_positive,
               count({score}) FILTER (target = 0) AS n_negative,
               (sum(mean_rank) FILTER (target = 1 AND {score} IS NOT NULL)
                - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
              FROM {source} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY {score} NULLS LAST))
        GROUP BY {group_keys}"""


def _numbered_from_origin(points_sql: str) -> str:
    return f"""(
        WITH points AS {points_sql}
        SELECT score_name, n_positive, n_negative, threshold, tp, fp,
               row_number() OVER (PARTITION BY score_name ORDER BY threshold DESC) AS point_no
        FROM points
        UNION ALL
        SELECT DISTINCT score_name, n_positive, n_negative, NULL, 0, 0, 0 FROM points)"""


_ROC_CORNER_POINTS = f"""(
    FROM {_POINTS}
    WINDOW falling AS (PARTITION BY score_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
         OR pos IS DISTINCT FROM lead(pos) OVER falling
         OR neg IS DISTINCT FROM lead(neg) OVER falling)"""

ROC_CURVE_SQL = f"""
    SELECT score_name, point_no, threshold, fp, tp,
           fp / nullif(n_negative, 0) AS fpr, tp / nullif(n_positive, 0) AS tpr
    FROM {_numbered_from_origin(_ROC_CORNER_POINTS)}"""

PR_CURVE_SQL = f"""
    SELECT score_name, point_no, threshold, tp, fp,
           if(point_no = 0, 1, tp / (tp + fp)) AS precision_score,
           if(point_no = 0, 0, tp / nullif(n_positive, 0)) AS recall_score
    FROM {_numbered_from_origin(_POINTS)}"""

ROC_AUC_SQL = _auc(_RISKS, "score_name", "risk")

BEST_FBETA_THRESHOLD_SQL = f"""
    SELECT score_name, threshold, 17 * tp / (17 * tp + 16 * fn + fp) AS f_beta, tp, fp, fn,
           {_ratio_or_zero("tp", "tp + fp")} AS precision_score, {_ratio_or_zero("tp", "tp + fn")} AS recall_score
    FROM (SELECT *, n_positive - tp AS fn FROM {_POINTS})
    QUALIFY row_number() OVER (PARTITION BY score_name ORDER BY f_beta DESC, threshold) = 1"""

CLASSIFICATION_REPORT_SQL = f"""
    SELECT *, {_ratio_or_zero("tp + tn", "tp + tn + fp + fn")} AS accuracy,
           {_ratio_or_zero("tp", "tp + fp")} AS precision_score, {_ratio_or_zero("tp", "tp + fn")} AS recall_score,
           {_ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_score
    FROM (
        SELECT score_name, threshold,
               count(*) FILTER (target = 0 AND risk <= threshold) AS tn,
               count(*) FILTER (target = 0 AND risk > threshold) AS fp,
               count(*) FILTER (target = 1 AND risk <= threshold) AS fn,
               count(*) FILTER (target = 1 AND risk > threshold) AS tp
        FROM (SELECT *, unnest([4e-2, 4e-1, 5e-1]) AS threshold FROM {_RISKS})
        GROUP BY ALL)"""

SEGMENT_PERFORMANCE_SQL = f"""
    WITH segments AS (
        SELECT column_name, value AS category, target, risk
        FROM {unpivot_columns(TRAIN, SEGMENT_COLUMNS, "VARCHAR", keep="target, 1 - ext_source_2 AS risk")}
        WHERE risk IS NOT NULL)
    SELECT a.column_name, a.category, n_rows, n_positive, n_flagged, auc,
           {_ratio_or_zero("tp", "n_flagged")} AS precision_score,
           {_ratio_or_zero("tp", "n_positive")} AS recall_score
    FROM ({_auc("segments", "column_name, category", "risk")}) AS a JOIN (
        SELECT column_name, category, count(*) AS n_rows,
               count(*) FILTER (risk > 4e-1) AS n_flagged,
               count(*) FILTER (risk > 4e-1 AND target = 1) AS tp
        FROM segments GROUP BY ALL) AS b
      ON a.column_name = b.column_name AND a.category IS NOT DISTINCT FROM b.category"""

TOP_FEATURES_BY_AUC_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC, column_name)::INTEGER
               AS feature_rank,
           column_name AS feature, n_positive + n_negative AS n_values, auc
    FROM ({_auc(unpivot_columns(TRAINING_MART, NUMERIC_FEATURES, keep="target"), "column_name", "value")})
    WHERE auc IS NOT NULL
    QUALIFY feature_rank <= 20"""
