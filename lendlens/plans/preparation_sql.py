"""Reference SQL for the pruning, weighting and encoding reports."""

from __future__ import annotations

from lendlens.plans.cleaning_sql import CLEANED_TYPES
from lendlens.plans.features_sql import (
    FEATURE_MART_SQL,
    FEATURE_TYPES,
    NUMERIC_FEATURES,
    SCORING_MART,
    TRAINING_MART,
)
from lendlens.plans.tables_sql import TEST, TRAIN, unpivot_columns
from lendlens.sources.schemas import APPLICATION_TEST

_NOMINAL = APPLICATION_TEST.columns_of("string", "int")
_TEXTS = [name for name, data_type in CLEANED_TYPES.items() if data_type == "string"]


def _scaled(training_sql: str, batch_sql: str, columns: list[str]) -> str:
    return f"""(
        SELECT sk_id_curr, column_no, column_name,
               (value - low) / if(high = low, 1, high - low) AS scaled_value
        FROM {unpivot_columns(batch_sql, columns, keep="sk_id_curr")} LEFT JOIN (
            SELECT column_name, min(value) AS low, max(value) AS high
            FROM {unpivot_columns(training_sql, columns)} GROUP BY ALL) USING (column_name))"""


FREQUENT_CATEGORIES_SQL = f"""
    SELECT column_name, value AS category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER
               AS category_rank
    FROM {unpivot_columns("application_train", _NOMINAL, "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    HAVING count(*) > (SELECT round_even(count(*) / 50, 0) FROM application_train)"""

DROP_SINGLE_CATEGORY_SQL = f"""
    SELECT column_name, count(category)::INTEGER AS n_frequent, count(category) = 1 AS dropped
    FROM (SELECT unnest({_NOMINAL}) AS column_name)
    LEFT JOIN ({FREQUENT_CATEGORIES_SQL}) USING (column_name)
    GROUP BY column_name"""

DROP_HEAVY_NULL_SQL = f"""
    SELECT column_name, count(*) - count(num_value) - count(text_value) AS n_null,
           ceil(0.4 * count(*))::BIGINT AS max_null, n_null > max_null AS dropped
    FROM ({FEATURE_MART_SQL}) WHERE column_name <> 'target'
    GROUP BY column_name"""

CORRELATION_MATRIX_SQL = f"""
    WITH features AS MATERIALIZED {unpivot_columns(TRAINING_MART, NUMERIC_FEATURES, keep="sk_id_curr")}
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           count(a.value + b.value) AS n_pairs,
           if(a.column_name = b.column_name, 1, nullif(corr(a.value, b.value), 'NaN'::DOUBLE))
               AS pearson_r
    FROM features AS a JOIN features AS b USING (sk_id_curr)
    GROUP BY a.column_name, b.column_name"""

DROP_CORRELATED_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT unnest({NUMERIC_FEATURES}) AS column_name,
               unnest(range(1, {len(NUMERIC_FEATURES) + 1}))::INTEGER AS column_no),
    alike AS MATERIALIZED (FROM ({CORRELATION_MATRIX_SQL}) WHERE pearson_r > 0.8),
    rivals AS MATERIALIZED (
        SELECT column_no, column_name, list(column_a) AS names
        FROM numbered JOIN alike ON column_b = column_name GROUP BY ALL),
    walk (column_no, survivors, dropped_by) AS (
        SELECT 0, []::VARCHAR[], NULL::VARCHAR
        UNION ALL
        SELECT column_no, if(rival IS NULL, list_append(survivors, column_name), survivors), rival
        FROM (SELECT rivals.*, survivors, [s FOR s IN survivors IF s IN names][1] AS rival
              FROM walk JOIN rivals ON rivals.column_no = walk.column_no + 1))
    SELECT column_name, column_no, dropped_by IS NOT NULL AS dropped, dropped_by, pearson_r
    FROM numbered JOIN walk USING (column_no)
    LEFT JOIN alike ON column_a = dropped_by AND column_b = column_name"""

COLUMN_OUTCOMES = f"""(
    SELECT column_name, CASE
        WHEN column_name IN (SELECT column_name FROM ({DROP_SINGLE_CATEGORY_SQL}) WHERE dropped)
            THEN 'single_category'
        WHEN column_name IN (SELECT column_name FROM ({DROP_CORRELATED_SQL}) WHERE dropped)
            THEN 'correlated'
        WHEN column_name IN (SELECT column_name FROM ({DROP_HEAVY_NULL_SQL}) WHERE dropped)
            THEN 'heavy_null'
        ELSE 'kept' END AS outcome
    FROM (SELECT unnest({list(FEATURE_TYPES)}) AS column_name))"""

KEPT_COLUMNS = f"(SELECT column_name FROM {COLUMN_OUTCOMES} WHERE outcome = 'kept')"

COMPLETE_CASES_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER () AS share_before,
           n_complete / nullif(sum(n_complete) OVER (), 0) AS share_after
    FROM (
        SELECT target, count(*) AS n_rows, count(*) FILTER (n_missing = 0) AS n_complete,
               sum(n_missing)::BIGINT AS n_missing_values
        FROM (SELECT sk_id_curr, target, count(*) - count(value) AS n_missing
              FROM {unpivot_columns(TRAINING_MART, NUMERIC_FEATURES, keep="sk_id_curr, target")}
              JOIN {KEPT_COLUMNS} USING (column_name) GROUP BY ALL)
        GROUP BY target)"""

CLASS_WEIGHTS_SQL = """
    SELECT target, count(*) AS n_class,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM application_train GROUP BY target"""

SAMPLE_WEIGHTS_SQL = f"""
    SELECT sk_id_curr, target, n_class, class_weight AS sample_weight
    FROM application_train JOIN ({CLASS_WEIGHTS_SQL}) USING (target)"""

ENCODER_CATEGORIES_SQL = f"""
    SELECT column_name, category, (category_rank - n_left_out)::INTEGER AS level_no,
           replace(translate(column_name || '_' || category, '- ,/:', '__'), '__', '_') AS feature
    FROM (
        SELECT *, (count(*) OVER (PARTITION BY column_name) = n_distinct)::INTEGER AS n_left_out
        FROM ({FREQUENT_CATEGORIES_SQL}) JOIN (
            SELECT column_name, count(*) AS n_distinct
            FROM (SELECT DISTINCT * FROM {unpivot_columns("application_train", _TEXTS, "VARCHAR")})
            GROUP BY ALL) USING (column_name))
    WHERE category_rank > n_left_out"""

_INDICATORS = f"""(
    SELECT *, (value IS NOT DISTINCT FROM category)::INTEGER AS is_set
    FROM {unpivot_columns("application_test", _TEXTS, "VARCHAR", keep="sk_id_curr")}
    JOIN ({ENCODER_CATEGORIES_SQL}) USING (column_name))"""

ONE_HOT_ENCODE_SQL = (
    f"SELECT sk_id_curr, column_name, level_no, feature, is_set FROM {_INDICATORS}"
)

MINMAX_SCALE_SQL = f"""
    SELECT sk_id_curr, column_name, scaled_value
    FROM {_scaled(TRAIN, TEST, APPLICATION_TEST.columns_of("double"))}"""

DESIGN_MATRIX_SQL = f"""
    SELECT sk_id_curr,
           row_number() OVER (
               PARTITION BY sk_id_curr ORDER BY level_no > 0, column_no, level_no)::INTEGER
               AS feature_no,
           feature, feature_value
    FROM (
        SELECT sk_id_curr, column_no, column_name, 0 AS level_no, column_name AS feature,
               scaled_value AS feature_value
        FROM {_scaled(TRAINING_MART, SCORING_MART, NUMERIC_FEATURES)}
        UNION ALL
        SELECT sk_id_curr, column_no, column_name, level_no, feature, is_set FROM {_INDICATORS})
    JOIN {KEPT_COLUMNS} USING (column_name)"""
