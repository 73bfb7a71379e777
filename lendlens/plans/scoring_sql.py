"""Reference SQL for the features written by the scoring job's preparation step."""

from lendlens.plans.features_sql import FEATURE_TYPES, SCORING_MART
from lendlens.plans.preparation_sql import KEPT_COLUMNS
from lendlens.plans.tables_sql import unpivot_sql

INFERENCE_FEATURES_SQL = f"""
    SELECT sk_id_curr, column_name AS feature, num_value, text_value
    FROM ({unpivot_sql(SCORING_MART, FEATURE_TYPES)}) JOIN {KEPT_COLUMNS} USING (column_name)"""
