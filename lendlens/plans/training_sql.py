"""Reference SQL for the dataset written by the training job's preparation step."""

from lendlens.plans.features_sql import FEATURE_MART_SQL, NUMERIC_FEATURES
from lendlens.plans.preparation_sql import COLUMN_OUTCOMES

TRAINING_DATASET_SQL = f"""
    SELECT column_name, if(column_name IN {NUMERIC_FEATURES}, 'numeric', 'nominal') AS column_role,
           outcome, if(outcome = 'kept', n_values, NULL) AS n_stored,
           if(outcome = 'kept' AND column_role = 'numeric', mean_value, NULL) AS stored_mean
    FROM {COLUMN_OUTCOMES} JOIN (
        SELECT column_name, count(num_value) + count(text_value) AS n_values,
               avg(num_value) AS mean_value
        FROM ({FEATURE_MART_SQL}) GROUP BY ALL) USING (column_name)"""
