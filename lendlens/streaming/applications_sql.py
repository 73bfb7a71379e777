"""SQL equivalent of the application enrichment stream's final output.

The other streams produce the same results as their batch jobs and reuse those jobs' SQL.
"""

from lendlens.plans.features_sql import HISTORY_TYPES, SCORING_MART

APPLICATION_FEATURES_SQL = f"""
    SELECT sk_id_curr, days_employed, {", ".join(HISTORY_TYPES)} FROM {SCORING_MART}"""
