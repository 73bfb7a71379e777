"""SQL definitions of the expected output of the exact profiling reports."""

from __future__ import annotations

from lendlens.plans.exploration import (
    EXTERNAL_PREFIXES,
    PAST_DAY_COLUMNS,
    MONITORED_COLUMNS,
)
from lendlens.plans.tables_sql import (
    BUREAU_LOANS,
    PAYMENTS,
    TEST,
    TRAIN,
    unpivot_columns,
    table,
    unpivot_tables,
    union_all,
)
from lendlens.sources.schemas import (
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU_BALANCE,
    HISTORY_TABLES,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    RAW_TABLES,
)

_MEASURES = APPLICATION_TEST.columns_of("double")
_CATEGORIES = APPLICATION_TEST.columns_of("string", "int")

UNPIVOTED_NUMERICS = unpivot_tables(
    [
        (APPLICATION_TRAIN, _MEASURES),
        *((s, s.columns_of("int", "double")) for s in HISTORY_TABLES),
    ]
)
_UNPIVOTED_CATEGORIES = unpivot_tables(
    [
        (APPLICATION_TRAIN, ["target", *_CATEGORIES]),
        *((schema, schema.columns_of("string")) for schema in HISTORY_TABLES),
    ],
    "VARCHAR",
)

_STATISTICS = """
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""


def _audit(data_type: str) -> str:
    numeric_expr = "value::DOUBLE" if data_type in ("int", "double") else "NULL::DOUBLE"
    is_text = "value IS NOT NULL" if data_type == "string" else "false"
    return f"""
        SELECT table_name, column_name, '{data_type}' AS data_type,
               sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
               count(value) AS n_distinct, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
               first(value::VARCHAR ORDER BY n DESC, value) FILTER ({is_text}) AS top_value,
               max(n) FILTER ({is_text}) AS top_count
        FROM (SELECT table_name, column_name, value, count(*) AS n
              FROM {unpivot_tables(((s, s.columns_of(data_type)) for s in RAW_TABLES), data_type)}
              GROUP BY ALL)
        GROUP BY table_name, column_name"""


def _histogram(source: str, group_columns: str, n_bins: int) -> str:
    return f"""
        WITH present AS (FROM {source} WHERE value IS NOT NULL),
        ranges AS (
            SELECT {group_columns}, min(value) - if(min(value) = max(value), 0.5, 0) AS range_low,
                   max(value) + if(min(value) = max(value), 0.5, 0) AS range_high
            FROM present GROUP BY ALL),
        binned AS (
            SELECT {group_columns}, value, least({n_bins - 1},
                floor((value - range_low) * {n_bins} / (range_high - range_low))) AS bin_no
            FROM present JOIN ranges USING ({group_columns}))
        SELECT {group_columns}, bin_no::INTEGER AS bin_no, range_low, range_high, count(value) AS n_rows
        FROM (SELECT *, unnest(range({n_bins})) AS bin_no FROM ranges)
        LEFT JOIN binned USING ({group_columns}, bin_no)
        GROUP BY ALL"""


DATA_AUDIT_SQL = f"""
    SELECT table_name, column_name, data_type,
           CASE WHEN starts_with(column_name, 'sk_id_') THEN 'key'
                WHEN column_name = 'target' THEN 'label'
                WHEN data_type = 'string' OR column_name = 'nflag_insured_on_approval'
                  OR data_type = 'int' AND starts_with(table_name, 'application_') THEN 'nominal'
                ELSE 'numeric' END AS column_role,
           * EXCLUDE (table_name, column_name, data_type)
    FROM {union_all(map(_audit, ("bigint", "int", "double", "string")))}"""

NULL_PROFILE_SQL = f"""
    SELECT table_name, column_name, column_role, n_null, n_null / n_rows AS null_share
    FROM ({DATA_AUDIT_SQL}) WHERE n_null > 0"""

TABLE_PROFILE_SQL = f"""
    SELECT table_name, n_rows, count(*)::INTEGER AS n_columns,
           (count(*) FILTER (n_null > 0))::INTEGER AS n_null_columns,
           string_agg(DISTINCT data_type, ',' ORDER BY data_type) AS column_types
    FROM ({DATA_AUDIT_SQL}) GROUP BY ALL"""

NULL_FAMILY_SUMMARY_SQL = f"""
    SELECT count_if(is_sparse)::INTEGER AS n_sparse, count_if(is_external)::INTEGER AS n_external,
           count_if(is_sparse AND is_external)::INTEGER AS n_sparse_external
    FROM (SELECT count(*) - count(value) > 0.4 * count(*) AS is_sparse,
                 regexp_matches(column_name, '^({"|".join(EXTERNAL_PREFIXES)})') AS is_external
          FROM {unpivot_columns(TRAIN, _MEASURES)} GROUP BY column_name)"""

KEY_UNIQUENESS_SQL = "SELECT *, n_rows = n_keys AS is_unique FROM " + union_all(
    f"""SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS n_rows,
               count(*) AS n_keys
        FROM (SELECT DISTINCT {", ".join(s.key)} FROM {s.name})""" for s in RAW_TABLES
)

DUPLICATE_KEYS_SQL = "SELECT * FROM " + union_all(
    f"""SELECT '{schema.name}' AS table_name, {schema.key[0]} AS loan_id,
               {second_key}::BIGINT AS second_key, count(*) AS n_rows, count(DISTINCT t) AS n_versions
        FROM {table(schema)} AS t GROUP BY ALL HAVING count(*) > 1"""
    for schema, second_key in (
        (PREVIOUS_APPLICATION, "sk_id_curr"),
        (BUREAU_BALANCE, "months_balance"),
        (POS_CASH_BALANCE, "months_balance"),
        (INSTALLMENTS_PAYMENTS, "num_instalment_number"),
    )
)

JOIN_COVERAGE_SQL = "SELECT * FROM " + union_all(
    f"""SELECT '{app_table}' AS application_table, '{history_table}' AS history_table,
        (SELECT count(*) FROM {app_table}) AS n_applications,
        (SELECT count(*) FROM {app_table} ANTI JOIN {history_table} USING (sk_id_curr)) AS n_without_history,
        (SELECT count(*) FROM {history_table} SEMI JOIN {app_table} USING (sk_id_curr)) AS n_history_rows,
        (SELECT count(*) FROM {history_table} ANTI JOIN application_train USING (sk_id_curr)
                                  ANTI JOIN application_test USING (sk_id_curr)) AS n_orphan_rows"""
    for app_table in ("application_train", "application_test")
    for history_table in (
        "bureau",
        "previous_application",
        "pos_cash_balance",
        "installments_payments",
    )
)

SENTINEL_VALUES_SQL = f"""
    SELECT table_name, column_name, value AS day_value, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
    FROM {unpivot_tables(PAST_DAY_COLUMNS)}
    WHERE value IS NOT NULL
    GROUP BY table_name, column_name, value
    QUALIFY value > 0"""

SUSPECT_PAYMENTS_SQL = f"""
    SELECT *, (amt_instalment - amt_payment < -2) IS TRUE AS overpaid,
           (days_instalment - days_entry_payment < -1000) IS TRUE AS very_late
    FROM {PAYMENTS} WHERE overpaid OR very_late"""

ORDERED_HISTORY_SQL = f"""
    SELECT sk_id_prev, row_number() OVER (
               PARTITION BY sk_id_prev
               ORDER BY num_instalment_number, days_instalment, days_entry_payment, amt_instalment,
                        amt_payment, sk_id_curr)::INTEGER AS seq_no,
           * EXCLUDE (sk_id_prev)
    FROM {PAYMENTS}"""

SCORING_BATCH_DRIFT_SQL = f"""
    WITH known_numbers AS {unpivot_columns(TRAIN, _MEASURES)},
    known_texts AS {unpivot_columns(TRAIN, _CATEGORIES, "VARCHAR")}
    SELECT column_name, train_null_share, avg((value IS NULL)::INTEGER) AS test_null_share,
           count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above,
           NULL::BIGINT AS n_unseen
    FROM {unpivot_columns(TEST, _MEASURES)} JOIN (
        SELECT column_name, avg((value IS NULL)::INTEGER) AS train_null_share,
               min(value) AS low, max(value) AS high
        FROM known_numbers GROUP BY ALL) USING (column_name)
    GROUP BY column_name, train_null_share
    UNION ALL
    SELECT column_name, train_null_share, avg((value IS NULL)::INTEGER), NULL, NULL,
           count(value) - count(seen)
    FROM {unpivot_columns(TEST, _CATEGORIES, "VARCHAR")}
    LEFT JOIN (SELECT DISTINCT column_name, value, true AS seen FROM known_texts)
        USING (column_name, value)
    JOIN (SELECT column_name, avg((value IS NULL)::INTEGER) AS train_null_share
          FROM known_texts GROUP BY ALL) USING (column_name)
    GROUP BY column_name, train_null_share"""

NOMINAL_PROFILE_SQL = f"""
    SELECT table_name, column_name, count(DISTINCT value) AS n_distinct,
           count(*) - count(value) AS n_null
    FROM {_UNPIVOTED_CATEGORIES} GROUP BY ALL"""

VALUE_COUNTS_SQL = f"""
    SELECT table_name, column_name, category, n_rows,
           row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, category)
               AS category_rank,
           n_distinct, n_null
    FROM (SELECT table_name, column_name, value AS category, count(*) AS n_rows
          FROM {_UNPIVOTED_CATEGORIES} WHERE value IS NOT NULL GROUP BY ALL)
    JOIN ({NOMINAL_PROFILE_SQL}) USING (table_name, column_name)"""

NUMERIC_PROFILE_SQL = f"""
    SELECT table_name, column_name, count(value) AS n_values, count(*) - count(value) AS n_null,
           {_STATISTICS}
    FROM {UNPIVOTED_NUMERICS} GROUP BY ALL"""

HISTORY_GAP_PROFILE_SQL = f"""
    SELECT measure_name, count(value) AS n_values, {_STATISTICS}
    FROM (
        SELECT 'active_enddate', if(credit_active = 'Active', days_credit_enddate, NULL)
        FROM {BUREAU_LOANS}
        UNION ALL
        SELECT 'closed_enddate', if(credit_active = 'Closed', days_credit_enddate, NULL)
        FROM {BUREAU_LOANS}
        UNION ALL
        SELECT 'amount_gap', if(gap < 1e-3, gap, NULL)
        FROM (SELECT amt_instalment - amt_payment AS gap FROM {PAYMENTS})
        UNION ALL
        SELECT 'day_gap', days_instalment - days_entry_payment FROM {PAYMENTS}
    ) AS measures (measure_name, value)
    GROUP BY ALL"""

NUMERIC_HISTOGRAM_SQL = _histogram(
    unpivot_tables([(APPLICATION_TRAIN, _MEASURES), *MONITORED_COLUMNS]),
    "table_name, column_name",
    30,
)

GROUPED_HISTOGRAM_SQL = _histogram(
    f"""(SELECT if(credit_type = 'Credit card', 'Credit card', 'Other') AS loan_group,
                days_credit_enddate AS value
         FROM {BUREAU_LOANS} WHERE credit_active = 'Active')""",
    "loan_group",
    10,
)

BOXPLOT_STATS_SQL = f"""
    WITH series (series_name, value) AS (
        SELECT column_name, value
        FROM {unpivot_columns(TRAIN, ["cnt_children", "amt_income_total", "days_employed"])}
        UNION ALL
        SELECT column_name, value FROM {unpivot_tables(MONITORED_COLUMNS)}
        UNION ALL
        SELECT 'overdue_enddate', if(credit_day_overdue > 90, days_credit_enddate, NULL)
        FROM {BUREAU_LOANS}),
    boxes AS (
        SELECT series_name, {_STATISTICS}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM series GROUP BY series_name)
    SELECT series_name, count(value) AS n_values, q1, q2, q3,
           min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
           max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
           count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
    FROM series JOIN boxes USING (series_name)
    GROUP BY ALL"""
