"""SQL definitions of the expected output of the ingestion jobs."""

from __future__ import annotations

from lendlens.plans.features_sql import bureau_features
from lendlens.plans.tables_sql import BUREAU_LOANS
from lendlens.sources.schemas import BUREAU

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_COLUMNS = ", ".join(BUREAU.columns)

_RAW_FIELDS = ", ".join(
    f"nullif(nullif(fields[list_position(header, '{name}')], ''), 'NaN') AS {name}"
    for name in BUREAU.columns
)
_TYPED_FIELDS = ", ".join(
    f"try_cast(if(reject_reason IS NULL, {name}, NULL) AS {data_type}) AS {name}"
    for name, data_type in BUREAU.types.items()
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"""{name} IS NOT NULL AND (
        regexp_full_match({name}, '-?[0-9]+{"([.][0-9]+)?" if data_type == "double" else ""}')
        AND isfinite(try_cast({name} AS {data_type})::DOUBLE)) IS NOT TRUE"""
    for name, data_type in BUREAU.types.items()
    if data_type != "string"
)

BUREAU_CSV_INGEST_SQL = rf"""
    WITH lines AS (
        SELECT file_id, unnest(texts) AS line, unnest(range(1, len(texts) + 1))::INTEGER AS line_no
        FROM (SELECT file_id, string_split_regex(csv_text, '\r?\n') AS texts
              FROM bureau_files WHERE ends_with(file_name, '.csv'))),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
        FROM lines),
    bound AS (
        SELECT file_id, line_no, len(fields) = len(header) AS fits, {_RAW_FIELDS}
        FROM split
        JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
        WHERE line_no > 1 AND line <> ''),
    checked AS (
        SELECT *, CASE WHEN fits IS NOT TRUE THEN 'bad_shape'
                       WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
                       WHEN sk_id_bureau IS NULL OR sk_id_curr IS NULL THEN 'missing_key'
                  END AS reject_reason
        FROM bound)
    SELECT file_id, line_no, reject_reason, {_TYPED_FIELDS} FROM checked"""

_ACCEPTED = f"""(
    SELECT {_COLUMNS}, file_id, line_no FROM ({BUREAU_CSV_INGEST_SQL})
    WHERE reject_reason IS NULL)"""

LATEST_FILE_SCAN_SQL = f"""
    SELECT file_id, file_name, line_no, {_COLUMNS}
    FROM {_ACCEPTED} JOIN (
        SELECT file_id, file_name FROM bureau_files
        WHERE regexp_full_match(file_name, '(?s)bureau_.+[.]csv')
        ORDER BY file_name DESC, file_id DESC LIMIT 1) USING (file_id)"""

BUREAU_UPSERT_SQL = f"""
    SELECT * FROM (FROM {_ACCEPTED} UNION ALL BY NAME FROM {BUREAU_LOANS})
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau
        ORDER BY days_credit_update DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC) = 1"""

BUREAU_FEATURES_REFRESH_SQL = f"""
    WITH accepted AS {_ACCEPTED}
    SELECT *, sk_id_curr IN (
        SELECT sk_id_curr FROM accepted
        UNION SELECT sk_id_curr FROM bureau SEMI JOIN accepted USING (sk_id_bureau)) AS touched
    FROM ({bureau_features("application_train", f"({BUREAU_UPSERT_SQL})")})"""
