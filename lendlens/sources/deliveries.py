"""Parse delivered bureau CSV files into typed reports and rejected lines.

Each delivery has its own header, and every rejected line needs a line number and a reason. Spark's
CSV reader supports neither, so lines are split and validated with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    floor,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from lendlens.functions.expressions import any_of
from lendlens.sources.schemas import APPLICANT_ID, BUREAU, BUREAU_LOAN_ID

LINE_ID = ("file_id", "line_no")

# Repartition lines in chunks so that a very large file is not parsed by a single task.
_LINES_PER_CHUNK = 10_000

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_FORMED = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "int": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def _fields(line: Column) -> Column:
    """Split a line into raw fields, or return null if its quoting is malformed."""
    matches = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED), matches
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``. Numbers that are malformed or overflow become null."""
    if data_type == "string":
        return text
    number = when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return (
        when(F.abs(number) < float("inf"), number) if data_type == "double" else number
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with the column positions from its file's header."""
    positions = [array_position("header", name).cast("int") for name in BUREAU.columns]
    return (
        files.filter(col("file_name").endswith(".csv"))
        .select("file_id", split("csv_text", r"\r?\n").alias("lines"))
        .withColumn("header", transform(_fields(get("lines", 0)), _unquote))
        .select(
            "file_id",
            "lines",
            array_size("header").alias("width"),
            array(*positions).alias("positions"),
        )
        .select("*", posexplode_outer("lines").alias("offset", "raw_line"))
        .filter((col("offset") > 0) & (col("raw_line") != ""))
        .select(
            "file_id",
            (col("offset") + 1).alias("line_no"),
            "raw_line",
            "width",
            "positions",
        )
        .repartition("file_id", floor(col("line_no") / _LINES_PER_CHUNK))
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse completed files (names ending in ``.csv``) into one row per data line.

    ``reject_reason`` is 'bad_shape', 'bad_number', 'missing_key' or null. Accepted lines populate
    the bureau columns, while rejected lines populate ``raw_line`` instead.
    """
    field_columns = [
        _unquote(get("fields", col("positions")[index] - 1)).alias(name)
        for index, name in enumerate(BUREAU.columns)
    ]
    fields_df = (
        _extract_data_lines(files)
        .withColumn("fields", _fields(col("raw_line")))
        .withColumn("fits", coalesce(array_size("fields") == col("width"), lit(False)))
        .select(*LINE_ID, "raw_line", "fits", *field_columns)
    )
    raw_values = {
        name: when(~col(name).isin("", "NaN"), col(name)) for name in BUREAU.columns
    }
    typed_df = fields_df.withColumns(
        {
            f"typed_{name}": _cast_field(text, BUREAU.types[name])
            for name, text in raw_values.items()
        }
    )
    typed_values = {name: col(f"typed_{name}") for name in BUREAU.columns}
    has_invalid_number = any_of(
        raw_values[name].isNotNull() & typed_values[name].isNull()
        for name in BUREAU.columns_of(*_NUMBER_PATTERNS)
    )
    reject_reason = (
        when(~col("fits"), "bad_shape")
        .when(has_invalid_number, "bad_number")
        .when(
            typed_values[BUREAU_LOAN_ID].isNull() | typed_values[APPLICANT_ID].isNull(),
            "missing_key",
        )
    )
    is_accepted = col("reject_reason").isNull()
    return typed_df.withColumn("reject_reason", reject_reason).select(
        *LINE_ID,
        "reject_reason",
        when(~is_accepted, col("raw_line")).alias("raw_line"),
        *(when(is_accepted, typed_values[name]).alias(name) for name in BUREAU.columns),
    )


def get_accepted_reports(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reject_reason").isNull()).select(
        *BUREAU.columns, *LINE_ID
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(col("reject_reason").isNotNull())
    return rejected.select(*LINE_ID, "raw_line", "reject_reason")


def get_latest_file(
    files: DataFrame, prefix: str, suffix: str = ".csv"
) -> tuple[int, str]:
    """Return the ID and name of the ``<prefix><version><suffix>`` file whose name sorts last."""
    file_name = col("file_name")
    has_version = length(file_name) > len(prefix) + len(suffix)
    latest = (
        files.filter(
            file_name.startswith(prefix) & file_name.endswith(suffix) & has_version
        )
        .select("file_id", "file_name")
        .orderBy(file_name.desc(), desc("file_id"))
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"no delivered file is named {prefix}<version>{suffix}")
    return latest.file_id, latest.file_name
