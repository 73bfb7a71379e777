"""Read large CSV files in parallel, even when their quoted fields contain line breaks.

In a well-formed file, a line starts inside a quoted field if and only if an odd number of quotes
precedes it. Quotes are counted within each file block, and a cumulative sum over the per-block
totals gives each block its starting count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    rank,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'{_OPEN_FIELD}"|[^",\r]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\r?\z"
# A quote that does not start its field, as in 5" disk, is treated as a literal character.
_LENIENT_FIELD = rf'{_OPEN_FIELD}"|(?!")[^,]*+'
_COMPLETE_LINE = rf"\A(?:{_LENIENT_FIELD})(?:,(?:{_LENIENT_FIELD}))*+\z"


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _collect_file_paths(lines: DataFrame) -> set[str]:
    return {row.file for row in lines.select("file").distinct().collect()}


def find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the files containing a line that is not a complete CSV record."""
    lines = spark.read.text(list(paths)).select(_file_path_column(), "value")
    return _collect_file_paths(
        lines.filter(col("value").contains('"') & ~col("value").rlike(_COMPLETE_LINE))
    )


def _read_lines_with_quote_parity(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read lines with their quote parity (``odd``) and count of prior odd lines (``before``)."""
    quote_parity = regexp_count("value", lit('"')) % 2
    lines = spark.read.text(list(paths), lineSep="\n").select(
        _file_path_column(),
        col("_metadata.file_block_start").alias("block"),
        "value",
        quote_parity.alias("odd"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_start_counts = (
        lines.groupBy("file", "block")
        .agg(F.sum("odd").alias("n"))
        .select(
            "file", "block", (F.sum("n").over(file_window) - col("n")).alias("carried")
        )
    )
    block_window = Window.partitionBy("file", "block").orderBy("place")
    return (
        lines.withColumn("place", monotonically_increasing_id())
        .withColumns(
            {
                "so_far": F.sum("odd").over(block_window),
                "line": rank().over(block_window),
            }
        )
        .join(block_start_counts, ["file", "block"])
        .withColumn("before", col("carried") + col("so_far") - col("odd"))
        .withColumn("is_header", (col("block") == 0) & (col("line") == 1))
    )


def find_irregular_files(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> set[str]:
    """Return the files that quote counting cannot parse due to a stray quote or header mismatch."""

    def quote_if_odd(count: Column) -> Column:
        return when(count % 2 == 1, '"').otherwise("")

    preceding_count = col("before")
    balanced_line = concat(
        quote_if_odd(preceding_count),
        "value",
        quote_if_odd(preceding_count + col("odd")),
    )
    normalized_line = lower(translate("value", '"\r', ""))
    header_mismatch = col("is_header") & (normalized_line != ",".join(header).lower())
    return _collect_file_paths(
        _read_lines_with_quote_parity(spark, paths).filter(
            header_mismatch | ~balanced_line.rlike(_RECORD)
        )
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the raw text of each ``record``, excluding headers. Files must not be irregular."""
    lines = _read_lines_with_quote_parity(spark, paths).filter("NOT is_header")
    is_complete_record = (col("before") % 2 == 0) & (col("odd") == 0)
    # A multiline record spans from one line with an odd quote count to the next.
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))
    multiline_records = (
        lines.filter(~is_complete_record)
        .groupBy("file", shiftright("before", 1))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    # Null out fragments instead of filtering: Spark may run a later filter first and parse them.
    records = multiline_records.select("value").union(
        lines.select(when(is_complete_record, col("value")))
    )
    return records.select(btrim("value", lit("\r")).alias("record")).filter(
        "trim(record) != ''"
    )
