"""Read and write CSV files with headers, preserving types, precision and special characters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StringType, StructType

from lendlens.functions.expressions import quoted
from lendlens.sources import csv_records
from lendlens.sources.conform import conform_to_schema

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Matches NumPy and Arrow output. "NaN" is also accepted.
    "nanValue": "nan",
    # Fail the job on malformed values or mismatched file headers.
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Medium-sized files are cheapest to read: one task each, with no scan for multiline records.
ROWS_PER_FILE = 1_000_000

# Below this size, reading a file in one task is faster than finding record boundaries in parallel.
_SPLIT_THRESHOLD_BYTES = 32 << 20

# The fastest level compresses nearly as well as the default, in a fraction of the time.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

Paths = str | list[str]


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` to a new directory. Nulls and empty strings both become empty fields."""
    options = _DIALECT | _GZIP if gzip else _DIALECT
    df.write.options(**options, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def build_schema_from_header(
    spark: SparkSession, path: Paths, types: Mapping[str, str]
) -> StructType:
    """Build a schema from ``types`` in header order. Undeclared columns default to string.

    Spark applies CSV schemas by position, so header order is needed to match columns by name.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    fields = (f"{quoted(name)} {types.get(name.lower(), 'string')}" for name in header)
    return StructType.fromDDL(", ".join(fields))


def has_string_columns(schema: StructType) -> bool:
    """Return whether the schema has string columns, the only type that can contain newlines."""
    return any(field.dataType == StringType() for field in schema)


def read_csv(spark: SparkSession, path: Paths, types: Mapping[str, str]) -> DataFrame:
    """Read CSV files or directories with the declared ``types``, matching columns by header name.

    Empty fields and NaN become null, missing columns raise an error and extra columns are kept.
    Large files are split across tasks, even with multiline fields. A file with both multiline
    fields and stray quotes must be read sequentially, but other files are unaffected.
    Gzip files are not splittable, so each is read once by a single task.
    """
    schema = build_schema_from_header(spark, path, types)

    def read_files(paths: Paths, multiline: bool) -> DataFrame:
        options = {**READ_OPTIONS, "multiLine": multiline}
        return spark.read.options(**options).schema(schema).csv(paths)

    small_files, large_files = (
        _group_files_by_size(spark, path)
        if has_string_columns(schema)
        else (set(), set())
    )
    if not large_files:
        return conform_to_schema(
            read_files(path, multiline=has_string_columns(schema)), types, str(path)
        )
    multiline_files = csv_records.find_multiline_files(
        spark, _uris_to_paths(large_files)
    )
    irregular_files = multiline_files and csv_records.find_irregular_files(
        spark, _uris_to_paths(multiline_files), schema.names
    )
    dfs = [
        read_files(_uris_to_paths(files), multiline)
        for files, multiline in (
            (small_files | irregular_files, True),
            (large_files - multiline_files, False),
        )
        if files
    ]
    if splittable_files := multiline_files - irregular_files:
        parsed_row = from_csv("record", schema.toDDL(), READ_OPTIONS).alias("row")
        dfs.append(
            csv_records.read_records(spark, _uris_to_paths(splittable_files))
            .select(parsed_row)
            .select("row.*")
        )
    return conform_to_schema(reduce(DataFrame.union, dfs), types, str(path))


def _group_files_by_size(spark: SparkSession, path: Paths) -> tuple[set[str], set[str]]:
    """Group file URIs into single-task files (small or gzipped) and files large enough to split."""
    files = spark.read.format("binaryFile").load(path)
    file_sizes = dict(files.select("_metadata.file_path", "length").collect())
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = sum(file_sizes.values()) / spark.sparkContext.defaultParallelism
    max_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), max(_SPLIT_THRESHOLD_BYTES, bytes_per_core)
    )
    small_files = {
        uri
        for uri, size in file_sizes.items()
        if size <= max_split_bytes or uri.endswith(".gz")
    }
    return small_files, file_sizes.keys() - small_files


def _uris_to_paths(uris: Iterable[str]) -> list[str]:
    return sorted(map(unquote, uris))
