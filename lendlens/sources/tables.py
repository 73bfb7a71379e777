"""Batch and streaming readers for the raw tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lendlens.concurrency import run_concurrently
from lendlens.sources import csv_files
from lendlens.sources.conform import conform_to_schema
from lendlens.sources.filesystem import FileSystem
from lendlens.sources.schemas import HISTORY_TABLES, TableSchema


@dataclass(frozen=True)
class CreditHistory:
    """The five tables that describe the applicants' credit history."""

    bureau: DataFrame
    bureau_balance: DataFrame
    previous: DataFrame
    pos_cash: DataFrame
    installments: DataFrame


def _locate(spark: SparkSession, data_dir: str, table_name: str) -> tuple[str, str]:
    """Return the name and format of a table's entry in ``data_dir``, matched case-insensitively."""
    fs = FileSystem(spark, data_dir)
    if fs.exists(f"{data_dir}/{table_name}.parquet"):
        return f"{table_name}.parquet", "parquet"
    entries = {name.lower(): name for name in fs.names(data_dir)}
    for file_format in ("parquet", "csv"):
        if entry := entries.get(f"{table_name}.{file_format}"):
            return entry, file_format
    raise FileNotFoundError(
        f"{data_dir} holds neither {table_name}.parquet nor {table_name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read ``<table>.parquet`` or ``<table>.csv`` (file or directory) with its declared types."""
    entry, file_format = _locate(spark, data_dir, schema.name)
    path = f"{data_dir}/{entry}"
    if file_format == "csv":
        return csv_files.read_csv(spark, path, schema.types)
    return conform_to_schema(spark.read.parquet(path), schema.types, schema.name)


def read_tables(
    spark: SparkSession, data_dir: str, schemas: Sequence[TableSchema]
) -> dict[str, DataFrame]:
    """Return tables keyed by name, listing files and validating schemas concurrently."""
    tables = run_concurrently(
        spark, [partial(read_table, spark, data_dir, s) for s in schemas]
    )
    return {schema.name: table for schema, table in zip(schemas, tables)}


def read_columns(
    spark: SparkSession,
    data_dir: str,
    projections: Sequence[tuple[TableSchema, Sequence[str]]],
) -> dict[str, DataFrame]:
    """Return the selected columns of each table, keyed by table name."""
    tables = read_tables(spark, data_dir, [schema for schema, _ in projections])
    return {
        schema.name: tables[schema.name].selectExpr(*columns)
        for schema, columns in projections
    }


def read_history(spark: SparkSession, data_dir: str) -> CreditHistory:
    return CreditHistory(*read_tables(spark, data_dir, HISTORY_TABLES).values())


def _load_file_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file stream source accepts only directories and globs, so use a glob for one file.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory}/{{{file_name}}}"
    return reader.load(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Read a table as a stream that ingests new files added to its directory.

    Large CSV files are split across tasks if all string columns are listed in ``codes``, which must
    not contain line breaks. For tables with free text, use ``stream_batches``.
    """
    entry, file_format = _locate(spark, data_dir, schema.name)
    path = f"{data_dir}/{entry}"
    reader = spark.readStream.format(file_format)
    if file_format == "csv":
        csv_schema = csv_files.build_schema_from_header(spark, path, schema.types)
        non_code_schema = StructType(
            [field for field in csv_schema if field.name.lower() not in codes]
        )
        options = {
            **csv_files.READ_OPTIONS,
            "multiLine": csv_files.has_string_columns(non_code_schema),
        }
        reader = reader.options(**options).schema(csv_schema)
    else:
        reader = reader.schema(spark.read.parquet(path).schema)
    return conform_to_schema(
        _load_file_stream(spark, reader, path, files_per_batch),
        schema.types,
        schema.name,
    )


def stream_batches(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream for ``foreachBatch`` and a function that reads each micro-batch's rows.

    For CSV, only file paths are streamed, so the batch reader can split the files across tasks.
    """
    entry, file_format = _locate(spark, data_dir, schema.name)
    if file_format != "csv":
        return (
            stream_table(spark, data_dir, schema, files_per_batch),
            lambda batch_df: batch_df,
        )

    def read_batch(batch_df: DataFrame) -> DataFrame:
        return csv_files.read_csv(
            spark, [row.path for row in batch_df.collect()], schema.types
        )

    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        _load_file_stream(spark, reader, f"{data_dir}/{entry}", files_per_batch).select(
            "path"
        ),
        read_batch,
    )
