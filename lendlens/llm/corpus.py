"""Read corpus tables and deduplicate documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, as required by operators that compare rows.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_col``
    is kept. Only the key column is read and shuffled unless duplicates exist.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    row = struct("*")
    max_row = max_by(row, struct(order_col, to_json(row)))
    return valid_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_key`` and return ``(doc_id, text)`` with the text as UTF-8 bytes."""
    deduped_df = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    return deduped_df.select("doc_id", text_bytes().alias("text"))
