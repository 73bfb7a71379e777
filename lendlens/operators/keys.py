"""Check key uniqueness, find duplicate keys and measure join coverage."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lendlens.functions.expressions import all_of, quoted
from lendlens.functions.reshape import union_all

# Nearly every row is its own group, so a task's aggregation state is about as large as its input.
CELLS_PER_TASK = 2_000_000


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row comparing the row count with the distinct key count. Null counts as a key."""
    totals = (
        df.groupBy(*key_columns)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_rows"), count("*").alias("n_keys")
        )
    )
    return totals.withColumn("is_unique", col("n_rows") == col("n_keys"))


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return duplicate keys. ``n_versions`` is 1 for exact duplicates, higher if the rows conflict.

    The partition count scales with the input to bound task size, and salting spreads each key's
    distinct rows across partitions.
    """
    columns = list(map(quoted, df.columns))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(df.count() * len(columns) / cells_per_task), parallelism
    )
    return (
        df.withColumn("_salt", pmod(xxhash64(*columns), lit(n_partitions)))
        .repartition(n_partitions, *key_columns, "_salt")
        .groupBy(*columns, "_salt")
        .agg(count("*").alias("_copies"))
        .groupBy(*key_columns, "_salt")
        .agg(F.sum("_copies").alias("_rows"), count("*").alias("_versions"))
        .drop("_salt")
        .repartition(n_partitions, *key_columns)
        .groupBy(*key_columns)
        .agg(F.sum("_rows").alias("n_rows"), F.sum("_versions").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def coverage(
    applications: Mapping[str, DataFrame],
    histories: Mapping[str, DataFrame],
    join_key: str,
) -> DataFrame:
    """Count matched and unmatched rows on ``join_key`` for each application/history table pair.

    No join is run. All metrics come from one aggregation that counts rows per key in every table.
    """
    tables = {**applications, **histories}
    keys = union_all(
        df.select(join_key, lit(i).alias("source"))
        for i, df in enumerate(tables.values())
    )
    key_counts = keys.groupBy(join_key).agg(
        *(count_if(col("source") == i).alias(name) for i, name in enumerate(tables))
    )
    is_orphan = all_of(col(name) == 0 for name in applications)

    def count_rows(table_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(table_name))), lit(0))

    pairs = [
        struct(
            lit(application).alias("application_table"),
            lit(history).alias("history_table"),
            count_rows(application, lit(True)).alias("n_applications"),
            count_rows(application, col(history) == 0).alias("n_without_history"),
            count_rows(history, col(application) > 0).alias("n_history_rows"),
            count_rows(history, is_orphan).alias("n_orphan_rows"),
        )
        for application in applications
        for history in histories
    ]
    return key_counts.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
