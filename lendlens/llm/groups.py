"""Skew-tolerant joins and grouped operations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.kernels.arrays import record_batch

# Salted join limits: the minimum target rows per salt bucket and the cap on salted keys.
ROWS_PER_SALT = 128
MAX_HOT_GROUPS = 100_000

_ROWS_PER_BATCH = 1024


def salted_join(
    df: DataFrame, groups: DataFrame, keys: list[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Inner-join ``df`` with ``groups``, which has one row per key, salting the hot keys.

    ``sizes`` (default: ``groups``) is a materialized table with each key's row count in ``n``.
    It may omit small groups, and it affects only the partitioning, never the result.
    The salt bucket size is at least ``1 / MAX_HOT_GROUPS`` of all rows, so fewer than
    ``MAX_HOT_GROUPS`` keys can exceed it. Only those keys are broadcast.
    """
    sizes = groups if sizes is None else sizes
    total_rows = sizes.agg(F.sum("n")).first()[0] or 0
    bucket_size = max(math.ceil(total_rows / MAX_HOT_GROUPS), ROWS_PER_SALT)
    hot_keys = sizes.where(col("n") > bucket_size).select(
        *keys, ceil(col("n") / bucket_size).alias("pieces")
    )
    n_salts = coalesce("pieces", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), keys, "left")
            .withColumn("salt", salt)
            .drop("pieces")
        )

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_salts))
    replicated_df = add_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def with_group_min(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``least``, the minimum ``value`` per ``group``. Both columns must be non-null.

    Groups are salted to handle skew, and only the per-salt minimums are combined.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(value), lit(n_salts)))
    partitioned_df = salted_df.repartition(group, "salt")
    min_df = (
        partitioned_df.groupBy(group, "salt")
        .agg(F.min(value).alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy(group)))
    )
    return partitioned_df.join(min_df, [group, "salt"]).drop("salt")


def map_small_groups(
    df: DataFrame,
    group: str,
    func: Callable[[list[dict]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to bounded-size groups without the per-group overhead of ``applyInArrow``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for record in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        results = (
            row
            for _, group_rows in groupby(records, itemgetter(group))
            for row in func(list(group_rows))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield record_batch(chunk, schema)

    partitioned_df = df.repartition(group).sortWithinPartitions(group)
    return partitioned_df.mapInArrow(map_partition, from_arrow_schema(schema))
