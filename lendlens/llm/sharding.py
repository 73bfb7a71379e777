"""Partition a table into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Boundaries are found by iteratively refining a histogram, so the rows are shuffled only once.
Uses only built-in Spark functions.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from lendlens.llm.corpus import text_or_empty
from lendlens.sources.scratch import checkpoint

TOLERANCE = 0.001
ROW_OVERHEAD_BYTES = 8

# Shards are sorted in partitions of about this size, so a whole shard need not fit in one task.
PART_BYTES = 128 << 20
MAX_PARTS = 16_384

# Each iteration splits every range that is still too coarse using 2 ** PROBE_BITS probes.
PROBE_BITS = 6

_KEY, _PART = "_sort_key", "_sort_part"


class KeyRange(NamedTuple):
    """Byte and row counts for the inclusive key range ``[low, high]``. Both bounds occur in the data."""

    low: int
    high: int
    n_bytes: int
    n_rows: int


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Assign documents to shards in a pseudorandom order determined only by row contents.

    A document's size is its UTF-8 byte length (0 for a null text) plus ``ROW_OVERHEAD_BYTES``.
    Identical texts are adjacent and are split by id where needed to balance the shards. Rows with
    null or duplicate ids are included. See ``histogram_sort`` for the output columns.
    """
    id_mask = (1 << 22) - 1
    text_hash = xxhash64(text_or_empty()).bitwiseAND(~id_mask)
    key = text_hash.bitwiseOR(xxhash64("doc_id").bitwiseAND(id_mask))
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    return histogram_sort(docs, key, size, n_shards, tolerance, then_by=["doc_id"])


def histogram_sort(
    df: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition rows into size-balanced shards by ascending bigint ``key``.

    Adds or replaces ``size``, the zero-based ``shard``, and ``slot``, a contiguous row index within
    the shard. Null keys sort first, and a null size counts as 0.

    Shard sizes are within a relative ``tolerance`` of the mean unless a single key exceeds that
    margin: rows with equal keys stay together, ordered by the ``then_by`` columns, and boundaries
    snap to the nearer side of the key. Shards may be empty.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive and tolerance not negative")
    keyed_df = df.withColumns(
        {
            _KEY: coalesce(key.cast("bigint"), lit(-(2**63))),
            "size": coalesce(size.cast("bigint"), lit(0)),
        }
    )
    sizes_df = checkpoint(keyed_df.select(_KEY, "size"))
    full_range = KeyRange(*sizes_df.agg(*_range_aggregates()).first())
    if not full_range.n_rows:
        full_range = KeyRange(0, 0, 0, 0)
    parts_per_shard = max(
        1,
        min(
            math.ceil(full_range.n_bytes / n_shards / part_bytes), MAX_PARTS // n_shards
        ),
    )
    n_parts = n_shards * parts_per_shard
    max_error = min(
        tolerance * full_range.n_bytes / n_shards / 2, full_range.n_bytes / n_parts / 4
    )
    splitters, row_offsets = _find_splitters(sizes_df, full_range, n_parts, max_error)
    slot_offsets = [
        n - row_offsets[part - part % parts_per_shard]
        for part, n in enumerate(row_offsets)
    ]
    row_index = row_number().over(Window.partitionBy(_PART).orderBy(_KEY, *then_by)) - 1
    return (
        _with_partition_id(keyed_df, splitters)
        .repartitionById(n_parts, _PART)
        .withColumn("shard", expr(f"CAST({_PART} DIV {parts_per_shard} AS int)"))
        .withColumn("slot", get(_long_array_literal(slot_offsets), _PART) + row_index)
        .drop(_KEY, _PART)
    )


def _find_splitters(
    sizes_df: DataFrame, full_range: KeyRange, n_parts: int, max_error: float
) -> tuple[list[int], list[int]]:
    """Return the lower bound of each partition after the first, and every partition's row offset."""
    targets = [full_range.n_bytes * part / n_parts for part in range(1, n_parts)]
    ranges = [full_range]
    while True:
        byte_offsets = list(accumulate((r.n_bytes for r in ranges), initial=0))
        split_indices, coarse_ranges = [], set()
        for target in targets:
            range_index = min(bisect_right(byte_offsets, target), len(ranges)) - 1
            errors = [
                abs(byte_offsets[edge] - target)
                for edge in (range_index, range_index + 1)
            ]
            split_indices.append(range_index + (errors[1] < errors[0]))
            if (
                min(errors) > max_error
                and ranges[range_index].low < ranges[range_index].high
            ):
                coarse_ranges.add(ranges[range_index])
        if not coarse_ranges:
            break
        ranges = sorted(
            [
                *(set(ranges) - coarse_ranges),
                *_compute_histogram(sizes_df, sorted(coarse_ranges)),
            ]
        )
    row_offsets = list(accumulate((r.n_rows for r in ranges), initial=0))
    splitters = [ranges[i].low for i in split_indices if i < len(ranges)]
    return splitters, [row_offsets[i] for i in [0, *split_indices]]


def _compute_histogram(
    sizes_df: DataFrame, ranges: Sequence[KeyRange]
) -> list[KeyRange]:
    """Compute exact totals for equal-width bins within each range. Only aggregates are shuffled."""
    shifts = [max(0, (r.high - r.low).bit_length() - PROBE_BITS) for r in ranges]
    range_index = col(_PART) - 1
    bin_id = call_function(
        "shiftright",
        col(_KEY),
        get(_long_array_literal(shifts), range_index).cast("int"),
    )
    bins_df = (
        _with_partition_id(sizes_df, [r.low for r in ranges])
        .filter(
            col(_KEY) <= get(_long_array_literal([r.high for r in ranges]), range_index)
        )
        .groupBy(_PART, bin_id)
        .agg(*_range_aggregates())
    )
    return [KeyRange(*row) for row in bins_df.select(*KeyRange._fields).collect()]


def _range_aggregates() -> list[Column]:
    aggregates = F.min(_KEY), F.max(_KEY), F.sum("size"), count("*")
    return [agg.alias(name) for agg, name in zip(aggregates, KeyRange._fields)]


def _with_partition_id(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add the partition id: the number of sorted ``bounds`` <= the key, found by binary search."""
    steps = _long_array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )
    bounds_array = _long_array_literal(bounds)

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= col(_KEY), index + step
        ).otherwise(index)

    return df.withColumn(_PART, aggregate(steps.cast("array<int>"), lit(0), advance))


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
