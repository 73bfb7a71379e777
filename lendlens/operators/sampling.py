"""Exact, deterministic stratified splits and samples, and class weights.

Rows are ordered pseudo-randomly by a seeded hash of their key, which is collision-free for 64-bit
keys. Splitting then only needs the hash cutoffs for each class: the full rows are compared
against those few values and are never shuffled or sorted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from lendlens.functions.expressions import any_of
from lendlens.functions.reshape import collect_at_most, union_all
from lendlens.operators.ordering import assign_slices, running_totals
from lendlens.sources.schemas import APPLICANT_ID, LABEL

SEED = 99
SPLIT = "split_name"
TRAIN, VALID, TEST = "train", "valid", "test"

# Split fractions for production training and for experiments.
TRAINING_SPLIT_FRACTIONS = {TRAIN: 0.9, TEST: 0.1}
EXPERIMENT_SPLIT_FRACTIONS = {TRAIN: 0.8, VALID: 0.1, TEST: 0.1}

# Fold IDs for tuning against a fixed validation split; -1 marks training-only rows.
FOLDS = {TRAIN: -1, VALID: 0}

MAX_CLASSES = 100

# Number of leading hash bits used to bucket each class into blocks of roughly equal size.
_BLOCK_BITS = 12


class _ClassPermutationIndex:
    """Looks up positions in each class's pseudo-random order without sorting the class."""

    def __init__(self, df: DataFrame, key: str, label: str, seed: int):
        self.label = col(label)
        self.draw = xxhash64(lit(seed), col(key))
        self.block = shiftright(self.draw, 64 - _BLOCK_BITS)
        self._draws = df.select(
            self.label.alias("label"),
            self.block.alias("block"),
            self.draw.alias("draw"),
        )
        counts = self._draws.groupBy("label", "block").count()
        self._blocks: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for class_id, block, size in sorted(
            collect_at_most(counts, MAX_CLASSES << _BLOCK_BITS, "blocks of classes")
        ):
            self._blocks[class_id].append((block, size))
        self.sizes = {
            class_id: sum(n for _, n in blocks)
            for class_id, blocks in self._blocks.items()
        }

    def _address(self, class_id: int, position: int) -> tuple[int, int, int]:
        """Resolve a one-based position to its class, block and row number within the block."""
        blocks = self._blocks[class_id]
        cumulative_sizes = list(accumulate(size for _, size in blocks))
        index = bisect_left(cumulative_sizes, position)
        block, size = blocks[index]
        return class_id, block, position - (cumulative_sizes[index] - size)

    def among_first(
        self, limits: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], Column]:
        """Map each ``(class_id, n)`` to a predicate matching the first n rows of that class."""
        conditions = dict.fromkeys(limits, lit(False))
        limit_by_address = {
            self._address(class_id, n): (class_id, n)
            for class_id, n in conditions
            if n > 0
        }
        row_number = F.row_number().over(
            Window.partitionBy("label", "block").orderBy("draw")
        )
        is_cutoff = any_of(
            (col("label") == class_id)
            & (col("block") == block)
            & (col("place") == position)
            for class_id, block, position in limit_by_address
        )
        cutoffs = (
            self._draws.filter(
                col("block").isin([block for _, block, _ in limit_by_address])
            )
            .withColumn("place", row_number)
            .filter(is_cutoff)
        )
        for cutoff in cutoffs.collect():
            condition = (self.label == cutoff.label) & (self.draw <= cutoff.draw)
            conditions[limit_by_address[cutoff.label, cutoff.block, cutoff.place]] = (
                condition
            )
        return conditions


def assign_splits(
    df: DataFrame,
    fractions: Mapping[str, float],
    seed: int = SEED,
    key: str = APPLICANT_ID,
    label: str = LABEL,
) -> DataFrame:
    """Add a stratified ``split_name`` column, matching ``fractions`` to within one row per class.

    Assignments depend only on the unique keys and the seed, not on row order or partitioning.
    """
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"split shares must be at least 0 and add up to 1, not {dict(fractions)}"
        )
    index = _ClassPermutationIndex(df, key, label, seed)
    *leading_splits, last_split = fractions
    limits = {
        name: [
            (class_id, round(size * cum_fraction))
            for class_id, size in index.sizes.items()
        ]
        for name, cum_fraction in zip(leading_splits, accumulate(fractions.values()))
    }
    conditions = index.among_first(
        limit for name in leading_splits for limit in limits[name]
    )
    cases = [
        when(any_of(conditions[limit] for limit in limits[name]), name)
        for name in leading_splits
    ]
    return df.withColumn(SPLIT, coalesce(*cases, lit(last_split)))


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Filter to the given splits. Partition pruning applies if the table is partitioned by split."""
    return df.filter(col(SPLIT).isin(*split_names))


def union_folds(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits with a ``fold`` column, which is null for splits held out from tuning."""
    return union_all(
        df.withColumn("fold", lit(FOLDS.get(name)).cast("int"))
        for name, df in splits.items()
    )


def sample_stratified(
    df: DataFrame,
    sample_sizes: Mapping[int, int],
    seed: int = SEED,
    key: str = APPLICANT_ID,
    label: str = LABEL,
) -> DataFrame:
    """Sample exactly ``sample_sizes[class_id]`` rows without replacement, numbered by ``draw_no``."""
    index = _ClassPermutationIndex(df, key, label, seed)
    for class_id, n in sample_sizes.items():
        available = index.sizes.get(class_id, 0)
        if not 0 <= n <= available:
            raise ValueError(
                f"cannot draw {n} rows from the {available} of class {class_id}"
            )
    sampled = df.filter(any_of(index.among_first(sample_sizes.items()).values()))
    sliced = assign_slices(sampled, [label], index.block)
    numbered = running_totals(sliced, [index.draw], draw_no=lit(1))
    return numbered.select(*df.columns, "draw_no")


def count_by_class(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    return dict(
        sorted(collect_at_most(df.groupBy(label).count(), MAX_CLASSES, "classes"))
    )


def allocate_proportional_sizes(
    class_counts: Mapping[int, int], n_rows: int
) -> dict[int, int]:
    """Allocate ``n_rows`` across classes roughly proportionally, with at least one row each."""
    if n_rows < len(class_counts):
        raise ValueError(f"{n_rows} rows cannot hold {len(class_counts)} classes")
    sizes, remaining = {}, sum(class_counts.values())
    for class_id in sorted(class_counts, key=class_counts.get):
        sizes[class_id] = max(
            1, class_counts[class_id] * (n_rows - sum(sizes.values())) // remaining
        )
        remaining -= class_counts[class_id]
    return sizes


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute row weights that give each class equal total weight and sum to the row count."""
    n_rows = sum(class_counts.values())
    return {
        class_id: n_rows / (len(class_counts) * n)
        for class_id, n in class_counts.items()
    }


def lookup_by_class(
    values: Mapping[int, float], data_type: str, label: str = LABEL
) -> Column:
    """Look up a row's value, such as its weight, by its class."""
    cases = (when(col(label) == class_id, value) for class_id, value in values.items())
    return coalesce(*cases, lit(None)).cast(data_type)
