"""Pearson correlation of all column pairs, using pairwise-complete observations.

MLlib's ``Correlation`` cannot exclude nulls pairwise, and thousands of ``corr`` aggregates are
too many for one query plan. Instead, each task computes partial co-moments with matrix products,
and Spark merges them by pair. The input is scanned once and its rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from lendlens.functions.comoments import PARTIAL_SCHEMA, partial_comoments
from lendlens.functions.expressions import correlation_from_moments, quoted


class Correlation(NamedTuple):
    n_pairs: int
    pearson_r: float | None


CorrelationMatrix = dict[tuple[str, str], Correlation]


def _merge_partials(partials: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("a", "b")
    n = col("n")

    def mean_delta(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def root_sum_squares(side: str) -> Column:
        sum_squares = col(f"squares_{side}")
        mean = col(f"mean_{side}")
        has_variance = (F.max(sum_squares) > 0) | (F.min(mean) < F.max(mean))
        return when(
            has_variance, sqrt(F.sum(sum_squares + n * col(f"gap_{side}") ** 2))
        )

    comoment = F.sum(col("products") + n * col("gap_a") * col("gap_b"))
    pearson_r = correlation_from_moments(
        comoment, root_sum_squares("a"), root_sum_squares("b")
    )
    return (
        partials.withColumns({"gap_a": mean_delta("a"), "gap_b": mean_delta("b")})
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n_pairs"), pearson_r.alias("pearson_r"))
    )


def correlate(df: DataFrame, columns: Sequence[str]) -> CorrelationMatrix:
    """Compute the full symmetric correlation matrix, whose size depends only on the column count.

    The diagonal is 1. Other entries are ``None`` if either column is constant on the shared rows.
    """
    doubles = df.selectExpr(*(f"CAST({quoted(name)} AS double)" for name in columns))
    merged = _merge_partials(doubles.mapInArrow(partial_comoments, PARTIAL_SCHEMA))
    pair_stats = {
        (a, b): (n_pairs, pearson_r) for a, b, n_pairs, pearson_r in merged.collect()
    }
    matrix = {}
    for a, column_a in enumerate(columns):
        for b, column_b in enumerate(columns):
            n_pairs, pearson_r = pair_stats.get((min(a, b), max(a, b)), (0, None))
            matrix[column_a, column_b] = Correlation(
                n_pairs, 1.0 if a == b else pearson_r
            )
    return matrix
