"""Compute exact quantiles of many columns at once, without sorting or shuffling their values.

Spark's ``percentile`` gathers every distinct value of a column in one task. Here a first pass
counts the values in logarithmic bins to locate the bin containing each target rank. Later passes
subdivide only those bins until each contains one distinct value. Day offsets, counts and amounts
usually need two passes in total, and no double needs more than five.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, floor, lit, log, when

from lendlens.functions.expressions import any_of
from lendlens.functions.reshape import SERIES, VALUE, ColumnSet, small_table
from lendlens.operators.ordering import sum_preceding

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 128
_SUBDIVISIONS = 2**16

# Keeps ln(x) + _LOG_OFFSET positive for every positive double x.
_LOG_OFFSET = 746


def _bin_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min(VALUE).alias("low"),
        F.max(VALUE).alias("high"),
    ]


def compute_log_bins(columns: ColumnSet, *extra_aggs: Column) -> DataFrame:
    """Run the first pass: compute ``size``, ``low``, ``high`` and any ``extra_aggs`` per bin.

    Bin numbers are non-decreasing in the value, and the full range of doubles maps to fewer than
    400,000 bins. Null values get a null bin number.
    """
    value = col(VALUE)
    magnitude = ceil((log(F.abs(value)) + _LOG_OFFSET) * _BINS_PER_LOG_UNIT)
    bin_no = when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)
    return (
        columns.values()
        .groupBy(SERIES, bin_no.alias("bin"))
        .agg(*_bin_aggregates(), *extra_aggs)
    )


def _refine_bins(columns: ColumnSet, unresolved_bins: Sequence[Row]) -> DataFrame:
    spans = small_table(
        columns.spark,
        unresolved_bins,
        f"{SERIES} int, n_values bigint, span_rank bigint, span_low double, span_high double",
    )
    value = col(VALUE)
    low = col("span_low")
    high = col("span_high")
    return (
        columns.present_values(only={row[SERIES] for row in unresolved_bins})
        .join(broadcast(spans), SERIES)
        .filter(value.between(low, high))
        .withColumn("bin", floor((value - low) / (high - low) * _SUBDIVISIONS))
        .groupBy(SERIES, "n_values", "span_rank", "bin")
        .agg(*_bin_aggregates())
    )


def _collect_quantile_bins(
    bins: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect the bins containing the ranks around each quantile: at most two per series and quantile.

    The bins subdivide spans of the sorted values, each of which starts at its ``span_rank``.
    """
    window = Window.partitionBy(SERIES, "span_rank").orderBy("bin")
    ranked = bins.withColumn(
        "first_rank", col("span_rank") + sum_preceding("size", window)
    )
    first_rank = col("first_rank")
    last_rank = col("first_rank") + col("size") - 1
    positions = [(col("n_values") - 1) * probability for probability in probabilities]
    is_target = any_of(
        (ceil(p) >= first_rank) & (floor(p) <= last_rank) for p in positions
    )
    return (
        ranked.filter(is_target)
        .select(SERIES, "n_values", "first_rank", "low", "high")
        .collect()
    )


def _interpolate(bins: Sequence[Row], probability: float) -> float:
    def get_value_at(rank: int) -> float:
        return max(row.low for row in bins if row.first_rank <= rank)

    position = (bins[0].n_values - 1) * probability
    lower = get_value_at(math.floor(position))
    upper = get_value_at(math.ceil(position))
    return lower + (upper - lower) * (position - math.floor(position))


def exact_quantiles(
    columns: ColumnSet,
    probabilities: Sequence[float] = QUARTILES,
    log_bins: DataFrame | None = None,
) -> dict[int, tuple[float, ...]]:
    """Compute quantiles of each non-empty series, interpolated at rank ``(n - 1) * probability``.

    Pass an existing ``compute_log_bins`` result as ``log_bins`` to reuse the first pass.
    """
    coarse_bins = compute_log_bins(columns) if log_bins is None else log_bins
    full_span = {
        "span_rank": lit(0),
        "n_values": F.sum("size").over(Window.partitionBy(SERIES)),
    }
    bins = _collect_quantile_bins(
        coarse_bins.filter(col("bin").isNotNull()).withColumns(full_span), probabilities
    )
    resolved_bins: dict[int, list[Row]] = defaultdict(list)
    while bins:
        unresolved_bins = []
        for row in bins:
            (
                unresolved_bins if row.low < row.high else resolved_bins[row[SERIES]]
            ).append(row)
        bins = (
            _collect_quantile_bins(
                _refine_bins(columns, unresolved_bins), probabilities
            )
            if unresolved_bins
            else []
        )
    return {
        series: tuple(
            _interpolate(series_bins, probability) for probability in probabilities
        )
        for series, series_bins in resolved_bins.items()
    }


def quartile_table(columns: ColumnSet, log_bins: DataFrame | None = None) -> DataFrame:
    """Return the exact ``q1``, ``q2`` and ``q3`` of each non-empty series."""
    quartiles = exact_quantiles(columns, QUARTILES, log_bins)
    rows = [(series, *values) for series, values in quartiles.items()]
    return small_table(
        columns.spark, rows, f"{SERIES} int, q1 double, q2 double, q3 double"
    )
