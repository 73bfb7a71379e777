"""Column expression helpers with explicit null and zero handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(elements: Iterable[str]) -> str:
    """Build an array as SQL text, which is much faster than the Column API for wide expressions."""
    return f"array({', '.join(elements)})"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def clamp(
    value: Column, low: float = float("-inf"), high: float = float("inf")
) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls (unlike ``least`` and ``greatest``)."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def nullify_future_days(days: Column) -> Column:
    """Set positive day offsets to null, as they are sentinels or postdate the application."""
    return when(days <= 0, days)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based bin index of a non-null value in ``[low, high]``.

    The last bin includes ``high``.
    """
    bin_index = floor((value - low) * n_bins / (high - low))
    return when(high > low, least(bin_index, lit(n_bins - 1))).otherwise(0).cast("int")


def correlation_from_moments(
    products: Column, norm_x: Column, norm_y: Column
) -> Column:
    """Compute a correlation, clamping rounding error to [-1, 1] and replacing NaN with null."""
    return clamp(nanvl(try_divide(products, norm_x * norm_y), lit(None)), -1.0, 1.0)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs; null if either side is constant.

    Spark's built-in ``corr`` raises or returns floating-point noise on a constant column.
    """
    both_not_null = x.isNotNull() & y.isNotNull()
    varies = [
        F.min(when(both_not_null, col)) < F.max(when(both_not_null, col))
        for col in (x, y)
    ]
    norms = sqrt(regr_sxx(y, x)), sqrt(regr_syy(y, x))
    return when(all_of(varies), correlation_from_moments(regr_sxy(y, x), *norms))
