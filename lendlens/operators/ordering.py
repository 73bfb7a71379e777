"""Running totals and row numbers over groups that are too large for one task.

A window function processes each group in a single task. To avoid this, groups are split into
ordered slices. Windows run within each slice, and a table of per-slice offsets combines the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from lendlens.functions.expressions import quoted
from lendlens.sources.scratch import checkpoint

SLICE = "_slice"
_GROUP = "_group"

MAX_SLICES = 8192

# Groups up to this size are numbered by a plain window.
WINDOW_ROW_LIMIT = 100_000

# Slice at most this many groups. Any other group has under 1 / MAX_LARGE_GROUPS of the rows.
MAX_LARGE_GROUPS = 100_000


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of the window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def assign_slices(
    df: DataFrame, group_cols: Sequence[str], slice_id: Column
) -> DataFrame:
    """Add group and slice columns. ``slice_id`` must be non-decreasing in each group's sort order."""
    # Wrap the group columns in a struct to make joins on them null-safe.
    group_key = struct(*group_cols or [lit(0)])
    return df.withColumns({_GROUP: group_key, SLICE: slice_id.cast("int")})


def quantile_cuts(
    df: DataFrame, column: str, n_buckets: int | None = None
) -> list[float]:
    """Return approximate quantile cut points. Defaults to a few buckets per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_buckets or min(4 * n_partitions, MAX_SLICES)
    return df.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )


def with_bucket(
    df: DataFrame, column: str, cuts: Iterable[float], output_col: str
) -> DataFrame:
    """Add the bucket index of a double column, using ``cuts`` as bucket boundaries."""
    splits = sorted({-math.inf, 0.0, *cuts, math.inf})
    return Bucketizer(splits=splits, inputCol=column, outputCol=output_col).transform(
        df
    )


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slices for an arbitrary sort order using range partitioning.

    The source partition ID breaks ties, so even identical rows are distributed. Range boundaries
    are sampled, so the result is checkpointed to give every consumer the same slices.
    """
    partitioned = checkpoint(
        df.withColumn(SLICE, spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, SLICE)
        .withColumn(SLICE, spark_partition_id())
    )
    return assign_slices(partitioned, group_cols, col(SLICE))


def running_totals(
    sliced: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each named value."""
    slice_window = Window.partitionBy(SLICE, _GROUP).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy(_GROUP)
    slice_offsets = (
        sliced.groupBy(SLICE, _GROUP)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            SLICE,
            _GROUP,
            *(
                sum_preceding(name, group_window.orderBy(SLICE)).alias(
                    f"_{name}_before"
                )
                for name in values
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
        )
    )
    return (
        sliced.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        .join(slice_offsets, [SLICE, _GROUP])
        .withColumns({name: col(name) + col(f"_{name}_before") for name in values})
        .drop(*(f"_{name}_before" for name in values))
    )


def with_lead(
    sliced: DataFrame, order_by: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``lead(value)`` across slices. Requires non-null values and a unique ascending order."""
    next_slices = (
        sliced.groupBy(SLICE, _GROUP)
        .agg(min_by(value, order_by).alias("_head"))
        .withColumn(
            "_head", lead("_head").over(Window.partitionBy(_GROUP).orderBy(SLICE))
        )
    )
    slice_window = Window.partitionBy(SLICE, _GROUP).orderBy(order_by)
    return (
        sliced.withColumn(output_col, lead(value).over(slice_window))
        .join(next_slices, [SLICE, _GROUP])
        .withColumn(output_col, coalesce(output_col, "_head"))
        .drop("_head")
    )


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    max_group_size: int | None = None,
    window_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Add a 1-based row number per non-null ``group_col`` value, handling skewed groups.

    Small groups need one shuffle and a window; only oversized groups are sliced. Pass a known
    upper bound as ``max_group_size`` to skip skew detection when it is within ``window_limit``.
    """

    def number_with_window(subset: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return subset.withColumn(output_col, row_number.cast("bigint"))

    if max_group_size is not None and max_group_size <= window_limit:
        return number_with_window(df)
    oversized = df.groupBy(group_col).count().filter(col("count") > window_limit)
    skewed_keys = checkpoint(
        oversized.orderBy(desc("count")).limit(MAX_LARGE_GROUPS).select(group_col)
    )
    if skewed_keys.isEmpty():
        return number_with_window(df)
    sliced = slice_by_range(
        df.join(broadcast(skewed_keys), group_col, "left_semi"), [group_col], order_by
    )
    large_groups = running_totals(sliced, order_by, **{output_col: lit(1)})
    small_groups = number_with_window(
        df.join(broadcast(skewed_keys), group_col, "left_anti")
    )
    return large_groups.select(*map(quoted, df.columns), output_col).unionByName(
        small_groups
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a leading rank column. The window runs on only those rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
