"""Sketch-based profiling in bounded memory, for tables where exact profiling is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from lendlens.functions.expressions import quoted, sql_array
from lendlens.functions.reshape import (
    SERIES,
    VALUE,
    ColumnSet,
    explode_zipped,
    string_array_literal,
    union_named,
)
from lendlens.operators.outliers import compute_iqr_fences
from lendlens.operators.profiling import COLUMN_ID, Tables
from lendlens.operators.quantiles import QUARTILES

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# Each column's sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 64

HEAVY_HITTER_FRACTION = 0.01


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_merge", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "_merge"
    )


def estimate_quartiles(tables: Tables, sketch_size: int = KLL_SIZE) -> DataFrame:
    """Return each column's exact non-null count and approximate quartiles and IQR fences."""
    columns = ColumnSet(tables)
    quartiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), lit(list(QUARTILES))
    )
    q1, q2, q3 = (col("quartiles")[i] for i in range(len(QUARTILES)))
    lower, upper = compute_iqr_fences(q1, q3)
    estimates = {
        "q1": q1,
        "q2": q2,
        "q3": q3,
        "lower_fence": lower,
        "upper_fence": upper,
    }
    statistics = (
        _group_for_partial_merge(columns.present_values(), SERIES)
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double(VALUE, sketch_size).alias("sketch"),
        )
        .groupBy(SERIES)
        .agg(F.sum("n").alias("n_values"), quartiles.alias("quartiles"))
        .withColumns(estimates)
    )
    return columns.report(statistics, ["n_values"]).select(
        *COLUMN_ID, "n_values", *estimates
    )


def _distinct_sketches(df: DataFrame) -> DataFrame:
    # Hash first so that one sketch type handles every data type and empty strings are not skipped.
    names = [quoted(name) for name in df.columns]
    hashes = (f"IF({name} IS NULL, NULL, xxhash64({name}))" for name in names)
    partial_sketches = _group_for_partial_merge(df).agg(
        expr(sql_array(f"count({name})" for name in names)).alias("counts"),
        expr(
            sql_array(f"hll_sketch_agg({h}, {HLL_REGISTER_BITS})" for h in hashes)
        ).alias("hll"),
    )
    return partial_sketches.select(
        explode_zipped(
            column_name=string_array_literal(df.columns),
            n_values=col("counts"),
            sketch=col("hll"),
        )
    )


def estimate_distinct(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    sketches = {name: _distinct_sketches(df) for name, df in tables.items()}
    statistics = (
        union_named(sketches, "table_name")
        .groupBy(*COLUMN_ID)
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        )
    )
    count_columns = ("n_values", "est_distinct")
    return (
        ColumnSet(tables)
        .report(statistics, count_columns, on=COLUMN_ID)
        .select(*COLUMN_ID, *count_columns)
    )


def find_heavy_hitters(
    df: DataFrame, key: str, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find exactly the keys in more than ``fraction`` of the rows, without grouping by every key.

    A frequent-items sketch yields at most ``2 / fraction`` candidates with no false negatives. A
    second pass counts the rows per candidate, with all other rows in a single group.
    """
    keys = df.select(key)
    candidates = keys.freqItems([key], fraction / 2).select(
        explode(f"{key}_freqItems").alias("candidate")
    )
    return (
        keys.join(broadcast(candidates), col(key) == col("candidate"), "left")
        .groupBy(col("candidate").alias(key))
        .agg(count("*").alias("n_rows"))
        .withColumn("table_rows", F.sum("n_rows").over(Window.partitionBy()))
        .filter(col(key).isNotNull() & (col("n_rows") > fraction * col("table_rows")))
    )
