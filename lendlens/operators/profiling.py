"""Profile the columns of any number of tables, scanning each table once per pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    length,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from lendlens.functions.expressions import equal_width_bin, quoted, sql_array
from lendlens.functions.reshape import (
    SERIES,
    VALUE,
    ColumnSet,
    explode_zipped,
    string_array_literal,
    union_all,
    union_named,
)
from lendlens.operators.categories import count_categories, rank_categories
from lendlens.operators.outliers import compute_iqr_fences
from lendlens.operators.quantiles import compute_log_bins, quartile_table
from lendlens.sources.schemas import get_column_role, is_numeric_type
from lendlens.sources.scratch import checkpoint

Tables = Mapping[str, DataFrame]

COLUMN_ID = ("table_name", "column_name")


def _validate_columns(
    tables: Tables, is_valid: Callable[[str, str], bool], expected: str
) -> ColumnSet:
    columns = ColumnSet(tables)
    if invalid_columns := [
        c.name for c in columns.columns if not is_valid(c.name, c.data_type)
    ]:
        raise ValueError(
            f"these columns are not {expected}: {', '.join(invalid_columns)}"
        )
    return columns


def _is_categorical(name: str, data_type: str) -> bool:
    return get_column_role(name, data_type) in ("nominal", "label")


def _is_measure(name: str, data_type: str) -> bool:
    return is_numeric_type(data_type) and get_column_role(name, data_type) not in (
        "key",
        "label",
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Return the data type, role, row count and null count of every column."""

    def count_table_nulls(df: DataFrame) -> DataFrame:
        null_counts = sql_array(
            f"count(*) - count({quoted(name)})" for name in df.columns
        )
        per_column = explode_zipped(
            column_name=string_array_literal(df.columns),
            data_type=string_array_literal([data_type for _, data_type in df.dtypes]),
            column_role=string_array_literal(
                [get_column_role(*column) for column in df.dtypes]
            ),
            n_null=col("nulls"),
        )
        totals = df.selectExpr("count(*) AS n_rows", f"{null_counts} AS nulls")
        return totals.select(per_column, "n_rows")

    return union_named(
        {name: count_table_nulls(df) for name, df in tables.items()}, "table_name"
    )


def describe_tables(tables: Tables) -> DataFrame:
    """Return each table's dimensions, number of columns containing nulls, and column types."""
    return (
        count_nulls(tables)
        .groupBy("table_name", "n_rows")
        .agg(
            count("*").cast("int").alias("n_columns"),
            count_if(col("n_null") > 0).cast("int").alias("n_null_columns"),
            array_join(array_sort(collect_set("data_type")), ",").alias("column_types"),
        )
    )


def _audit_values(values: DataFrame, value_type: str) -> DataFrame:
    n, value = col("count"), col(VALUE)
    magnitude = length(value) if value_type == "string" else F.abs(value.cast("double"))
    aggregates = {
        "n_rows": F.sum(n),
        "n_null": F.sum(when(value.isNull(), n)),
        "n_distinct": count(value),
        "total": F.sum(magnitude * n).cast("double"),
    }
    if value_type == "double":
        aggregates |= {"min_value": F.min(value), "max_value": F.max(value)}
    if value_type == "string":
        mode = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
        aggregates |= {"top_value": mode[VALUE], "top_count": -mode["rarity"]}
    counts = values.groupBy(SERIES, VALUE).count()
    return counts.groupBy(SERIES).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def audit_columns(tables: Tables) -> DataFrame:
    """Profile columns of any type: null count, exact distinct count, range, mode and ``total``.

    ``total`` sums absolute values or string lengths, as a checksum for comparing table copies.
    """
    columns = ColumnSet(tables)
    series_by_type: dict[str, set[int]] = {
        "bigint": set(),
        "double": set(),
        "string": set(),
    }
    for series, column in enumerate(columns.columns):
        value_type = "double" if is_numeric_type(column.data_type) else "string"
        # Casting 64-bit IDs to double can lose precision and merge distinct values.
        series_by_type["bigint" if column.data_type == "bigint" else value_type].add(
            series
        )
    statistics = union_all(
        _audit_values(columns.values(value_type, series_ids), value_type)
        for value_type, series_ids in series_by_type.items()
    )
    return columns.report(
        statistics, counts=("n_rows", "n_null", "n_distinct", "total")
    )


def _category_totals(counts: DataFrame) -> DataFrame:
    n_null = F.sum(when(col("category").isNull(), col("n_rows")).otherwise(0))
    return counts.groupBy(SERIES).agg(
        count("category").alias("n_distinct"), n_null.alias("n_null")
    )


def describe_nominal(tables: Tables) -> DataFrame:
    """Count distinct values and nulls in nominal or label columns; raise on any other column."""
    columns = _validate_columns(tables, _is_categorical, "nominal or the label")
    count_columns = ("n_distinct", "n_null")
    return columns.report(
        _category_totals(count_categories(columns)), count_columns
    ).select(*COLUMN_ID, *count_columns)


def count_values(tables: Tables) -> DataFrame:
    """Count and rank the categories of nominal or label columns; raise on any other column."""
    columns = _validate_columns(tables, _is_categorical, "nominal or the label")
    counts = checkpoint(count_categories(columns))
    ranked = rank_categories(counts).join(broadcast(_category_totals(counts)), SERIES)
    return columns.named(ranked).select(
        *COLUMN_ID, "category", "n_rows", "category_rank", "n_distinct", "n_null"
    )


def _combine_moments(bins: DataFrame) -> DataFrame:
    """Combine per-bin counts, means and variances into summary statistics for each series."""
    n = when(col("bin").isNotNull(), col("size"))
    window = Window.partitionBy(SERIES)
    overall_mean = F.sum(n * col("mean")).over(window) / F.sum(n).over(window)
    sum_of_squares = n * (col("variance") + (col("mean") - col("overall_mean")) ** 2)
    return (
        bins.withColumn("overall_mean", overall_mean)
        .groupBy(SERIES)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(when(col("bin").isNull(), col("size"))).alias("n_null"),
            first("overall_mean").alias("mean_value"),
            sqrt(try_divide(F.sum(sum_of_squares), F.sum(n) - 1)).alias("std_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )


def describe_numeric(tables: Tables) -> DataFrame:
    """Compute summary statistics and exact quartiles; raise on non-numeric, key or label columns."""
    columns = _validate_columns(tables, _is_measure, "numeric")
    bins = checkpoint(
        compute_log_bins(
            columns, avg(VALUE).alias("mean"), var_pop(VALUE).alias("variance")
        )
    )
    statistics = _combine_moments(bins).join(
        broadcast(quartile_table(columns, bins)), SERIES, "left"
    )
    count_columns = ("n_values", "n_null")
    return columns.report(statistics, count_columns).select(
        *COLUMN_ID,
        *count_columns,
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )


def compute_boxplot_stats(tables: Tables) -> DataFrame:
    """Compute exact quartiles, whiskers and counts of outliers beyond the IQR fences."""
    columns = ColumnSet(tables)
    value = col(VALUE)
    lower, upper = compute_iqr_fences(col("q1"), col("q3"))
    inlier = when(value.between(lower, upper), value)
    statistics = (
        columns.present_values()
        .join(broadcast(quartile_table(columns)), SERIES)
        .groupBy(SERIES)
        .agg(
            count("*").alias("n_values"),
            *(first(quartile).alias(quartile) for quartile in ("q1", "q2", "q3")),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            count_if(value < lower).alias("n_below"),
            count_if(value > upper).alias("n_above"),
        )
    )
    report = columns.report(statistics, counts=("n_values", "n_below", "n_above"))
    return report.select(*COLUMN_ID, *statistics.drop(SERIES).columns)


def compute_histograms(tables: Tables, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The range of a constant column is widened by 0.5 on each side.
    """
    columns = ColumnSet(tables)
    values = columns.present_values()
    margin = when(F.min(VALUE) == F.max(VALUE), 0.5).otherwise(0.0)
    ranges = values.groupBy(SERIES).agg(
        (F.min(VALUE) - margin).alias("range_low"),
        (F.max(VALUE) + margin).alias("range_high"),
    )
    low = col("range_low")
    high = col("range_high")
    all_bins = (
        values.join(broadcast(ranges), SERIES)
        .groupBy(
            SERIES,
            low,
            high,
            equal_width_bin(col(VALUE), low, high, n_bins).alias("bin"),
        )
        .count()
        .groupBy(SERIES, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
    )
    n_rows = coalesce(try_element_at("counts", "bin_no"), lit(0))
    return columns.named(all_bins).select(
        *COLUMN_ID, "bin_no", low, high, n_rows.alias("n_rows")
    )


def count_positive_values(tables: Tables) -> DataFrame:
    """Return each distinct positive value's count and share of the column's non-null values."""
    columns = ColumnSet(tables)
    positive = when(col(VALUE) > 0, col(VALUE)).alias(VALUE)
    counts = checkpoint(
        columns.present_values()
        .groupBy(SERIES, positive)
        .agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy(SERIES).agg(F.sum("n_rows").alias("n_values"))
    positive_counts = counts.filter(col(VALUE).isNotNull()).join(
        broadcast(totals), SERIES
    )
    row_share = (col("n_rows") / col("n_values")).alias("row_share")
    return columns.named(positive_counts).select(*COLUMN_ID, VALUE, "n_rows", row_share)
