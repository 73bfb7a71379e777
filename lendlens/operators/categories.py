"""Count the categories of nominal columns and select the frequent ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc

from lendlens.functions.reshape import SERIES, VALUE, ColumnSet
from lendlens.operators.ordering import with_row_number

MIN_CATEGORY_SHARE = 0.02

# Maps each nominal column to its frequent values as strings, most frequent first.
Vocabulary = dict[str, list[str]]


def count_categories(columns: ColumnSet) -> DataFrame:
    """Return ``n_rows`` per series and ``category``, including the null category."""
    unpivoted = columns.values("string").withColumnRenamed(VALUE, "category")
    return unpivoted.groupBy(SERIES, "category").agg(count("*").alias("n_rows"))


def rank_categories(counts: DataFrame, largest_group: int | None = None) -> DataFrame:
    """Add ``category_rank`` to the non-null categories, by descending count and then by value."""
    non_null = counts.filter(col("category").isNotNull())
    order = [desc("n_rows"), asc("category")]
    return with_row_number(non_null, SERIES, order, "category_rank", largest_group)


def find_frequent_categories(
    df: DataFrame,
    nominal_columns: Sequence[str],
    cutoff: float | int = MIN_CATEGORY_SHARE,
) -> DataFrame:
    """Return the categories with more rows than ``cutoff``, ranked by frequency.

    An int cutoff is a row count. A float is a fraction of all rows, rounded half to even.
    """
    if cutoff < 0 or (isinstance(cutoff, float) and cutoff > 1):
        raise ValueError(
            f"the cutoff must be a share from 0 to 1 or a row count, not {cutoff}"
        )
    n_rows = df.count()
    count_threshold = round(n_rows * cutoff) if isinstance(cutoff, float) else cutoff
    columns = ColumnSet({"table": df.select(*nominal_columns)})
    frequent = count_categories(columns).filter(col("n_rows") > count_threshold)
    ranked = rank_categories(frequent, largest_group=n_rows // (count_threshold + 1))
    return columns.named(ranked).select(
        "column_name", "category", "n_rows", "category_rank"
    )


def fit_vocabulary(
    df: DataFrame, nominal_columns: Sequence[str], min_share: float = MIN_CATEGORY_SHARE
) -> Vocabulary:
    """Collect the frequent categories to the driver, at most ``1 / min_share`` per column."""
    if min_share <= 0:
        raise ValueError("a vocabulary needs a positive share to stay small")
    vocabulary: Vocabulary = {name: [] for name in nominal_columns}
    rows = find_frequent_categories(df, nominal_columns, float(min_share)).collect()
    for row in sorted(rows, key=lambda row: row.category_rank):
        vocabulary[row.column_name].append(row.category)
    return vocabulary
