"""Measure data drift between a scoring batch and the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, try_divide, when

from lendlens.functions.expressions import quoted
from lendlens.functions.reshape import SERIES, VALUE, ColumnSet, union_all, union_named
from lendlens.sources.schemas import get_columns_by_role, require_columns
from lendlens.sources.scratch import checkpoint


def _build_column_sets(
    training: DataFrame, batch: DataFrame, role: str
) -> tuple[ColumnSet, ColumnSet]:
    names = get_columns_by_role(batch.dtypes, role)
    require_columns(training.columns, names, "the training data")
    train_df, batch_df = (
        df.selectExpr(*map(quoted, names)) for df in (training, batch)
    )
    return ColumnSet({"train": train_df}), ColumnSet({"test": batch_df})


def _range_drift(training: ColumnSet, batch: ColumnSet) -> DataFrame:
    value = col(VALUE)
    null_share = avg(value.isNull().cast("int"))
    train_stats = checkpoint(
        training.values()
        .groupBy(SERIES)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            null_share.alias("share"),
        )
    )
    batch_stats = (
        batch.values()
        .join(broadcast(train_stats), SERIES, "left")
        .groupBy(SERIES)
        .agg(
            null_share.alias("test_null_share"),
            count_if(value < col("low")).alias("n_below"),
            count_if(value > col("high")).alias("n_above"),
        )
    )
    null_shares = train_stats.select(SERIES, col("share").alias("train_null_share"))
    return batch.report(
        null_shares.join(batch_stats, SERIES, "full"), counts=("n_below", "n_above")
    )


def _category_drift(training: ColumnSet, batch: ColumnSet) -> DataFrame:
    is_null = col(VALUE).isNull()

    def null_share(dataset: str) -> Column:
        n_nulls = F.sum(when(is_null, col(dataset)).otherwise(0))
        return try_divide(n_nulls, F.sum(dataset)).alias(f"{dataset}_null_share")

    datasets = {"train": training.values("string"), "test": batch.values("string")}
    n_unseen = when(~is_null & (col("train") == 0), col("test"))
    statistics = (
        union_named(datasets, "side")
        .groupBy(SERIES, VALUE)
        .agg(*(count_if(col("side") == dataset).alias(dataset) for dataset in datasets))
        .groupBy(SERIES)
        .agg(*map(null_share, datasets), F.sum(n_unseen).alias("n_unseen"))
    )
    return batch.report(statistics, counts=("n_unseen",))


def compare_batch(training: DataFrame, batch: DataFrame) -> DataFrame:
    """Report drift per feature column, including the training and batch null rates.

    Numeric columns get counts of batch values outside the training range. Nominal columns get
    a count of batch rows with unseen categories.
    """
    reports = [
        _range_drift(*_build_column_sets(training, batch, "numeric")),
        _category_drift(*_build_column_sets(training, batch, "nominal")),
    ]
    return union_all(reports).select(
        "column_name",
        "train_null_share",
        "test_null_share",
        "n_below",
        "n_above",
        "n_unseen",
    )
