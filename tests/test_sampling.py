import pandas as pd
import pytest

from lendlens.operators import sampling
from lendlens.operators.sampling import EXPERIMENT_SPLIT_FRACTIONS
from lendlens.plans import preparation
from lendlens.plans.tables_sql import TRAIN
from tests.comparison import assert_matches_sql, assert_stratified, collect_sorted_rows


def make_applications(spark, n_rows, n_positive):
    return spark.range(n_rows).selectExpr(
        "id AS sk_id_curr", f"int(id < {n_positive}) AS target"
    )


@pytest.mark.parametrize(
    ("n_rows", "n_positive"), [(30_011, 2_999), (8, 1), (5, 0), (0, 0)]
)
def test_splits_are_stratified_to_within_one_row(spark, n_rows, n_positive):
    df = make_applications(spark, n_rows, n_positive)
    split_pdf = sampling.assign_splits(df, EXPERIMENT_SPLIT_FRACTIONS).toPandas()
    assert sorted(split_pdf.sk_id_curr) == list(range(n_rows))
    assert_stratified(split_pdf, EXPERIMENT_SPLIT_FRACTIONS)


def test_split_depends_on_seed_not_partitioning_or_id_order(spark):
    df = make_applications(spark, 4000, 400)
    split_rows = collect_sorted_rows(
        sampling.assign_splits(df, EXPERIMENT_SPLIT_FRACTIONS)
    )
    assert (
        collect_sorted_rows(
            sampling.assign_splits(df.repartition(5), EXPERIMENT_SPLIT_FRACTIONS)
        )
        == split_rows
    )
    assert (
        collect_sorted_rows(
            sampling.assign_splits(df, EXPERIMENT_SPLIT_FRACTIONS, seed=1)
        )
        != split_rows
    )
    is_holdout = pd.Series([name != "train" for _, _, name in split_rows], dtype=float)
    assert abs(is_holdout.corr(pd.Series(range(4000)))) < 0.05
    assert abs(is_holdout.autocorr()) < 0.05


def test_split_fractions_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="add up to 1"):
        sampling.assign_splits(
            make_applications(spark, 10, 5), {"train": 0.8, "test": 0.1}
        )


def test_training_applications_are_split_and_stored_without_data_loss(spark, rough_dir):
    stored_df = preparation.split_store(spark, rough_dir)
    values_df = stored_df.drop("split_name", "fold")
    assert_matches_sql(
        values_df, f"SELECT {', '.join(values_df.columns)} FROM {TRAIN}", rough_dir
    )
    folds = collect_sorted_rows(stored_df.select("split_name", "fold").distinct())
    assert folds == [("test", None), ("train", -1), ("valid", 0)]
    split_df = preparation.stratified_split(spark, rough_dir)
    assert collect_sorted_rows(
        stored_df.select(split_df.columns)
    ) == collect_sorted_rows(split_df)
    assert_stratified(split_df.toPandas(), EXPERIMENT_SPLIT_FRACTIONS)


def test_stratified_sample_returns_exact_requested_counts(spark):
    df = make_applications(spark, 20_000, 300)
    sample = collect_sorted_rows(sampling.sample_stratified(df, {0: 5000, 1: 300}))
    assert len({key for key, _, _ in sample}) == 5300
    assert sorted(rank for _, label, rank in sample if label == 0) == list(
        range(1, 5001)
    )
    smaller_sample = collect_sorted_rows(
        sampling.sample_stratified(df.repartition(3), {0: 10, 1: 0})
    )
    assert smaller_sample == [row for row in sample if row[1] == 0 and row[2] <= 10]
    with pytest.raises(
        ValueError, match="cannot draw 301 rows from the 300 of class 1"
    ):
        sampling.sample_stratified(df, {1: 301})


def test_class_sample_downsamples_to_minority_class_size(spark, tiny_dir):
    labels = (
        pd.read_parquet(f"{tiny_dir}/application_train.parquet")
        .set_index("sk_id_curr")
        .target
    )
    sample_pdf = preparation.class_sample(spark, tiny_dir).toPandas()
    assert sample_pdf.target.value_counts().tolist() == [labels.sum()] * 2
    assert sample_pdf.sk_id_curr.is_unique
    assert labels[sample_pdf.sk_id_curr].tolist() == sample_pdf.target.tolist()


def test_balanced_weights_equalize_class_totals():
    assert sampling.compute_balanced_weights({0: 8, 1: 2}) == {0: 0.625, 1: 2.5}


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="at most 100 classes"):
        sampling.count_by_class(make_applications(spark, 1000, 0), label="sk_id_curr")
