import json
from pathlib import Path

import pytest

from lendlens.operators import learners
from lendlens.operators.learners import (
    BoostedTrees,
    DecisionTree,
    RandomForest,
    make_learner,
)
from lendlens.operators.models import RiskModel, TrainingSet, build_model_inputs
from lendlens.operators.sampling import allocate_proportional_sizes
from lendlens.operators.selection import RANKING_FOREST, FeatureRanking
from lendlens.sources.stores import RevisionStore
from tests.comparison import collect_sorted_rows

DDL = "sk_id_curr bigint, target int, features array<double>"


def test_make_learner_accepts_param_aliases_from_other_libraries():
    params = {"n_estimators": 7, "reg_alpha": 0, "colsample_bytree": 1}
    assert make_learner("xgb", params) == BoostedTrees(n_trees=7, l1=0, feature_share=1)


def test_fractions_are_converted_to_mllib_params(spark):
    forest = RandomForest(min_leaf_share=0.01, feature_share=1).estimator(
        {0: 2000, 1: 450}
    )
    assert (forest.getMinInstancesPerNode(), forest.getFeatureSubsetStrategy()) == (
        25,
        "1.0",
    )
    assert DecisionTree().estimator({0: 9000, 1: 1000}).getMinInstancesPerNode() == 1


@pytest.mark.parametrize("n_rows", [100, 10_001, 10**6, 10**10])
def test_min_leaf_size_is_one_for_any_row_count(spark, n_rows):
    for learner in (DecisionTree(), RANKING_FOREST):
        assert learner.estimator({0: n_rows - 9, 1: 9}).getMinInstancesPerNode() == 1


def test_ranking_respects_optional_sample_size_limit(spark):
    df = spark.range(600).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10 = 0) AS target",
        "array(double(id % 10), if(id < 100, NULL, double(id % 7))) AS features",
    )
    capped, uncapped = (
        FeatureRanking.fit(df, "ab", DecisionTree(), n) for n in (120, None)
    )
    assert (capped.n_complete, capped.max_rows, uncapped.n_complete) == (120, 120, 500)
    assert capped.importances == uncapped.importances == [1, 0]
    assert capped.apply(df, 1).count() == 600


def test_ranking_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(600, numPartitions=2).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10 = 0) AS target",
        "array(double(id % 10), if(id < 100, NULL, double(id % 7))) AS features",
    )
    ranking = FeatureRanking.fit(
        df.mapInArrow(count_rows, DDL), "ab", DecisionTree(), 120
    )
    assert (ranking.n_complete, ranking.importances, rows_read.value) == (
        120,
        [1, 0],
        600,
    )


def test_sample_allocation_is_proportional_and_includes_every_class():
    assert allocate_proportional_sizes({0: 900, 1: 100}, 50) == {0: 45, 1: 5}
    assert allocate_proportional_sizes({0: 10**9, 1: 3}, 50) == {0: 49, 1: 1}


def test_lowered_min_child_weight_is_reported():
    small_data_caveat, large_data_caveat = (
        BoostedTrees().caveats({0: n, 1: n})["min_child_weight"] for n in (10, 1000)
    )
    assert small_data_caveat.startswith("lowered") and large_data_caveat.startswith(
        "approximated"
    )


@pytest.mark.parametrize(("n_rows", "every"), [(5000, 100), (60_000, 30_000)])
def test_model_distinguishes_rare_nulls_from_lowest_feature_values(
    spark, tmp_path, n_rows, every
):
    df = spark.range(n_rows).selectExpr(
        "id AS sk_id_curr",
        f"int(id % {every} = 0) AS target",
        "array(double(id % 7), if(target = 1, NULL, double(id))) AS features",
    )
    store = RevisionStore(spark, str(tmp_path))
    TrainingSet(df, build_model_inputs("ab")).fit(DecisionTree(balanced=False)).save(
        store
    )
    model = RiskModel.load(store)
    assert model.score(df).filter("prob != target").isEmpty()
    assert model.importances() == [0, 1]


@pytest.fixture(scope="module")
def rows(table):
    """Synthetic rows whose label indicates whether the second feature is null."""
    return table(
        [(i, i % 2, [i % 7 / 7, None if i % 2 else i / 80]) for i in range(80)], DDL
    )


def test_unsupported_settings_emit_warnings(rows):
    with pytest.warns(learners.UnsupportedSettingWarning) as caught:
        TrainingSet(rows, build_model_inputs("ab")).fit(BoostedTrees(n_trees=1, l1=0))
    messages = [
        w.message for w in caught if w.category is learners.UnsupportedSettingWarning
    ]
    assert [str(message).split()[0] for message in messages] == [
        "min_child_weight",
        "l2",
    ]


def test_outlier_is_not_treated_as_missing_value(table, rows):
    model = TrainingSet(rows, build_model_inputs("ab")).fit(DecisionTree())
    batch_df = table([(0, 0, [None, -1e12]), (1, 0, [None, None])], DDL)
    assert collect_sorted_rows(model.score(batch_df).select("sk_id_curr", "prob")) == [
        (0, 0),
        (1, 1),
    ]


def test_fit_is_independent_of_partitioning(rows):
    forest = RandomForest(n_trees=5, max_depth=2, feature_share=0.5)
    coalesced_importances, repartitioned_importances = (
        TrainingSet(df, build_model_inputs("ab")).fit(forest).importances()
        for df in (rows.coalesce(1), rows.repartition(7))
    )
    assert coalesced_importances == pytest.approx(repartitioned_importances)


def test_truncated_boosted_model_matches_fit_with_fewer_trees(rows):
    training_set = TrainingSet(rows, build_model_inputs("ab"))
    small_model, large_model = (
        training_set.fit(BoostedTrees(n_trees=n, row_share=0.8)) for n in (3, 5)
    )
    assert collect_sorted_rows(
        large_model.first_trees(3).score(rows)
    ) == collect_sorted_rows(small_model.score(rows))
    assert collect_sorted_rows(large_model.score(rows)) != collect_sorted_rows(
        small_model.score(rows)
    )


def test_ranking_requires_two_classes_in_complete_rows(rows):
    with pytest.raises(ValueError, match="complete rows hold fewer than two classes"):
        FeatureRanking.fit(rows, "ab")


def test_selection_preserves_all_rows_and_feature_order(table):
    ranking = FeatureRanking(["d", "c", "b", "a"], [0.1, 0.2, 0.5, 0.2], n_complete=1)
    assert [feature.name for feature in ranking.best(2)] == ["b", "a"]
    assert [feature.name for feature in ranking.selected(2)] == ["c", "b"]
    selected_df = ranking.apply(table([(1, 0, [1.0, None, 3.0, 4.0])], DDL), 2)
    assert collect_sorted_rows(selected_df) == [(1, 0, [None, 3])]
