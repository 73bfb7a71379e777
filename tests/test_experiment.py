"""Tests for the model experiment and final model explainability, using one shared data split."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from lendlens.operators.learners import BoostedTrees, DecisionTree, RandomForest
from lendlens.operators.sampling import EXPERIMENT_SPLIT_FRACTIONS
from lendlens.operators.tuning import Trial, Tuner
from lendlens.plans import experiment, features, preparation
from lendlens.plans.experiment import (
    BASELINE_TREE,
    BOOSTED_TREES,
    CANDIDATES,
    TUNED_TREE,
    Candidate,
    Experiment,
)
from lendlens.sources.stores import StoredTable
from tests import brute_force
from tests.comparison import assert_stratified, collect_sorted_rows

pytestmark = pytest.mark.slow

MIN_HOLDOUT_AUC = {
    "baseline_tree": 0.52,
    "tuned_tree": 0.55,
    "random_forest": 0.62,
    "boosted_trees": 0.6,
}


def compute_auc(rows: pd.DataFrame) -> float:
    return brute_force.auc(rows.target, rows.prob)


def filter_by_split(rows: pd.DataFrame, *split_names: str) -> pd.DataFrame:
    return rows[rows.split_name.isin(split_names)]


@pytest.fixture(scope="module")
def study(spark, small_dir) -> Experiment:
    return Experiment.prepare(spark, small_dir)


@pytest.fixture(scope="module")
def comparison(study) -> pd.DataFrame:
    return study.compare().toPandas()


@pytest.fixture(scope="module")
def predictions(study, comparison) -> dict[str, pd.DataFrame]:
    return {
        candidate.name: study.predictions(candidate).toPandas()
        for candidate in CANDIDATES
    }


@pytest.fixture
def on_study(spark, small_dir, study, monkeypatch):
    """Return a function that runs a report with its default settings on the shared dataset."""
    monkeypatch.setattr(Experiment, "prepare", lambda *_: study)
    return lambda report: report(spark, small_dir).toPandas()


def test_dataset_is_scaled_by_train_split_and_preserves_missing_values(spark, study):
    pruned = StoredTable(spark, f"{study.root}/pruned").read().toPandas()
    pruned["expected_missing"] = pruned.select_dtypes("number").isna().sum(axis=1)
    rows = study.overview().toPandas().merge(pruned)
    assert len(rows) == 3000
    assert_stratified(rows, EXPERIMENT_SPLIT_FRACTIONS)
    assert (rows.n_features == len(study.names)).all()
    assert (rows.n_missing == rows.expected_missing).all()
    assert {"ratio_max_amt_credit", "is_bereau_history", "flag_phone"} <= set(
        study.names
    )
    train_min, train_max = filter_by_split(rows, "train").amt_credit.agg(["min", "max"])
    np.testing.assert_allclose(
        rows.scaled_credit, (rows.amt_credit - train_min) / (train_max - train_min)
    )


def test_ranking_covers_all_features_and_ranks_strongest_in_top_five(study):
    ranking = study.ranking_table().toPandas().sort_values("importance_rank")
    assert sorted(ranking.feature) == sorted(study.names)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert "ext_source_2" in set(ranking.feature[:5])
    complete_df = study.overview().where("split_name = 'train' AND n_missing = 0")
    assert set(ranking.n_complete) == {complete_df.count()}


@pytest.mark.parametrize("name", MIN_HOLDOUT_AUC)
def test_candidate_scores_all_rows_and_meets_min_holdout_auc(predictions, name):
    rows = predictions[name]
    assert len(rows) == 3000 and rows.prob.between(0, 1).all()
    assert (rows.pred == (rows.prob > 0.5)).all()
    assert compute_auc(filter_by_split(rows, "valid", "test")) >= MIN_HOLDOUT_AUC[name]


@pytest.mark.parametrize("name", [BASELINE_TREE.name, TUNED_TREE.name])
def test_leaf_probability_equals_class_weighted_positive_rate(predictions, name):
    train = filter_by_split(predictions[name], "train")
    fractions = pd.crosstab(train.prob, train.target, normalize="columns")
    np.testing.assert_allclose(
        fractions.index, fractions[1] / fractions.sum(axis=1), atol=1e-9
    )


def test_trees_respect_max_depth_and_min_leaf_size(predictions):
    assert predictions[BASELINE_TREE.name].prob.nunique() <= 2**7
    train = filter_by_split(predictions[TUNED_TREE.name], "train")
    assert train.prob.value_counts().min() >= 0.01 * len(train)


def test_unweighted_boosted_trees_mean_probability_matches_base_rate(predictions):
    train = filter_by_split(predictions[BOOSTED_TREES.name], "train")
    assert train.prob.mean() == pytest.approx(train.target.mean(), abs=0.03)


def test_only_best_validation_model_is_evaluated_on_test_split(comparison, predictions):
    assert len(comparison) == 9
    best_model_name = (
        filter_by_split(comparison, "valid").nlargest(1, "auc").model_name.item()
    )
    assert filter_by_split(comparison, "test").model_name.item() == best_model_name
    assert (comparison.chosen == (comparison.model_name == best_model_name)).all()
    for row in comparison.itertuples():
        split_rows = filter_by_split(predictions[row.model_name], row.split_name)
        assert (row.n_rows, row.auc) == (
            len(split_rows),
            pytest.approx(compute_auc(split_rows)),
        )


def test_sweep_reproduces_baseline_auc_at_same_feature_count(study, predictions):
    sweep = (
        study.sweep(BASELINE_TREE.learner, [3, 60, 500])
        .toPandas()
        .set_index("n_features")
    )
    assert sweep.n_used.to_dict() == {3: 3, 60: 60, 500: len(study.names)}
    baseline = predictions[BASELINE_TREE.name]
    assert sweep.train_auc[60] == pytest.approx(
        compute_auc(filter_by_split(baseline, "train"))
    )
    assert sweep.valid_auc[60] == pytest.approx(
        compute_auc(filter_by_split(baseline, "valid"))
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(n_trees=5, max_depth=2), BoostedTrees(n_trees=2)]
)
def test_sweep_supports_ensemble_learners(study, learner):
    assert study.sweep(learner, [2, 4]).toPandas().valid_auc.min() > 0.5


def test_grid_search_ranks_every_combination(study, predictions):
    grid = {
        "criterion": ("gini", "entropy"),
        "min_leaf_share": (0.01, 0.1),
        "min_gain": (0, 1e-9),
    }
    trials = study.grid_search(TUNED_TREE.n_features, DecisionTree(), grid).toPandas()
    assert len(trials.drop_duplicates(list(grid))) == 8
    assert (
        trials.valid_rank == trials.valid_auc.rank(method="min", ascending=False)
    ).all()
    tuned_auc = trials.set_index(list(grid)).valid_auc["entropy", 0.01, 0]
    assert tuned_auc == pytest.approx(
        compute_auc(filter_by_split(predictions[TUNED_TREE.name], "valid"))
    )


def test_staged_search_starts_each_stage_from_previous_best_params(study):
    stages = [
        {"max_depth": (1, 3)},
        {"feature_share": ("sqrt", 0.5), "n_trees": (5, 8)},
    ]
    trials = study.staged_search(10, RandomForest(n_trees=5), stages).toPandas()
    assert trials.param_value.tolist() == [
        "1",
        "3",
        "sqrt,5",
        "sqrt,8",
        "0.5,5",
        "0.5,8",
    ]
    best_aucs = trials[trials.chosen].valid_auc.tolist()
    assert best_aucs == trials.groupby("stage_no").valid_auc.max().tolist()
    assert trials.valid_auc[2] == best_aucs[0]


def test_production_feature_selection_uses_all_complete_rows(spark, small_dir):
    ranking = preparation.select_features(spark, small_dir).toPandas()
    design_df = (
        preparation.design_matrix(spark, small_dir)
        .select("feature_no", "feature")
        .distinct()
    )
    assert list(zip(ranking.feature_no, ranking.feature)) == collect_sorted_rows(
        design_df
    )
    assert ranking.importance.min() >= 0 and ranking.importance.sum() == pytest.approx(
        1
    )
    assert set(ranking.index[ranking.selected]) == set(
        ranking.nlargest(45, "importance").index
    )
    assert {"ext_source_2", "ext_source_3"} <= set(ranking.feature[ranking.selected])
    mart = features.training_mart(spark, small_dir).toPandas()
    assert set(ranking.n_complete) == {
        len(mart[mart.columns.intersection(ranking.feature)].dropna())
    }


def test_sweep_evaluates_eighteen_feature_counts(on_study, study):
    sweep = on_study(experiment.feature_count_sweep)
    assert sweep.n_features.tolist() == [20 + 5 * step for step in range(18)]
    assert (sweep.n_used == sweep.n_features.clip(upper=len(study.names))).all()
    assert sweep.train_auc.min() > 0.5


def test_tree_grid_search_evaluates_full_grid(on_study):
    trials = on_study(experiment.tree_grid_search)
    grid = product(("gini", "entropy"), (0.01, 0.02, 0.05, 0.1), (0, 0.0001, 0.001))
    assert list(zip(trials.criterion, trials.min_leaf_share, trials.min_gain)) == list(
        grid
    )
    assert trials.valid_auc.max() >= 0.58


def test_boosted_grid_search_evaluates_five_feature_fractions(on_study):
    trials = on_study(experiment.boosted_grid_search)
    assert trials.feature_share.tolist() == [0.2, 0.4, 0.6, 0.8, 1.0]
    assert trials.valid_auc.nunique() == 5 and trials.valid_auc.max() >= 0.6


def test_forest_tuning_runs_five_stages_with_non_decreasing_auc(on_study):
    trials = on_study(experiment.forest_staged_tuning)
    assert trials.groupby(["stage_no", "param_name"]).param_value.agg(
        " ".join
    ).to_dict() == {
        (1, "min_leaf_share"): "0.01 0.02 0.05 0.1",
        (2, "criterion"): "gini entropy",
        (3, "n_trees"): "50 100 150 200 250",
        (4, "feature_share"): "sqrt log2 0.4 0.2 0.3",
        (5, "row_share"): "0.6 0.7 0.8 0.9 1.0",
    }
    best_aucs = trials[trials.chosen].valid_auc
    assert (
        best_aucs.index.tolist()
        == trials.groupby("stage_no").valid_auc.idxmax().tolist()
    )
    assert best_aucs.is_monotonic_increasing and best_aucs.iloc[-1] >= 0.62


def test_boosted_staged_search_skips_only_unsupported_stages(study):
    stages = [
        {"n_trees": (2, 4), "learning_rate": (0.1, 0.3)},
        {"l1": (1, 2)},
        {"row_share": (0.5, 1)},
    ]
    trials = study.staged_search(10, BoostedTrees(max_depth=2), stages).toPandas()
    assert trials.valid_auc.isna().tolist() == (trials.stage_no == 2).tolist()
    first_best, last_best = trials[trials.chosen].itertuples()
    assert (last_best.n_trees, last_best.learning_rate) == (
        first_best.n_trees,
        first_best.learning_rate,
    )
    assert trials.valid_auc.iloc[-1] == first_best.valid_auc <= last_best.valid_auc


def test_boosted_staged_tuning_covers_seventy_configurations(on_study, monkeypatch):
    def fake_run_trials(_, configs):
        """Return fake AUCs without fitting; in each stage the third trial is the first to reach the max."""
        return [Trial(*config, 1.0, min(i, 2) / 2) for i, config in enumerate(configs)]

    monkeypatch.setattr(Tuner, "_run", fake_run_trials)
    trials = on_study(experiment.boosted_staged_tuning)
    rounds = (50, 75, 100, 120, 150, 200)
    learning_rates = (0.001, 0.005, 0.01, 0.03, 0.1, 0.3)
    penalties = (0.01, 0.1, 1, 2, 5, 10)
    expected = [
        *product([1], rounds, learning_rates, [6], [1], [0], [1], [1], [1]),
        *product([2], [50], [0.01], (4, 5, 6), (3, 5, 7, 9), [0], [1], [1], [1]),
        *((3, 50, 0.01, 4, 7, l1, 1, 1, 1) for l1 in penalties),
        *((4, 50, 0.01, 4, 7, 0, l2, 1, 1) for l2 in penalties),
        *(
            (5, 50, 0.01, 4, 7, 0, 1, fraction, 1)
            for fraction in (0.6, 0.7, 0.8, 0.9, 1)
        ),
        *(
            (6, 50, 0.01, 4, 7, 0, 1, 0.8, fraction)
            for fraction in (0.2, 0.4, 0.6, 0.8, 1)
        ),
    ]
    param_columns = """stage_no n_rounds learning_rate max_depth child_weight
                  l1 l2 row_share feature_share"""
    assert list(trials[param_columns.split()].itertuples(index=False)) == expected
    best_trials = trials[trials.chosen]
    assert list(zip(best_trials.stage_no, best_trials.trial_no)) == [
        (1, 3),
        (2, 3),
        (5, 3),
        (6, 3),
    ]


def test_reloaded_experiment_refits_only_changed_candidates(spark, study):
    stump = Candidate("stump", 3, DecisionTree(max_depth=1))
    original_uid = study.model(stump).classifier.uid
    reloaded = Experiment.prepare(spark, "raw tables are no longer needed", study.root)
    assert reloaded.model(stump).classifier.uid == original_uid
    assert reloaded.model(stump._replace(n_features=2)).classifier.uid != original_uid
