import threading

import pytest

from lendlens import concurrency
from lendlens.operators.learners import BoostedTrees, DecisionTree, RandomForest
from lendlens.operators.models import RiskModel, TrainingSet, build_model_inputs
from lendlens.operators.selection import FeatureRanking
from lendlens.operators.tuning import Tuner
from lendlens.plans.experiment import Candidate, Experiment


def test_grid_search_reuses_one_fit_across_min_gain_values(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id AS sk_id_curr",
        "int(pmod(hash(id), 60) < id % 31 + id % 23) AS target",
        "array(double(id % 31), double(id % 23), double(id % 7)) AS features",
    )
    min_gains = (0.01, 0.0, 0.003, 0.9)
    inputs = build_model_inputs("abc")
    baseline_tuner = Tuner(df, df, inputs)
    tree = DecisionTree(min_leaf_share=0.02)
    expected = [
        baseline_tuner.grid(tree, {"min_gain": [gain]})[0].valid_auc
        for gain in min_gains
    ]
    original_fit = TrainingSet.fit
    fitted_learners = []

    def spy_fit(training_set, learner, n_inputs):
        fitted_learners.append(learner)
        return original_fit(training_set, learner, n_inputs)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    trials = Tuner(df, df, inputs).grid(tree, {"min_gain": min_gains})
    assert [trial.valid_auc for trial in trials] == pytest.approx(expected, abs=1e-12)
    assert len(set(expected)) > 2 and fitted_learners == [tree]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(500).selectExpr(
        "id AS sk_id_curr",
        "int(pmod(hash(id), 60) < id % 31 + id % 23) AS target",
        "array(double(id % 31), double(id % 23)) AS features",
    )


def test_validation_only_search_skips_scoring_training_rows(rows, monkeypatch):
    tuner_args = (
        rows.filter("sk_id_curr < 400"),
        rows.filter("sk_id_curr >= 400"),
        build_model_inputs("ab"),
    )
    grid_args = RandomForest(n_trees=3), {"max_depth": [2]}
    (baseline_trial,) = Tuner(*tuner_args).grid(*grid_args)
    original_score = RiskModel.score
    scored_counts = []

    def spy_score(model, batch_df, output):
        scored_counts.append(batch_df.count())
        return original_score(model, batch_df, output)

    monkeypatch.setattr(RiskModel, "score", spy_score)
    (trial,) = Tuner(*tuner_args, measure_train=False).grid(*grid_args)
    assert (trial.train_auc, trial.valid_auc, scored_counts) == (
        None,
        baseline_trial.valid_auc,
        [100],
    )


@pytest.fixture
def fitting_threads(monkeypatch) -> set[int]:
    """Limit storage memory to one fit at a time and record the IDs of threads that fit models."""
    original_fit, thread_ids = TrainingSet.fit, set()

    def spy_fit(*args):
        thread_ids.add(threading.get_ident())
        return original_fit(*args)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    monkeypatch.setattr(concurrency, "_storage_bytes", lambda spark: 200_000)
    return thread_ids


def test_max_concurrency_decreases_as_cache_size_grows(spark):
    cache_sizes = 0, concurrency._storage_bytes(spark) // 7, 10**15
    assert [
        concurrency.max_concurrency_for_cache(spark, size) for size in cache_sizes
    ] == [6, 2, 1]


def test_candidates_are_fitted_sequentially_when_memory_is_limited(
    spark, rows, tmp_path, fitting_threads
):
    experiment = Experiment(spark, str(tmp_path))
    split_expr = "if(sk_id_curr < 400, 'train', if(sk_id_curr < 450, 'valid', 'test')) AS split_name"
    experiment.rows = rows.selectExpr("*", split_expr)
    experiment.ranking = lambda: FeatureRanking(["a", "b"], [0.6, 0.4], n_complete=1)
    candidates = [
        Candidate(f"depth_{depth}", 2, DecisionTree(max_depth=depth))
        for depth in (1, 2)
    ]
    assert (
        len(experiment.compare(candidates).collect()) == 5 and len(fitting_threads) == 1
    )


def test_grid_search_fits_sequentially_when_memory_is_limited(rows, fitting_threads):
    booster = BoostedTrees(n_trees=2, max_depth=2)
    param_grid = {"feature_share": (0.5, 1.0)}
    trials = Tuner(rows, rows, build_model_inputs("ab")).grid(booster, param_grid)
    assert min(trial.valid_auc for trial in trials) > 0.6 and len(fitting_threads) == 1
