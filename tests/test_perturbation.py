import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lendlens.functions.expressions import sql_array
from lendlens.operators.encoding import FeatureBounds, Encoding
from lendlens.operators.learners import DecisionTree
from lendlens.operators.models import RiskModel, TrainingSet, build_model_inputs
from lendlens.operators.perturbation import (
    compute_permutation_importance,
    partial_dependence,
    with_permuted_features,
)
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic rows whose label equals the second feature."""
    return spark.range(200).selectExpr(
        "id AS sk_id_curr",
        "int(id % 4 = 0) AS target",
        "array(id / 200, target) AS features",
    )


@pytest.fixture(scope="module")
def model(rows):
    return TrainingSet(rows, build_model_inputs(["unused", "telling"])).fit(
        DecisionTree()
    )


def test_permutation_importance_matches_brute_force_auc_drops(rows, model):
    auc_drops = []
    for _, shuffled in with_permuted_features(rows, 5).toPandas().groupby("shuffle"):
        permuted = np.stack(shuffled.donor)
        assert sorted(shuffled.sk_id_curr) == list(range(200))
        assert sorted((200 * permuted[:, 0]).round()) == list(range(200))
        auc_drops.append(1 - brute_force.auc(shuffled.target, permuted[:, 1]))
    predictive, unused = collect_sorted_rows(
        compute_permutation_importance(model, rows)
    )
    assert predictive == pytest.approx(
        (1, "telling", 200, 1, np.mean(auc_drops), np.std(auc_drops, ddof=1))
    )
    assert unused == (2, "unused", 200, 1, 0, 0)


def test_permutes_only_model_inputs_and_rescores_only_changed_rows(spark, monkeypatch):
    df = spark.range(120).selectExpr(
        "id AS sk_id_curr",
        "int(id % 5 = 0 OR id % 3 = 2) AS target",
        "array(if(id % 5 = 0, NULL, 1D), id / 120, double(id % 3)) AS features",
    )
    input_a, _, input_c = build_model_inputs("abc")
    model = TrainingSet(df, [input_c, input_a]).fit(DecisionTree())
    auc_drops, n_changed = {"a": [], "c": []}, 0
    for _, shuffled in with_permuted_features(df, 5).toPandas().groupby("shuffle"):
        original, permuted = (
            np.array(list(shuffled[c]), float) for c in ("features", "donor")
        )
        null_mask = np.isnan(original[:, 0])
        permuted_null_mask = np.isnan(permuted[:, 0])
        n_changed += (null_mask != permuted_null_mask).sum() + (
            original[:, 2] != permuted[:, 2]
        ).sum()
        for name, predicted in ("a", permuted_null_mask | (original[:, 2] == 2)), (
            "c",
            null_mask | (permuted[:, 2] == 2),
        ):
            auc_drops[name].append(
                1 - brute_force.auc(shuffled.target, predicted.astype(float))
            )
    original_score = RiskModel.score
    feature_counts = []

    def score_spy(model, batch):
        feature_counts.extend(len(row.features) for row in batch.collect())
        return original_score(model, batch)

    monkeypatch.setattr(RiskModel, "score", score_spy)
    mean_drops = dict(
        compute_permutation_importance(model, df)
        .select("feature", "mean_drop")
        .collect()
    )
    assert mean_drops == pytest.approx(
        {name: np.mean(drops) for name, drops in auc_drops.items()}
    )
    assert feature_counts == [2] * (120 + n_changed)


def test_partial_dependence_grid_uses_unscaled_values(rows, model):
    encoding = Encoding(
        [FeatureBounds("unused", 0, 1), FeatureBounds("telling", 100, 200)], [], []
    )
    ranges = [
        FeatureBounds("telling", 90, 190),
        FeatureBounds("pruned", 0, 2),
        FeatureBounds("empty", None, None),
    ]
    assert collect_sorted_rows(
        partial_dependence(model, rows, encoding, ranges, steps=2)
    ) == [
        *(("pruned", n, n, 200, 0.25, 0.25) for n in range(3)),
        ("telling", 0, 90, 200, 0, 0.25),
        ("telling", 1, 140, 200, 0, 0.25),
        ("telling", 2, 190, 200, 1, 0.25),
    ]


def test_score_variants_matches_scoring_modified_rows(spark):
    df = spark.range(120).selectExpr(
        "id AS sk_id_curr",
        "int(id % 5 = 0 OR id % 3 = 2) AS target",
        "array(if(id % 5 = 0, NULL, id / 120), 7D, double(id % 3)) AS features",
    )
    input_a, _, input_c = build_model_inputs("abc")
    model = TrainingSet(df, [input_c, input_a]).fit(DecisionTree())
    positions = [-1, 0, 0, 1, 2, 2]
    values = ["1D", "NULL", "0.5D", "NULL", "2D", "NULL"]
    scored_df = model.score_variants(
        df, positions, expr(f"{sql_array(values)}[variant]")
    )
    for variant, (position, value) in enumerate(zip(positions, values)):
        modified_features = expr(
            f"transform(features, (own, i) -> if(i = {position}, {value}, own))"
        )
        expected_df = model.score(df.withColumn("features", modified_features))[
            "sk_id_curr", "prob"
        ]
        actual_df = scored_df.where(col("variant") == variant)["sk_id_curr", "prob"]
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_grid_points_are_scored_without_rebuilding_feature_array(rows, model, capsys):
    encoding = Encoding(
        [FeatureBounds("unused", 0, 1), FeatureBounds("telling", 0, 1)], [], []
    )
    partial_dependence(model, rows, encoding, encoding.bounds).explain()
    assert "lambdafunction" not in capsys.readouterr().out
