import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.functions.leaf_shapley import shapley_matrix
from lendlens.operators.attribution import Attributions
from lendlens.operators.ensembles import Ensemble, Split, extract_ensemble
from lendlens.operators.learners import BoostedTrees, DecisionTree, RandomForest
from lendlens.operators.models import TrainingSet, build_model_inputs
from tests import brute_force
from tests.comparison import collect_sorted_rows

FEATURE_NAMES = ["a", "b", "c", "d"]

trees = st.recursive(
    st.floats(-3, 3),
    lambda subtrees: st.builds(
        Split,
        feature=st.sampled_from(FEATURE_NAMES),
        threshold=st.integers(0, 3),
        yes=subtrees,
        no=subtrees,
        missing_is_yes=st.booleans(),
        yes_share=st.sampled_from([0, 0.1, 0.5, 0.75, 1]),
    ),
    max_leaves=24,
)
inputs = st.lists(st.sampled_from([0, 1, 2, 3, np.nan]), min_size=4, max_size=4)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(trees, min_size=1, max_size=3), st.lists(inputs, min_size=1, max_size=10)
)
def test_shapley_matrix_matches_brute_force_for_any_ensemble(forest, rows):
    ensemble = Ensemble(FEATURE_NAMES, forest)
    contributions, outputs = shapley_matrix(
        np.array(rows, dtype=float), ensemble.leaves()
    )
    for values, actual, output in zip(rows, contributions, outputs):
        row = dict(zip(FEATURE_NAMES, values))
        assert actual == pytest.approx(
            brute_force.shapley_values(ensemble, row), abs=1e-10
        )
        assert output == pytest.approx(
            brute_force.expected_output(ensemble, row, FEATURE_NAMES), abs=1e-10
        )
        assert actual.sum() + ensemble.base_value() == pytest.approx(output, abs=1e-10)


def test_branches_are_weighted_by_background_row_counts(table):
    tree = Split("a", 1, yes=Split("a", 0, yes=Split("b", 0, 1.0, 2.0), no=3.0), no=4.0)
    background_df = table([(0, 0), (1, 0), (None, 0), (2, 0)], "a double, b double")
    (root,) = Ensemble(["a", "b"], [tree]).weighted_by(background_df).trees
    assert (root.yes_share, root.yes.yes_share, root.yes.yes.yes_share) == (
        0.25,
        0,
        0.5,
    )


@pytest.fixture(scope="module")
def encoded(table):
    """Synthetic inputs with high risk if a and b both exceed 0.5 or c is null; d is constant."""
    rng = np.random.default_rng(8)
    rows = []
    for key, (a, b, c, label_draw) in enumerate(rng.random((400, 4)).tolist()):
        risk = 0.9 if c < 0.2 or (a > 0.5 and b > 0.5) else 0.1
        rows.append((key, int(label_draw < risk), [a, b, None if c < 0.2 else c, 1.0]))
    return table(rows, "sk_id_curr bigint, target int, features array<double>")


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(max_depth=6),
        RandomForest(n_trees=4, max_depth=4),
        BoostedTrees(n_trees=4, max_depth=3, feature_share=1),
    ],
    ids=lambda learner: learner.kind,
)
def test_fitted_model_attributions_match_brute_force(spark, encoded, learner):
    model = TrainingSet(encoded, build_model_inputs(FEATURE_NAMES)).fit(learner)
    ensemble = extract_ensemble(spark, model)
    for row in Attributions.of_model(model, encoded).rows.collect()[::8]:
        output = (
            np.log(row.prob / (1 - row.prob)) if learner.kind == "boosted" else row.prob
        )
        assert row.base_value + sum(row.contributions) == pytest.approx(
            output, abs=1e-9
        )
        expected = brute_force.shapley_values(
            ensemble, dict(zip(FEATURE_NAMES, row.features))
        )
        assert row.contributions == pytest.approx(expected, abs=1e-9)
        assert row.contributions[3] == 0
    if learner.kind == "tree":
        assert ensemble.base_value() == pytest.approx(0.5)


def test_missing_indicator_split_is_attributed_to_source_feature(spark):
    df = spark.range(3000).selectExpr(
        "id AS sk_id_curr",
        "int(id % 100 = 0 AND id % 3 > 0 OR id > 2800) AS target",
        "array(double(id % 3), if(id % 100 = 0, NULL, double(id))) AS features",
    )
    model = TrainingSet(df, build_model_inputs("ab")).fit(
        DecisionTree(balanced=False, max_depth=4)
    )
    ensemble = extract_ensemble(spark, model)
    assert model.classifier.featureImportances[2] > 0
    for row in Attributions.of_model(
        model, df.filter("sk_id_curr % 50 = 0")
    ).rows.collect():
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.prob, abs=1e-9
        )
        expected = brute_force.shapley_values(ensemble, dict(zip("ab", row.features)))
        assert row.contributions == pytest.approx(expected, abs=1e-9)


@pytest.fixture(scope="module")
def attributions(table):
    """Exact Shapley values for -3x - z + 0.1c + 2xz, with an additional all-null feature."""
    rng = np.random.default_rng(9)
    rows = [
        (key, [x, z, c, None], [-3 * x + x * z, -z + x * z, 0.1 * c, 0.0])
        for key, (x, z, c) in enumerate(rng.uniform(-0.5, 0.5, (2000, 3)).tolist())
    ]
    schema = "sk_id_curr bigint, features array<double>, contributions array<double>"
    return Attributions(table(rows, schema), ["x", "z", "c", "missing"])


def test_summary_ranks_features_and_reports_effect_direction(attributions):
    summary = attributions.summary(4).collect()
    assert [row.feature for row in summary] == ["x", "z", "c", "missing"]
    assert [row.direction and round(row.direction) for row in summary] == [
        -1,
        -1,
        1,
        None,
    ]


def test_interactions_select_strongest_partner_per_feature(attributions):
    pairs = attributions.interactions().collect()
    assert len(pairs) == 12
    partners = {row.feature: row.partner for row in pairs if row.chosen}
    assert (partners["x"], partners["z"], partners["missing"]) == ("z", "x", "c")


def test_dependence_uses_requested_partner_or_falls_back_to_strongest(attributions):
    dependence_df = attributions.dependence({"x": "unknown", "z": "c", "unknown": None})
    (first_row,) = attributions.rows.filter("sk_id_curr = 0").collect()
    (x, z, c, _), (shap_x, shap_z, *_) = first_row.features, first_row.contributions
    assert collect_sorted_rows(dependence_df.filter("sk_id_curr = 0")) == [
        (0, "x", x, shap_x, "z", z),
        (0, "z", z, shap_z, "c", c),
    ]
