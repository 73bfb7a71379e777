import numpy as np
import pytest

from lendlens.operators import metrics
from tests import brute_force
from tests.comparison import collect_sorted_rows

DDL = "target int, prob double"


@pytest.fixture(scope="module")
def scored(table):
    return table([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, None)], DDL)


def test_auc_gives_tied_scores_half_credit(scored):
    assert collect_sorted_rows(metrics.exact_auc(scored)) == [(2, 2, 0.875)]


def test_score_at_threshold_is_predicted_negative_unless_inclusive(scored):
    assert collect_sorted_rows(metrics.confusion_report(scored, threshold=0.4)) == [
        (2, 0, 1, 1, 0.75, 1, 0.5, 2 / 3)
    ]
    assert metrics.with_prediction(scored, 0.4).filter("pred = 1").count() == 1
    assert (
        metrics.with_prediction(scored, 0.4, inclusive=True).filter("pred = 1").count()
        == 3
    )


def test_best_threshold_favours_recall(scored):
    assert collect_sorted_rows(metrics.find_best_threshold(scored)) == [
        (0.4, 34 / 35, 2, 1, 0, 2 / 3, 1)
    ]


def test_best_threshold_breaks_ties_by_lowest_value(table):
    no_positives_df = table([(0, 0.2), (0, 0.7)], DDL)
    assert collect_sorted_rows(metrics.find_best_threshold(no_positives_df)) == [
        (0.2, 0, 0, 2, 0, 0, 0)
    ]


def test_roc_curve_drops_intermediate_points_between_equal_steps(table):
    labels = [1] * 40 + [0] * 60
    roc_df = metrics.roc_points(
        table([(y, float(-i)) for i, y in enumerate(labels)], DDL)
    )
    assert collect_sorted_rows(roc_df.drop("fpr", "tpr")) == [
        (0, None, 0, 0),
        (1, 0, 0, 1),
        (2, -39, 0, 40),
        (3, -99, 60, 40),
    ]


def test_curves_without_positives_have_null_recall_except_at_endpoint(table):
    df = table([(0, 0.5)], DDL)
    assert collect_sorted_rows(metrics.roc_points(df)) == [
        (0, None, 0, 0, 0, None),
        (1, 0.5, 1, 0, 1, None),
    ]
    assert collect_sorted_rows(metrics.precision_recall_points(df)) == [
        (0, None, 0, 0, 1, 0),
        (1, 0.5, 0, 1, 0, None),
    ]


def test_roc_curve_is_empty_when_all_scores_are_null(table):
    assert metrics.roc_points(table([(0, None), (1, None)], DDL)).isEmpty()


def test_metrics_are_computed_per_group_including_null_key(table):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 600)
    scores = np.where(
        rng.random(600) < 1 / 3, 0.0, (labels + rng.normal(size=600)).round(2)
    )
    rows = [(None, int(y), float(x)) for y, x in zip(labels, scores)]
    rows += [("constant", 0, 0.3), ("constant", 1, 0.3), ("one class", 1, 0.9)]
    report_df = metrics.performance_report(table(rows, f"g string, {DDL}"), ["g"])
    assert collect_sorted_rows(
        report_df.select("g", "n_rows", "auc", "precision_score")
    ) == [
        (
            None,
            600,
            pytest.approx(brute_force.auc(labels, scores)),
            labels[scores > 0.5].mean(),
        ),
        ("constant", 2, 0.5, 0),
        ("one class", 1, None, 1),
    ]


@pytest.mark.parametrize(
    "score",
    [
        "randn(1) + target",
        "0.5 + 1e-12 * (randn(1) + target)",
        "IF(rand(2) < 0.5, IF(target = 1, 0.5, 0.5000001), rand(3))",
    ],
    ids=["spread", "crowded", "heavy ties"],
)
def test_binned_auc_is_within_error_bound(spark, score):
    df = spark.range(100_000).selectExpr(
        "int(id % 10 = 0) AS target", f"{score} AS prob"
    )
    exact = metrics.exact_auc(df).first()
    binned = metrics.binned_auc(df).first()
    assert binned[:2] == exact[:2]
    assert binned.auc == pytest.approx(exact.auc, abs=1 / metrics.AUC_BINS)
