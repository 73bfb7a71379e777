import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lendlens.llm.kernels.factorization import FactorizationMachine, SparseRows
from lendlens.llm.quality import fit_quality_model
from lendlens.llm.queries import train_quality_model, quality_scores
from tests import brute_force
from tests.llm.made_up import generate_text

LABELS_DDL = "doc_id long, quality int"
ROWS = SparseRows(
    np.array([0, 3, 5]), np.array([0, 2, 3, 1, 2]), np.array([1, -2, 0.5, 3, 1])
)


@pytest.fixture(scope="module")
def machine():
    return FactorizationMachine(np.random.default_rng(1).normal(0, 0.5, (4, 4)))


def test_sum_of_squares_identity_matches_pairwise_sum(machine):
    linear = machine.weights[0]
    factors = machine.weights[1:].T
    features = list(zip(ROWS.slots[:3], ROWS.values[:3]))
    pairwise_sum = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(features, 2)
    )
    assert machine.log_odds(ROWS)[0] == pytest.approx(
        sum(linear[i] * x for i, x in features) + pairwise_sum
    )


def test_gradient_matches_finite_differences(machine):
    def log_loss(weights):
        positive_score, negative_score = FactorizationMachine(weights).probabilities(
            ROWS
        )
        return -(np.log(positive_score) + np.log(1 - negative_score)) / 2

    perturbations = 1e-6 * np.eye(16).reshape(16, 4, 4)
    expected = [
        (log_loss(machine.weights + d) - log_loss(machine.weights - d)) / 2e-6
        for d in perturbations
    ]
    assert machine.gradient(ROWS, np.array([1, 0])).ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    scores = quality_scores(spark, small_dir).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores.doc_id
    ]
    holdout_df = scores[scores.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (holdout_df.predicted == holdout_df.quality).mean() >= 0.95
    assert brute_force.auc(holdout_df.quality, holdout_df.score) >= 0.95


def test_training_ignores_language_source_and_held_out_labels(
    spark, tiny_dir, tmp_path
):
    labels = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    labels.loc[[zlib.crc32(b"%d" % i) % 3 == 1 for i in labels.doc_id], "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet").assign(
        lang="xx", source="other"
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet")
    baseline, retrained = (
        train_quality_model(spark, str(data_dir)) for data_dir in (tiny_dir, tmp_path)
    )
    np.testing.assert_allclose(
        baseline.machine.weights, retrained.machine.weights, atol=1e-6
    )


def test_learns_word_and_metadata_interactions(documents, table):
    """The label is the XOR of word and source, so neither feature is predictive on its own."""
    rows = [(i, ["left", "rite"][i % 2], "ab"[i // 2 % 2]) for i in range(80)]
    labels = [(i, (i + i // 2) % 2) for i in range(80)]
    model = fit_quality_model(
        documents(rows), table(labels, LABELS_DDL), metadata=["source"]
    )
    assert (
        sorted(model.score(documents(rows)).select("doc_id", "predicted").collect())
        == labels
    )


def test_training_respects_max_labelled_rows(documents, table, monkeypatch):
    captured_labels = []
    monkeypatch.setattr(
        FactorizationMachine,
        "fit",
        lambda _, labels, *args: captured_labels.append(labels),
    )
    docs = documents([(i % 50, generate_text(5, i)) for i in range(100)])
    fit_quality_model(
        docs, table([(i, i % 2) for i in range(500)], LABELS_DDL), max_labelled_rows=20
    )
    assert len(captured_labels[0]) == 20


def test_edge_case_rows(documents, table):
    # The spam text is synthetic test data.
    clean_text = generate_text(200_000, "long")
    spam_text = " BUY!!! NOW$$$" * 400_000
    rows = [
        (i, generate_text(40, i) if i % 2 else spam_text[: 90 + i]) for i in range(60)
    ]
    rows += [
        (1, rows[1][1]),
        (None, "no id"),
        (70, None),
        (71, ""),
        (72, clean_text),
        (73, clean_text + spam_text),
    ]
    edge_case_labels = [(1, 1), (None, 0), (72, None), (70, 0)]
    labels = table([(i, i % 2) for i in range(60)] + edge_case_labels, LABELS_DDL)
    scored_df = fit_quality_model(documents(rows), labels, metadata=["lang"]).score(
        documents(rows)
    )
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len(set(scores)) == len(rows) - 1
    by_id = dict(scores)
    assert (
        by_id[70] == by_id[71] and by_id[0] < 0.5 < by_id[1] and by_id[73] < by_id[72]
    )


def test_model_trained_without_labels_accepts_all_documents(documents, table):
    model = fit_quality_model(documents([]), table([], LABELS_DDL))
    assert model.score(documents([])).collect() == []
    assert model.score(documents({1: "text"})).select("score", "predicted").first() == (
        0.5,
        1,
    )
