"""Brute-force reference implementations used to verify the distributed results."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from itertools import combinations

import numpy as np

from lendlens.operators.ensembles import Ensemble, Node, Split


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[None, labels == 0]
    return float(np.mean((positive > negative) + 0.5 * (positive == negative)))


def best_f_beta(labels, scores, beta: int = 4) -> tuple[float, float]:
    """Return the maximum F-beta score and the lowest threshold that achieves it."""
    labels, scores = np.asarray(labels), np.asarray(scores)

    def f_beta(threshold: float) -> float:
        flagged = scores >= threshold
        tp = labels[flagged].sum()
        fp = (1 - labels[flagged]).sum()
        fn = labels[~flagged].sum()
        return (1 + beta**2) * tp / ((1 + beta**2) * tp + beta**2 * fn + fp)

    threshold = max(np.unique(scores), key=f_beta)
    return f_beta(threshold), threshold


def expected_output(
    ensemble: Ensemble, row: Mapping[str, float | None], known_features: Collection[str]
) -> float:
    """Return the expected ensemble output conditioned on the row's values for ``known_features``."""

    def expected_value(node: Node) -> float:
        if not isinstance(node, Split):
            return node
        if node.feature not in known_features:
            return node.yes_share * expected_value(node.yes) + (
                1 - node.yes_share
            ) * expected_value(node.no)
        value = row[node.feature]
        is_missing = value is None or math.isnan(value)
        is_yes = node.missing_is_yes if is_missing else value < node.threshold
        return expected_value(node.yes if is_yes else node.no)

    return sum(map(expected_value, ensemble.trees))


def shapley_values(ensemble: Ensemble, row: Mapping[str, float | None]) -> list[float]:
    """Return each feature's weighted mean marginal contribution over all subsets of the others."""
    n = len(ensemble.features)
    return [
        sum(
            (
                expected_output(ensemble, row, {*subset, feature})
                - expected_output(ensemble, row, subset)
            )
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for subset in combinations(set(ensemble.features) - {feature}, size)
        )
        for feature in ensemble.features
    ]
