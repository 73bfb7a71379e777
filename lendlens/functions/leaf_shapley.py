"""Executor-side kernel: exact Shapley values of a tree ensemble, computed per leaf.

Under the path-dependent expectation of Lundberg, Erion and Lee (2018), a leaf contributes its value
times one factor per feature on its path: 1 or 0 if the feature is known, otherwise the fraction of
training weight that follows the path. The Shapley value of such a product is the integral of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PathCondition(NamedTuple):
    """A feature condition ``low <= x < high`` and the fraction of training weight satisfying it."""

    feature: int
    low: float = -np.inf
    high: float = np.inf
    admits_missing: bool = True
    share: float = 1.0


class LeafPath(NamedTuple):
    value: float
    gates: tuple[PathCondition, ...]


def _unit_leaf_shapley(
    satisfied: np.ndarray, fractions: np.ndarray, rule: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1 from a (conditions, cases) indicator matrix."""
    deltas = satisfied - fractions[:, None]
    result = np.zeros_like(deltas)
    for point, weight in rule.T:
        factors = fractions[:, None] + deltas * (point + 1) / 2
        result += (
            weight / 2 * factors.prod(axis=0) / np.where(factors == 0, 1.0, factors)
        )
    return result * deltas


def shapley_matrix(
    values: np.ndarray, leaves: Sequence[LeafPath]
) -> tuple[np.ndarray, np.ndarray]:
    """Return contributions and model outputs for a (rows, features) matrix; NaN means missing."""
    columns = np.ascontiguousarray(values.T)
    contributions = np.zeros_like(columns)
    outputs = np.zeros(len(values))
    depths = {len(leaf.gates) for leaf in leaves}
    rules = {d: np.array(np.polynomial.legendre.leggauss(d // 2 + 1)) for d in depths}
    for value, conditions in leaves:
        depth = len(conditions)
        satisfied = np.empty((depth, len(values)), dtype=bool)
        for i, cond in enumerate(conditions):
            x = columns[cond.feature]
            if cond.admits_missing:
                satisfied[i] = ~((x < cond.low) | (x >= cond.high))
            else:
                satisfied[i] = (x >= cond.low) & (x < cond.high)
        outputs += value * satisfied.all(axis=0)
        cases, case_index = satisfied, slice(None)
        if 2**depth < len(values):
            # There are fewer pass/fail combinations than rows, so evaluate each combination once.
            bits = np.arange(depth)[:, None]
            cases = np.arange(2**depth) >> bits & 1
            case_index = (satisfied << bits).sum(axis=0)
        fractions = np.array([cond.share for cond in conditions])
        for cond, shap_values in zip(
            conditions, value * _unit_leaf_shapley(cases, fractions, rules[depth])
        ):
            contributions[cond.feature] += shap_values[case_index]
    return contributions.T, outputs


def explain_batches(
    batches: Iterator[pa.RecordBatch], leaves: Sequence[LeafPath], column: str
) -> Iterator[pa.RecordBatch]:
    """Append ``contributions`` and ``margin`` to each batch, using the features in ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
        contributions, outputs = shapley_matrix(
            flat.reshape(batch.num_rows, -1), leaves
        )
        offsets = np.arange(batch.num_rows + 1, dtype="int32") * contributions.shape[1]
        lists = pa.ListArray.from_arrays(offsets, contributions.ravel())
        yield batch.append_column("contributions", lists).append_column(
            "margin", pa.array(outputs)
        )
