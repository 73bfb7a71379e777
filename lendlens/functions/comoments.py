"""Executor-side kernel: means and co-moments of all column pairs over pairwise-complete rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# Four square matrices. Entry [a, b] covers the rows where neither column is missing: the count,
# the mean of a, the sum of squared deviations of a, and the sum of cross-products of deviations.
Moments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Guard against catastrophic cancellation: recompute a pair if its centered sum of squares is
# below this fraction of the raw sum of squares.
_CANCELLATION_THRESHOLD = 1e-5


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    present = ~np.isnan(values)
    mask = present.astype(float)
    # Shift each column by one of its values so sums stay small and constant columns are exactly 0.
    shift = np.nan_to_num(
        np.take_along_axis(values, present.argmax(axis=1)[:, None], axis=1)
    )
    shifted = np.where(present, values - shift, 0.0)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offsets = sums / np.maximum(n, 1)
    means = shift + offsets
    squares = raw_squares - sums * offsets
    products = shifted @ shifted.T - sums * offsets.T
    for a, b in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        pair = values[[a, b]][:, present[a] & present[b]]
        shifted_pair = pair - pair[:, :1]
        x, y = shifted_pair - shifted_pair.mean(axis=1, keepdims=True)
        means[a, b], squares[a, b] = pair[0, 0] + shifted_pair[0].mean(), x @ x
        products[a, b] = products[b, a] = x @ y
    return n, np.where(n > 0, means, 0.0), squares, products


def _merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_1, means_1, squares_1, products_1), (n_2, means_2, squares_2, products_2) = (
        first,
        second,
    )
    weight = n_2 / np.maximum(n_1 + n_2, 1)
    delta = means_2 - means_1
    squares = squares_1 + squares_2 + n_1 * weight * delta * delta
    products = products_1 + products_2 + n_1 * weight * delta * delta.T
    return n_1 + n_2, means_1 + delta * weight, squares, products


def partial_comoments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of double columns to one row per pair ``a <= b`` with ``n > 0``."""
    partials = (_compute_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(partials, None)
    if first is None:
        return
    n, means, squares, products = reduce(_merge_moments, partials, first)
    a, b = np.nonzero(np.triu(n))
    yield pa.record_batch(
        {
            "a": a.astype("int32"),
            "b": b.astype("int32"),
            "n": n[a, b].astype("int64"),
            "mean_a": means[a, b],
            "mean_b": means[b, a],
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "products": products[a, b],
        }
    )
