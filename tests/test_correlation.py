import statistics

import numpy as np
import pytest

from lendlens.operators.correlation import correlate


def test_correlation_uses_pairwise_complete_observations(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(2)
    base, noise = rng.normal(size=(2, 500))
    mask = rng.random(500) < 0.5
    columns = {
        "base": base,
        "gappy": np.where(mask, base + noise, np.nan),
        "other_half": np.where(mask, np.nan, noise),
        "far_from_zero": 1e9 - base + noise,
        "constant": np.full(500, 0.1),
        "constant_beside_gappy": np.where(mask, 0.3, 1e3 * noise),
        "huge_beside_the_gaps": np.where(mask, noise, 1e15),
        "single": np.where(np.arange(500) == 7, 1.0, np.nan),
        "empty": np.full(500, np.nan),
    }
    rows = [[None if np.isnan(x) else x for x in row] for row in zip(*columns.values())]
    matrix = correlate(
        table(rows, ", ".join(f"{name} double" for name in columns)), list(columns)
    )
    assert len(matrix) == len(columns) ** 2
    for (a, b), (n_pairs, pearson_r) in matrix.items():
        both_present = ~np.isnan(columns[a] + columns[b])
        x, y = columns[a][both_present].tolist(), columns[b][both_present].tolist()
        assert n_pairs == len(x)
        if a == b:
            assert pearson_r == 1
        elif len(set(x)) < 2 or len(set(y)) < 2:
            assert pearson_r is None, (a, b)
        else:
            assert pearson_r == pytest.approx(statistics.correlation(x, y), abs=1e-7), (
                a,
                b,
            )
