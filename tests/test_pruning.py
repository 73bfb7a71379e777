import numpy as np
import pytest

from lendlens.operators import pruning
from lendlens.operators.categories import find_frequent_categories, fit_vocabulary
from lendlens.operators.correlation import Correlation
from lendlens.operators.pruning import ColumnSelection, NullCounts
from lendlens.sources.schemas import MissingColumnsError
from tests.comparison import collect_sorted_rows


def test_category_cutoff_is_fraction_rounded_half_to_even_or_row_count(table):
    values = ["b"] * 3 + [""] * 3 + ["rare"] * 2 + ["top"] * 17 + [None] * 100
    df = table(zip(values), "c string")
    assert fit_vocabulary(df, ["c"]) == {"c": ["top", "", "b"]}
    assert collect_sorted_rows(find_frequent_categories(df, ["c"], 3)) == [
        ("c", "top", 17, 1)
    ]
    with pytest.raises(ValueError, match="cutoff"):
        find_frequent_categories(df, ["c"], 3.0)


def test_prunes_only_when_correlation_with_retained_column_exceeds_threshold():
    coefficients = {
        "ab": 0.9,
        "bc": 0.9,
        "ac": 0.8,
        "ad": -0.85,
        "bd": -0.85,
        "cd": None,
    }
    matrix = {
        tuple(pair): Correlation(10, value) for pair, value in coefficients.items()
    }
    assert pruning.find_correlated_columns(matrix, "abcd") == {"b": "a"}
    assert pruning.find_correlated_columns(matrix, "abcd", absolute=True) == {
        "b": "a",
        "d": "a",
    }


def test_null_count_threshold_is_rounded_up():
    assert NullCounts(11, {"five": 5, "six": 6}).sparse_columns() == ["six"]


def test_column_selection_applies_first_matching_rule(table):
    noise = np.random.default_rng(4).normal(size=100).tolist()
    mart_df = table(
        [
            (i, i % 2, i if i < 50 else None, 2 * i, noise[i], "same", str(i), True)
            for i in range(100)
        ],
        "sk_id_curr bigint, target int, sparse double, dense double, noise double, "
        "uniform string, varied string, is_flag boolean",
    )
    selection = ColumnSelection.fit(mart_df)
    assert selection.outcomes() == {
        "sparse": "heavy_null",
        "dense": "correlated",
        "noise": "kept",
        "uniform": "single_category",
        "varied": "kept",
        "is_flag": "kept",
    }
    assert selection.apply(mart_df).columns == [
        "sk_id_curr",
        "target",
        "varied",
        "is_flag",
        "noise",
    ]
    with pytest.raises(MissingColumnsError, match="noise"):
        selection.apply(mart_df.drop("noise"))
