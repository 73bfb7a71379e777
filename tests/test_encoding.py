import json
from dataclasses import asdict

import pytest

from lendlens.operators import encoding
from lendlens.operators.encoding import Encoding, CategoryLevel
from lendlens.operators.pruning import ColumnSelection
from tests.comparison import collect_sorted_rows


def test_scaling_uses_training_bounds_without_clipping(table):
    ddl = "x double, constant double, empty double"
    train_df = table([(10, 5, None), (20, 5, None)], ddl)
    bounds = encoding.fit_bounds(train_df, train_df.columns)
    scaled_df = encoding.scale(
        table([(None, 5, 1), (15, 5, 1), (30, 7, 1)], ddl), bounds
    )
    assert collect_sorted_rows(scaled_df) == [
        (None, 0, None),
        (0.5, 0, None),
        (2, 2, None),
    ]


def test_reference_level_is_dropped_only_when_levels_are_exhaustive(table):
    train_df = table(
        [("A", "A", "A"), ("B", "B", "B"), ("A", None, "rare")],
        "covered string, gappy string, varied string",
    )
    levels = encoding.fit_levels(train_df, dict.fromkeys(train_df.columns, ["A", "B"]))
    assert [(level.feature, level.number) for level in levels] == [
        ("covered_B", 1),
        ("gappy_A", 1),
        ("gappy_B", 2),
        ("varied_A", 1),
        ("varied_B", 2),
    ]


@pytest.mark.parametrize(
    ("category", "feature"),
    [
        ("a / b", "c_a_b"),
        ("a - b", "c_a__b"),
        ("Type: 3, big", "c_Type_3_big"),
        ("", "c_"),
    ],
)
def test_indicator_names(category, feature):
    assert CategoryLevel("c", category, 1).feature == feature


def test_one_hot_requires_unique_column_names(table):
    df = table([(1, "a.b"), (2, "unseen"), (3, None)], "id int, c string")
    encoded_df = encoding.one_hot(df, [CategoryLevel("c", "a.b", 1)])
    assert encoded_df.columns == ["id", "c_a.b"]
    assert collect_sorted_rows(encoded_df) == [(1, 1), (2, 0), (3, 0)]
    with pytest.raises(ValueError, match="c_a_b"):
        encoding.one_hot(
            df, [CategoryLevel("c", "a b", 1), CategoryLevel("c", "A-b", 2)]
        )


def test_deserialized_encoding_distinguishes_categories_with_colliding_names(table):
    categories = ["a b", "a-b", "it's ${x}\\"]
    df = table(
        zip(range(4), [*categories, None], [True, False, None, True], [-4, None, 0, 4]),
        "id int, c string, flag boolean, x bigint",
    )
    selection = ColumnSelection(["c", "flag"], ["x"], [], [], [], {"c": categories})
    fitted = Encoding.fit(df, selection, keep_flags=True)
    loaded = Encoding.from_dict(json.loads(json.dumps(asdict(fitted))))
    assert loaded == fitted
    assert loaded.unique_names == ["x", "c_a_b", "c_a_b#3", "c_it's_${x}\\", "flag"]
    assert collect_sorted_rows(loaded.apply(df, ["id"])) == [
        (0, [0, 1, 0, 0, 1]),
        (1, [None, 0, 1, 0, 0]),
        (2, [0.5, 0, 0, 1, None]),
        (3, [1, 0, 0, 0, 1]),
    ]
    assert "flag" not in Encoding.fit(df, selection).names
