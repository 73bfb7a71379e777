import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc

from lendlens.operators import ordering
from tests.comparison import collect_sorted_rows


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_match_pandas_for_large_and_small_groups(table, many_partitions):
    rng = np.random.default_rng(0)
    rows = [(0, int(x)) for x in rng.integers(0, 50, 600)] + [(0, None)] * 30
    rows += [(1, 7)] * 500 + [
        (int(g), int(x)) for g, x in rng.integers(2, 40, (400, 2))
    ]
    numbered_df = ordering.with_row_number(
        table(rows, "g int, x int"), "g", [asc_nulls_last("x")], "n", window_limit=100
    )
    expected = pd.DataFrame(rows, columns=["g", "x"]).sort_values(
        ["g", "x"], ignore_index=True
    )
    expected["n"] = expected.groupby("g").cumcount() + 1
    actual = numbered_df.toPandas().sort_values(["g", "n"], ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_duplicate_rows_are_distributed_across_slices(spark, many_partitions):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr("1 + id * 0 AS x")
    slice_sizes_df = (
        ordering.slice_by_range(duplicates_df, [], ["x"])
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) <= 2000


def test_running_totals_and_lead_span_slice_boundaries(table):
    groups = {"a": range(0, 300, 3), None: range(200, 260), "lone": [5]}
    df = table(
        [(g, float(x)) for g, xs in groups.items() for x in xs], "g string, x double"
    )
    binned_df = ordering.with_bucket(df, "x", ordering.quantile_cuts(df, "x"), "bin")
    sliced_df = ordering.assign_slices(binned_df, ["g"], col("bin"))
    assert sliced_df.select(ordering.SLICE).distinct().count() > 10
    lead_df = ordering.with_lead(sliced_df, col("x"), col("x"), "next")
    result_df = ordering.running_totals(lead_df, ["x"], sum=col("x"))
    assert collect_sorted_rows(
        result_df.select("g", "x", "next", "sum", "sum_total")
    ) == [
        (g, x, [*groups[g], None][i + 1], sum(groups[g][: i + 1]), sum(groups[g]))
        for g in (None, "a", "lone")
        for i, x in enumerate(groups[g])
    ]


def test_top_k_returns_highest_ranked_rows(table):
    df = table([("a", 1), ("c", 3), ("b", 3), ("d", 2)], "name string, score int")
    top_df = ordering.top_k(df, 3, [desc("score"), "name"], "rank")
    assert collect_sorted_rows(top_df) == [(1, "b", 3), (2, "c", 3), (3, "d", 2)]
