import numpy as np
import pytest

from lendlens.operators import profiling, sketches
from lendlens.plans import (
    exploration,
    exploration_sql,
    score_quality,
    score_quality_sql,
)
from tests.comparison import collect_sorted_rows, run_sql

COLUMN_ID = ["table_name", "column_name"]


def test_profiling_rejects_columns_with_wrong_role(table):
    df = table(
        [(1, 0, "F", 5.0)],
        "sk_id_curr bigint, target int, code_gender string, x double",
    )
    with pytest.raises(
        ValueError, match="not numeric: sk_id_curr, target, code_gender"
    ):
        profiling.describe_numeric({"t": df})
    with pytest.raises(ValueError, match="not nominal or the label: sk_id_curr, x"):
        profiling.count_values({"t": df})


def test_histograms_include_max_in_last_bin_and_widen_constant_range(table):
    df = table(
        [(0, 7, None), (9, 7, None), (9, None, None)], "x int, flat int, empty int"
    )
    assert collect_sorted_rows(
        profiling.compute_histograms({"t": df}, 3).drop("table_name")
    ) == [
        ("flat", 0, 6.5, 7.5, 0),
        ("flat", 1, 6.5, 7.5, 2),
        ("flat", 2, 6.5, 7.5, 0),
        ("x", 0, 0, 9, 1),
        ("x", 1, 0, 9, 0),
        ("x", 2, 0, 9, 2),
    ]


def test_distinct_counts_distinguish_large_ids_but_not_signed_zeros(table):
    df = table([(2**60, 0.0), (2**60 + 1, -0.0)], "id bigint, x double")
    tables = {"t": df, "empty": df.limit(0)}
    expected = [
        ("empty", "id", 0, 0),
        ("empty", "x", 0, 0),
        ("t", "id", 2, 2),
        ("t", "x", 2, 1),
    ]
    audit_df = profiling.audit_columns(tables)
    assert (
        collect_sorted_rows(audit_df.select(*COLUMN_ID, "n_rows", "n_distinct"))
        == expected
    )
    assert collect_sorted_rows(sketches.estimate_distinct(tables)) == expected


def test_approx_quartiles_are_within_rank_error_bound(spark, small_dir):
    unpivoted = run_sql(
        f"FROM {exploration_sql.UNPIVOTED_NUMERICS} WHERE value IS NOT NULL", small_dir
    )
    values_by_column = unpivoted.to_pandas().groupby(COLUMN_ID).value
    estimates = exploration.approx_quartiles(spark, small_dir).collect()
    assert len(estimates) == values_by_column.ngroups
    for row in estimates:
        values = values_by_column.get_group((row.table_name, row.column_name))
        assert row.n_values == len(values)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, small_dir):
    exact = run_sql(exploration_sql.DATA_AUDIT_SQL, small_dir).to_pandas()
    merged = (
        exploration.approx_distinct_counts(spark, small_dir).toPandas().merge(exact)
    )
    assert len(merged) == 43
    assert (merged.n_values == merged.n_rows - merged.n_null).all()
    assert (
        abs(merged.est_distinct - merged.n_distinct)
        <= np.maximum(2, 0.05 * merged.n_distinct)
    ).all()


def test_approx_auc_is_close_to_exact_auc(spark, small_dir):
    exact = run_sql(score_quality_sql.ROC_AUC_SQL, small_dir).to_pandas()
    merged = score_quality.approx_roc_auc(spark, small_dir).toPandas().merge(exact)
    assert len(merged) == 3
    assert abs(merged.est_auc - merged.auc).max() < 0.002


def test_heavy_hitters_are_found_regardless_of_partition_distribution(spark):
    key_expr = """CASE WHEN id >= 98999 THEN -1 WHEN id % 3 = 0 THEN -2
                  WHEN id % 90 = 1 THEN -3 WHEN id % 120 = 2 THEN -4 ELSE id END"""
    df = spark.range(0, 100_000, 1, 7).selectExpr(f"{key_expr} AS k")
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, "k")) == [
        (-3, 1100, 100_000),
        (-2, 33_000, 100_000),
        (-1, 1001, 100_000),
    ]


def test_heavy_hitter_applicants_exceed_one_percent_of_rows(spark, rough_dir):
    tables = (
        "bureau",
        "installments_payments",
        "pos_cash_balance",
        "previous_application",
    )
    exact_sql = " UNION ALL ".join(
        f"""(SELECT '{name}', sk_id_curr, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
             FROM {name} GROUP BY sk_id_curr QUALIFY n > 0.01 * total)"""
        for name in tables
    )
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, rough_dir).to_pylist()
    )
    assert (
        collect_sorted_rows(exploration.approx_heavy_applicants(spark, rough_dir))
        == expected
    )
