"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from lendlens.operators.sampling import (
    EXPERIMENT_SPLIT_FRACTIONS,
    SPLIT,
    assign_splits,
    filter_splits,
)
from lendlens.plans import cleaning, exploration, features, preparation, score_quality
from lendlens.sources.stores import StoredTable
from tests.comparison import collect_sorted_rows


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return explain


def test_mart_scans_each_history_table_once_and_aggregates_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(features.training_mart(spark, tiny_dir))
    for table in (
        "bureau",
        "bureau_balance",
        "pos_cash_balance",
        "installments_payments",
    ):
        assert plan.count(f"/{table}.parquet") == 1
    assert not re.search("Python|Arrow|Broadcast|SortAggregate|Window", plan)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(sk_id_curr.*\n\W*(\w+)", plan
    )
    assert shuffle_inputs.count("HashAggregate") == 4 and len(shuffle_inputs) == 6


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(features.pos_features(spark, tiny_dir))
    assert "GreaterThan(months_balance,-72)" in plan
    assert "ReadSchema: struct<sk_id_curr:bigint>" in plan
    assert "ReadSchema: struct<sk_id_curr:bigint,months_balance:int,sk_dpd:int>" in plan


def test_loan_id_filter_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    history_df = exploration.ordered_history(spark, tiny_dir)
    loan_id = history_df.first().sk_id_prev
    filtered_df = exploration.ordered_history(spark, tiny_dir, [loan_id])
    assert re.search(
        rf"PushedFilters: [^]]*EqualTo\(sk_id_prev,{loan_id}\)", plan_of(filtered_df)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        history_df.filter(f"sk_id_prev = {loan_id}")
    )


def test_lookback_windows_share_one_scan_per_table(spark, tiny_dir, plan_of):
    assert plan_of(features.lookback_features(spark, tiny_dir)).count("FileScan") == 4


@pytest.mark.parametrize(
    "report",
    [
        cleaning.iqr_cap,
        preparation.stratified_split,
        preparation.sample_weights,
        preparation.minmax_scale,
    ],
)
def test_fitted_values_are_applied_without_shuffle_or_join(
    spark, tiny_dir, plan_of, report
):
    assert not re.search("Exchange|Join|Cartesian", plan_of(report(spark, tiny_dir)))


@pytest.mark.parametrize("report", [score_quality.roc_curve, score_quality.roc_auc])
def test_ordered_score_windows_are_partitioned_by_slice(
    spark, tiny_dir, plan_of, report
):
    plan = plan_of(report(spark, tiny_dir))
    ordered_windows = re.findall(r"windowspecdefinition\(([^()]* ASC)", plan)
    assert ordered_windows and all("_slice" in window for window in ordered_windows)
    assert "SinglePartition" not in plan


def test_join_coverage_plan_has_no_join(spark, tiny_dir, plan_of):
    plan = plan_of(exploration.join_coverage(spark, tiny_dir))
    assert "Join" not in plan and plan.count("FileScan") == 6


def test_split_filter_uses_partition_pruning(spark, tmp_path, plan_of):
    df = spark.range(100).selectExpr("id AS sk_id_curr", "int(id % 2) AS target")
    store = StoredTable(spark, str(tmp_path))
    store.write(assign_splits(df, EXPERIMENT_SPLIT_FRACTIONS), [SPLIT])
    validation_df = filter_splits(store.read(), "valid")
    assert validation_df.count() == 10
    assert re.search(r"PartitionFilters: \[[^]]*= valid", plan_of(validation_df))
