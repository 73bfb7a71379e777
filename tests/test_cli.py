import json

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from lendlens import cli
from lendlens.sources.schemas import RAW_TABLES

SETTINGS = {
    "n_features": 5,
    "model": "rf",
    "hyperparameters": {"n_estimators": 3, "max_depth": 2},
    "ranker": {"model": "tree", "hyperparameters": {"max_depth": 2}},
}


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_train_score_and_read_predictions(run, tiny_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    store = tmp_path / "models"
    settings_path.write_text(json.dumps(SETTINGS))
    run(
        "train",
        "--data",
        tiny_dir,
        "--store",
        store,
        "--settings",
        settings_path,
        "--version",
        "v1",
    )
    assert "f1_score" in capsys.readouterr().out
    run("publish", "--store", store, "--version", "v1", "--threshold", 0.25)
    run("score", "--data", tiny_dir, "--store", store)
    run("predictions", "--store", store, "--output", tmp_path / "latest")
    predictions = pd.read_parquet(tmp_path / "latest")
    assert len(predictions) == 50
    assert (predictions.pred == (predictions.prob > 0.25)).all()

    first_prediction = predictions.iloc[:1]
    path_args = "--data", tiny_dir, "--store", store
    run(
        "explain",
        *first_prediction.sk_id_curr,
        0,
        *path_args,
        "--output",
        tmp_path / "why",
    )
    assert (
        pd.read_parquet(tmp_path / "why").prob.tolist()
        == first_prediction.prob.tolist() * 5
    )
    run("rescore", "--data", tiny_dir, "--store", store, "--loans", tmp_path / "loans")
    assert "old_prob" in capsys.readouterr().out


def test_looks_up_loan_and_applicant_by_id(run, tiny_dir, tmp_path):
    payments = pd.read_parquet(f"{tiny_dir}/installments_payments.parquet")
    loan_id = payments.sk_id_prev[0]
    applicant_id = payments.sk_id_curr[0]
    run(
        "history",
        "--earlier-loans",
        loan_id,
        loan_id,
        0,
        "--data",
        tiny_dir,
        "--output",
        tmp_path / "a",
    )
    n_payments = (payments.sk_id_prev == loan_id).sum()
    assert pd.read_parquet(tmp_path / "a").seq_no.tolist() == list(
        range(1, n_payments + 1)
    )
    run("loans", applicant_id, 0, "--data", tiny_dir, "--output", tmp_path / "b")
    assert set(pd.read_parquet(tmp_path / "b").sk_id_curr) == {applicant_id}


def test_load_preserves_csv_data_with_uppercase_headers(run, tiny_dir, tmp_path):
    raw_tables = {
        s.name: pq.read_table(f"{tiny_dir}/{s.name}.parquet") for s in RAW_TABLES
    }
    for name, raw_table in raw_tables.items():
        uppercase_table = raw_table.rename_columns(
            [column.upper() for column in raw_table.column_names]
        )
        pyarrow.csv.write_csv(uppercase_table, tmp_path / f"{name}.csv")
    run("load", "--data", tmp_path, "--into", tmp_path / "typed")
    for name, raw_table in raw_tables.items():
        loaded_df = pd.read_parquet(tmp_path / "typed" / f"{name}.parquet")
        pd.testing.assert_frame_equal(
            loaded_df, raw_table.to_pandas().replace({"": None})
        )


def test_report_supports_filter_and_csv_output(run, tiny_dir, tmp_path):
    output = tmp_path / "weights.csv"
    run(
        "report",
        "class_weights",
        "--data",
        tiny_dir,
        "--where",
        "target = 1",
        "--output",
        output,
    )
    assert pd.concat(map(pd.read_csv, output.glob("*.csv"))).target.tolist() == [1]


def test_stream_processes_available_data(run, tiny_dir, tmp_path, capsys):
    run("stream", "payments", "--data", tiny_dir, "--store", tmp_path)
    assert "ratio_payment_short" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "report nothing --data d",
        "stream scores --data d --store s",
        "predictions --store s --conf x",
    ],
)
def test_invalid_arguments_fail_fast(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
