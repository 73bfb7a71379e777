import pandas as pd
import pytest

from lendlens.llm import cli
from lendlens.llm.kernels.tokenizer import tokenizer_path


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_job(command: str, output: str = "out") -> pd.DataFrame:
        args = command.format(tokenizer=tokenizer_path(), folder=tmp_path).split()
        cli.main([*args, "--data", tiny_dir, "--output", str(tmp_path / output)])
        return pd.read_parquet(tmp_path / output)

    return run_job


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("quality", "score"),
        ("lines --unit paragraph", "removed_spans"),
        ("passages --min-bytes 80", "kept"),
        ("copies", "component_id"),
        ("decontaminate --coverage 0.5", "clean_text"),
        ("secrets --owner lang", "masked_text"),
        ("pack --tokenizer {tokenizer} --tokens 1000000", "token_ids"),
        ("search --queries vec_id<100 --k 2", "rank"),
    ],
)
def test_job_writes_output(run, line, column):
    assert run(line)[column].count() == 200


def test_output_is_partitioned_by_shard_and_sorted_by_slot(run, tmp_path):
    assert len(run("shard --shards 3")) == 200
    for shard in range(3):
        slots = pd.read_parquet(tmp_path / "out" / f"shard={shard}").slot.tolist()
        assert slots == list(range(len(slots)))


def test_token_ledger_handles_insert_replay_replace_and_delete(run, tiny_dir):
    command = "tokens --tokenizer {tokenizer} --ledger {folder}/ledger --batch"
    assert (
        run(f"{command} 0", "first").n_docs.sum()
        == run(f"{command} 0", "again").n_docs.sum()
        == 200
    )
    assert run(f"{command} 1 --replaces {tiny_dir}", "unchanged").n_docs.sum() == 200
    assert run(f"{command} 2 --delete").empty
