import pandas as pd
import pytest
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from lendlens.llm.kernels.tokenizer import Encoder, tokenizer_path, tokenizer_version
from lendlens.llm.token_ledger import (
    TokenLedger,
    diff_snapshots,
    count_tokens,
    deleted,
    estimate_tokens,
    inserted,
    revision_deltas,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import generate_text


def n_tokens(texts, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def compute_expected_totals(data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    docs = docs.assign(
        version=tokenizer_version(tokenizer_path()),
        n_docs=1,
        n_bytes=docs.text.str.encode("utf-8").map(len),
        n_tokens=n_tokens(docs.text),
    )
    totals = docs.groupby(["source", "lang", "version"])[
        ["n_docs", "n_bytes", "n_tokens"]
    ].sum()
    return list(totals.reset_index().itertuples(False))


def test_revised_estimates_match_exact_counts(spark, tiny_dir, tmp_path):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(inserted(estimate_tokens(docs)), 0)
    ledger.commit(
        revision_deltas(estimate_tokens(docs), count_tokens(docs, tokenizer_path())), 1
    )
    assert collect_sorted_rows(ledger.totals()) == compute_expected_totals(tiny_dir)


def test_totals_reflect_inserts_deletes_and_updates(spark, documents, tmp_path):
    def estimate_counts(*rows):
        return estimate_tokens(documents(rows))

    a = (1, "x" * 8, "web")
    b = (2, "x" * 40, "web")
    c = (3, "x" * 4, "books")
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    ledger.commit(inserted(estimate_counts(a, b, c)), 0)
    ledger.commit(inserted(estimate_counts()), 1)
    update_deltas = revision_deltas(
        estimate_counts(b), estimate_counts((2, "x" * 20, None))
    )
    ledger.commit(deleted(estimate_counts(c)).union(update_deltas), 2)
    assert collect_sorted_rows(ledger.totals()) == [
        (None, None, "estimate", 1, 20, 5),
        ("web", None, "estimate", 1, 8, 2),
    ]


def test_incremental_snapshot_update_matches_full_recount(spark, documents, tmp_path):
    unchanged = [(i, generate_text(20, i), "web") for i in range(10, 40)] + [
        (None, None, None)
    ]
    before = [(1, "goes away", "books"), (2, "old text", "web"), (3, "moves", "web")]
    after = [
        (2, "a new and longer text", "web"),
        (3, "moves", None),
        (4, "arrives", "news"),
    ]
    old_snapshot = documents([*unchanged, *before, *[(5, "repeated", "web")] * 2])
    new_snapshot = documents([*unchanged, *after, (5, "repeated", "web")])
    ledger, recount_ledger = (
        TokenLedger(spark, str(tmp_path / name)) for name in ("kept", "recount")
    )
    ledger.commit(diff_snapshots(documents([]), old_snapshot, tokenizer_path()), 0)
    changes = diff_snapshots(old_snapshot, new_snapshot, tokenizer_path())
    assert changes.count() == len(before) + len(after) + 3
    ledger.commit(changes, 1)
    recount_ledger.commit(inserted(count_tokens(new_snapshot, tokenizer_path())), 0)
    assert collect_sorted_rows(ledger.totals()) == collect_sorted_rows(
        recount_ledger.totals()
    )


def test_batch_is_committed_exactly_once_across_failures_and_retries(
    spark, documents, tmp_path
):
    batch = inserted(estimate_tokens(documents({1: "four"})))
    assert TokenLedger(spark, str(tmp_path)).commit(batch, 0)
    ledger = TokenLedger(spark, str(tmp_path))
    assert not ledger.commit(batch, 0)
    with pytest.raises(Exception, match="stopped by the test"):
        failing_expr = raise_error("stopped by the test").cast("bigint")
        ledger.commit(batch.repartition(2).withColumn("n_tokens", failing_expr), 1)
    with pytest.raises(ValueError, match="batch 1 must be committed before batch 2"):
        ledger.commit(batch, 2)
    assert ledger.commit(batch, 1) and not ledger.commit(batch, 1)
    assert ledger.totals().first().n_docs == 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_handles_edge_case_rows(documents, name):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(50_000, 4)),
    ]
    counts = count_tokens(documents(rows), tokenizer_path(name))
    ids, texts = zip(*rows)
    assert collect_sorted_rows(counts.select("doc_id", "n_tokens")) == list(
        zip(ids, n_tokens(texts, name))
    )
    assert count_tokens(documents([]), tokenizer_path(name)).collect() == []


def test_encoder_counts_remain_exact_on_cache_overflow():
    encoder = Encoder(tokenizer_path(), slot_bits=6)
    texts = [generate_text(i, i % 4) for i in range(80)]
    assert [len(encoder.encode([text.encode()])[0]) for text in texts] == n_tokens(
        texts
    )
