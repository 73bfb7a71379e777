"""The command line: ``python -m lendlens.llm <job> --data DATA --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from lendlens.llm import token_ledger
from lendlens.llm.corpus import read
from lendlens.llm.decontamination import WINDOW_WORDS, decontaminate
from lendlens.llm.line_dedup import UNIT_BREAKS, remove_repeated_units
from lendlens.llm.near_dedup import Similarity, find_near_duplicates
from lendlens.llm.packing import EOS_TOKEN_ID, SEQUENCE_TOKENS, pack_documents
from lendlens.llm.queries import train_quality_model
from lendlens.llm.secret_scan import scan_secrets
from lendlens.llm.sharding import shard_documents
from lendlens.llm.suffix_dedup import MIN_BYTES, remove_repeated_passages
from lendlens.llm.vector_search import top_k_neighbours
from lendlens.session import build_session

TableReader = Callable[[str], DataFrame]


def _quality(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Score the documents with a model of the labelled ones."""
    docs = table("documents")
    return train_quality_model(docs.sparkSession, args.data).score(docs).write


def _lines(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Remove repeated lines or paragraphs."""
    return remove_repeated_units(table("documents"), args.unit).write


def _passages(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Remove every stretch of bytes that an earlier document holds."""
    return remove_repeated_passages(table("documents"), args.min_bytes).write


def _copies(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Group exact and near copies."""
    return find_near_duplicates(
        table("documents"), Similarity(args.shingle_words)
    ).write


def _decontaminate(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Mark and cut out passages of the benchmark."""
    return decontaminate(
        table("documents"), table("benchmark"), args.words, args.coverage
    ).write


def _secrets(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Mask credentials and say which look live. The unmasked text is not written."""
    return (
        scan_secrets(table("documents"), args.repository, args.owner).drop("text").write
    )


def _tokens(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Book the documents into a ledger of token totals, or out of it, and give the totals."""
    docs = table("documents")
    if args.replaces:
        before = read(docs.sparkSession, args.replaces)
        changes = token_ledger.diff_snapshots(before, docs, args.tokenizer)
    else:
        signed = token_ledger.deleted if args.delete else token_ledger.inserted
        changes = signed(token_ledger.count_tokens(docs, args.tokenizer))
    ledger = token_ledger.TokenLedger(docs.sparkSession, args.ledger)
    ledger.commit(changes, args.batch)
    return ledger.totals().write


def _pack(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Pack related documents into sequences of token ids."""
    return pack_documents(
        table("documents"), args.tokenizer, args.tokens, args.end_id
    ).write


def _shard(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Write the documents in shuffled order into one folder per shard, all of equal bytes."""
    placed = shard_documents(table("documents"), args.shards)
    return placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard")


def _search(table: TableReader, args: Namespace) -> DataFrameWriter:
    """Find the embeddings with the highest inner products for some of them."""
    vectors = table("embeddings")
    return top_k_neighbours(vectors, vectors.filter(args.queries), args.k).write


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lendlens.llm", description="Prepare a text corpus on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(run: Callable, **options: object) -> ArgumentParser:
        """An option is given as its default, or as its type if it is required."""
        sub = jobs.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(job=run)
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        for name, value in {"data": str, "output": str, **options}.items():
            flag = f"--{name.replace('_', '-')}"
            if isinstance(value, type):
                sub.add_argument(flag, type=value, required=True)
            else:
                sub.add_argument(
                    flag, type=type(value), default=value, help=f"default: {value}"
                )
        return sub

    job(_quality)
    job(_lines).add_argument("--unit", choices=UNIT_BREAKS, default="line")
    job(_passages, min_bytes=MIN_BYTES)
    job(_copies, shingle_words=Similarity.shingle_words)
    job(_decontaminate, words=WINDOW_WORDS, coverage=1.0)
    job(_secrets, repository="doc_id", owner="source")
    booking = job(
        _tokens, tokenizer=str, ledger=str, batch=int
    ).add_mutually_exclusive_group()
    booking.add_argument("--delete", action="store_true", help="book the documents out")
    booking.add_argument(
        "--replaces", help="data folder of the booked snapshot that these follow"
    )
    job(_pack, tokenizer=str, tokens=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID)
    job(_shard, shards=int)
    job(_search, queries=str, k=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    args.job(lambda name: read(spark, args.data, name), args).parquet(args.output)
