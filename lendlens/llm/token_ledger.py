"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

A delta is a ``count_tokens`` row with a sign. All measures are additive, so the cost of a batch
depends on its own size rather than the size of the corpus.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)

from lendlens.functions.reshape import small_table
from lendlens.llm.corpus import text_bytes
from lendlens.llm.kernels.arrays import text_chunks
from lendlens.llm.kernels.tokenizer import load_encoder, tokenizer_version
from lendlens.operators.scoping import KeyScope
from lendlens.sources.scratch import checkpoint
from lendlens.sources.stores import StoredTable

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

ESTIMATE_VERSION = "estimate"
BYTES_PER_TOKEN = 4


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``KEYS`` and ``MEASURES``.

    A null text counts as a document with zero tokens, and a null source or language is a valid
    key. Duplicate rows are counted separately. Other columns are ignored.
    """

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(tokenizer_file)
        counts = [
            len(ids) for _, chunk in text_chunks(texts) for ids in encoder.encode(chunk)
        ]
        return pa.array(counts, pa.int64())

    return _select_measures(
        docs, tokenizer_version(tokenizer_file), token_count(text_bytes())
    )


def estimate_tokens(docs: DataFrame) -> DataFrame:
    """Approximate ``count_tokens`` from byte lengths, to record documents before tokenization."""
    return _select_measures(
        docs, ESTIMATE_VERSION, ceil(length(text_bytes()) / BYTES_PER_TOKEN)
    )


def _select_measures(docs: DataFrame, version: str, n_tokens: Column) -> DataFrame:
    keys = [col("source"), col("lang"), lit(version)]
    measures = [lit(1), length(text_bytes()), n_tokens]
    return docs.select(
        "doc_id",
        *(key.cast("string").alias(name) for name, key in zip(KEYS, keys)),
        *(
            measure.cast("bigint").alias(name)
            for name, measure in zip(MEASURES, measures)
        ),
    )


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, *MEASURES)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas that retract rows as they were originally recorded."""
    return counts.select(*KEYS, *((-col(name)).alias(name) for name in MEASURES))


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that retract and reinsert rows whose count, source, language or tokenizer changed."""
    return deleted(before).unionByName(inserted(after))


def diff_snapshots(
    before: DataFrame, after: DataFrame, tokenizer_file: str
) -> DataFrame:
    """Return deltas for the inserts, deletes and updates between two corpus snapshots.

    Rows are compared by a fingerprint of their id, source, language and full text, and only
    changed rows are tokenized. Either snapshot may be empty. Nulls, duplicate rows and other
    columns are handled as in ``count_tokens``.
    """
    metadata = to_json(struct("doc_id", "source", "lang"))
    fingerprint = xxhash64(metadata, text_bytes()).alias("fingerprint")
    old, new = (
        df.select("doc_id", "text", "source", "lang", fingerprint)
        for df in (before, after)
    )
    signed_df = old.withColumn("sign", lit(-1)).unionByName(
        new.withColumn("sign", lit(1))
    )
    net_counts = signed_df.groupBy("fingerprint").agg(F.sum("sign").alias("gain"))
    changed_keys = KeyScope(checkpoint(net_counts.filter("gain != 0")), "fingerprint")
    return revision_deltas(
        *(
            count_tokens(changed_keys.restrict(docs), tokenizer_file)
            for docs in (old, new)
        )
    )


class TokenLedger:
    """Persistent token totals, updated exactly once per batch. Batch ids are sequential from 0.

    The totals and batch id are committed atomically, so an interrupted job can be safely rerun.
    ``commit`` can be used as a ``foreachBatch`` callback. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = StoredTable(spark, root)

    def next_batch(self) -> int:
        return self._table.newest().manifest["batch"] + 1 if self._table.exists() else 0

    def totals(self) -> DataFrame:
        """Return ``MEASURES`` aggregated by ``KEYS``, omitting keys whose rows were all retracted."""
        if self._table.exists():
            return self._table.read()
        columns = [f"{name} string" for name in KEYS] + [
            f"{name} bigint" for name in MEASURES
        ]
        return small_table(self._table.spark, [], ", ".join(columns))

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply signed ``deltas``, which may be empty. Return False if the batch was already applied."""
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"batch {expected_id} must be committed before batch {batch_id}"
            )
        if batch_id < expected_id:
            return False
        updated_totals = (
            self.totals()
            .unionByName(deltas.select(*KEYS, *MEASURES))
            .groupBy(*KEYS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
            .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        )
        self._table.write(updated_totals, batch=batch_id)
        return True
