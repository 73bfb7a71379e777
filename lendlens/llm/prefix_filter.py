"""Bucket documents by their rarest shingles, so a shared template does not produce candidates.

Implements the exact prefix and positional filter of Xiao, Wang, Lin and Yu (2008). Each
document's shingles are ranked by descending document frequency. The overlap between two documents
is then at most the rank of their rarest shared shingle in either document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.groups import salted_join
from lendlens.llm.kernels.arrays import text_chunks
from lendlens.llm.kernels.shingles import Similarity
from lendlens.sources.scratch import checkpoint

_SHINGLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "shingle": pa.int64()}
)


def rare_shingle_buckets(
    texts: DataFrame, similarity: Similarity, weight: Column
) -> DataFrame:
    """Return ``(shingle, pivot, doc_id, weight, total)`` rows that bucket documents by rare shingle.

    ``texts`` holds rows from ``deduplicate_texts_by_id``. Any two similar documents share at least
    one ``shingle`` bucket, as members or as its pivot, the document most likely to be similar to
    the others. ``weight`` is an expression over ``n_shingles``, and a bucket's weights sum to at
    most its ``total``.
    """
    shingles = texts.mapInArrow(
        partial(_explode_shingles, similarity=similarity),
        from_arrow_schema(_SHINGLE_SCHEMA),
    )
    shared_shingles = checkpoint(
        shingles.groupBy("shingle").agg(count("*").alias("n")).where("n > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n"), "shingle")
    threshold_pct = similarity.percent
    rank = col("rank")
    n_shingles = col("n_shingles")
    # For two similar documents, the slack values at their rarest shared shingle sum to at least 0.
    slack = (100 + threshold_pct) * rank - 2 * threshold_pct * n_shingles
    prefixes = checkpoint(
        salted_join(shingles, shared_shingles, ["shingle"])
        .withColumn("rank", row_number().over(frequency_window).cast("bigint"))
        .where(100 * rank >= threshold_pct * n_shingles)
        .select("shingle", "doc_id", weight.alias("weight"), slack.alias("slack"))
    )
    return (
        salted_join(
            prefixes,
            checkpoint(_build_distinct_buckets(prefixes)),
            ["shingle"],
            sizes=shared_shingles,
        )
        .where("slack + pivot_slack >= 0")
        .select("shingle", "pivot", "doc_id", "weight", "total")
    )


def _build_distinct_buckets(prefixes: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical document sets, keeping the rarest shingle."""
    return (
        prefixes.groupBy("shingle")
        .agg(
            F.max(struct("slack", "doc_id")).alias("best"),
            F.sum("weight").alias("total"),
            count("*").alias("n"),
            bit_xor(xxhash64("doc_id")).alias("membership"),
        )
        .where("n > 1")
        .groupBy("membership", "n", "total")
        .agg(F.max(struct("best", "shingle")).alias("rarest"))
        .select(
            "rarest.shingle",
            "total",
            col("rarest.best.doc_id").alias("pivot"),
            col("rarest.best.slack").alias("pivot_slack"),
        )
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            shingle_sets = similarity.shingle_sets(texts)
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            doc_ids = batch["doc_id"][row_slice].to_numpy().repeat(sizes)
            hashes = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                [doc_ids, sizes.repeat(sizes), hashes], _SHINGLE_SCHEMA
            )
