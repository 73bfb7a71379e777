"""Detect and remove benchmark passages from training documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from lendlens.llm.corpus import text_bytes
from lendlens.llm.kernels.arrays import merge_spans, text_chunks, remove_spans
from lendlens.llm.kernels.suffix_automaton import SuffixAutomaton
from lendlens.llm.kernels.words import ALPHANUMERIC_UNCASED, Words
from lendlens.sources.scratch import checkpoint

WINDOW_WORDS = 10

# An automaton uses about 150 bytes of task memory per byte of benchmark text.
AUTOMATON_BYTES = 2 << 20

_OVERLAP_COLUMN = "_benchmark_overlap"
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag word sequences in documents that match items in ``benchmark`` (item_id, text).

    A match is a hit if it has at least ``window_words`` words or covers at least the fraction
    ``item_coverage`` of an item. Matching ignores punctuation and ASCII case.

    Adds ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` as sorted strings,
    ``hit_spans`` as word offsets, and ``clean_text`` with those spans removed. Input columns with
    these names are replaced. Each row is processed independently on its full text, so null and
    duplicate ids have no effect. Null text has no words and stays null. Items without words never
    match, duplicate item ids are listed once, and items with a null id are matched but not listed.

    The corpus is never shuffled. The benchmark is sized up front and split into partitions of at
    most ``automaton_bytes`` plus one item. Each partition's automaton is broadcast for one pass.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive and item_coverage within (0, 1]"
        )

    def get_window_size(n_words: int) -> int:
        return min(window_words, math.ceil(item_coverage * n_words))

    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_passes = _choose_partition_count(items, automaton_bytes)
    df = docs.withColumn(
        _OVERLAP_COLUMN, lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    )
    for pass_index in range(n_passes):
        partition_df = items.where(_item_partition_id(n_passes) == pass_index)
        automaton = SuffixAutomaton(
            [(i, bytes(text)) for i, text in partition_df.collect()], get_window_size
        )
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        # Checkpoint between passes so a task does not hold several automata in memory at once.
        df = (checkpoint(df) if pass_index else df).withColumn(
            _OVERLAP_COLUMN, _overlap_column(automaton_bc)
        )
    overlap = col(_OVERLAP_COLUMN)
    output_cols = {
        name: overlap[name] for name in ("n_words", "n_hit", "item_ids", "hit_spans")
    }
    output_cols["contaminated"] = overlap["n_hit"] > 0
    output_cols["clean_text"] = coalesce(overlap["remainder"].cast("string"), "text")
    return df.withColumns(output_cols).drop(_OVERLAP_COLUMN)


def _item_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("item_id", "text"), lit(n_partitions))


def _choose_partition_count(items: DataFrame, max_bytes: int) -> int:
    """Choose a count that keeps each partition within ``max_bytes``, excluding its largest item."""
    size, n_partitions = length("text") + 8, 1
    while True:
        sizes = items.groupBy(_item_partition_id(n_partitions)).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return n_partitions
        n_partitions = math.ceil(n_partitions * largest_size / max_bytes)


def _overlap_column(automaton: Broadcast[SuffixAutomaton]) -> Column:
    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def benchmark_overlap(
        texts: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        results = []
        for rows, chunk in text_chunks(texts):
            previous_matches = spans[rows].to_pylist(), item_ids[rows].to_pylist()
            results += _find_overlaps(automaton.value, chunk, *previous_matches)
        return pa.array(results, _OVERLAP_TYPE)

    return benchmark_overlap(
        text_bytes(), f"{_OVERLAP_COLUMN}.hit_spans", f"{_OVERLAP_COLUMN}.item_ids"
    )


def _find_overlaps(
    automaton: SuffixAutomaton,
    texts: Sequence[bytes],
    previous_spans: Sequence[list[dict] | None],
    previous_item_ids: Sequence[list[str] | None],
) -> Iterator[tuple]:
    """Yield one ``_OVERLAP_TYPE`` tuple per text, merging new matches with previous passes."""
    words = Words(texts, ALPHANUMERIC_UNCASED)
    hits = [
        [(span["start"], span["end"]) for span in spans or ()]
        for spans in previous_spans
    ]
    matched_ids = [set(ids or ()) for ids in previous_item_ids]
    for row, start, end, item_ids in automaton.occurrences(words):
        hits[row].append((start, end))
        matched_ids[row] |= item_ids
    for row, n_words in enumerate(words.counts.tolist()):
        if not hits[row]:
            yield n_words, 0, [], [], None
            continue
        starts, ends = merge_spans(*np.array(hits[row]).T)
        spans = list(zip(starts.tolist(), ends.tolist()))
        remainder = remove_spans(
            texts[row], [words.byte_span(row, *span) for span in spans]
        )
        yield n_words, int((ends - starts).sum()), sorted(
            matched_ids[row] - {None}
        ), spans, remainder
