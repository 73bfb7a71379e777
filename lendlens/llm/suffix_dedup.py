"""Deduplicate passages across documents using a distributed merge sort of suffixes.

Texts are partitioned into blocks once and never reshuffled. Two message round trips follow, as in
Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020):

1. Blocks send a fingerprint of each sampled suffix's head (prefix) to its bucket, which reports
   the heads found in other blocks. A suffix with a unique head cannot match and is never sent.
2. Blocks sort the remaining suffixes and send one front-coded run to each bucket. Each bucket
   merges its runs with a loser tree, detects duplicates from common prefixes, and returns spans.

Hashes are used only for routing and pruning. Every removal is confirmed by a byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.kernels.arrays import (
    lengths_to_offsets,
    merge_spans,
    run_start_mask,
    remove_spans,
)
from lendlens.llm.kernels.suffixes import (
    MAX_WINDOW,
    SPAN,
    TextBlock,
    Suffixes,
    repeated_spans,
)

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20

# A head found in more blocks than this would skew its bucket, so its windows are routed individually.
HOT_BLOCKS = 16_384

_ROW_BYTES = 64
_FINGERPRINT = np.dtype("<u4")
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "bucket": pa.int32(), "payload": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_blocks: int = HOT_BLOCKS,
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` bytes that also occur in a document with a smaller id.

    For each document, returns ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as UTF-8
    byte offsets, and the ``kept`` bytes, which may contain partial characters. Matches are computed
    on the original input and never cross document boundaries. Repeats within a single document do
    not count as matches.

    Null texts are treated as empty, texts are never truncated, and other columns are ignored. Null
    and duplicate ids are handled as in ``deduplicate_by_key``. Empty input produces no rows.
    """
    if not 2 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 2 to {MAX_WINDOW}")
    texts = deduplicate_texts_by_id(docs)
    total_bytes = texts.agg(F.sum(length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sorter = _SuffixMergeSort(min_bytes, n_blocks, hot_blocks)
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    # All three steps that read the texts are in one query plan, so they reuse a single shuffle.
    blocks = texts.withColumn("home", block_id).groupBy("home")

    def map_buckets(
        messages: DataFrame, step: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(
            lambda group: step(group), messages.schema
        )

    def map_blocks(messages: DataFrame, step: Callable, schema: pa.Schema) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, group: step(docs, group), from_arrow_schema(schema)
        )

    heads = blocks.applyInArrow(
        lambda group: sorter.announce_heads(group), from_arrow_schema(_MESSAGE_SCHEMA)
    )
    runs = map_blocks(
        map_buckets(heads, sorter.count_heads), sorter.sort_block, _MESSAGE_SCHEMA
    )
    return map_blocks(
        map_buckets(runs, sorter.merge_bucket), sorter.cut, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixMergeSort:
    """The merge sort steps, in execution order. Blocks and buckets exchange ``_MESSAGE_SCHEMA`` rows."""

    window: int
    n_buckets: int
    hot_blocks: int

    def _bucket(self, suffixes: Suffixes) -> np.ndarray:
        return (
            (suffixes.head_hash >> np.uint64(32)) % np.uint64(self.n_buckets)
        ).astype(np.int64)

    def _head_keys(self, suffixes: Suffixes) -> np.ndarray:
        return self._bucket(suffixes) << 32 | suffixes.head_hash.astype(_FINGERPRINT)

    def announce_heads(self, docs: pa.Table) -> pa.Table:
        keys = np.sort(self._head_keys(TextBlock(docs, self.window).suffixes()))
        keys = keys[run_start_mask(keys)]
        offsets = np.flatnonzero(run_start_mask(keys >> 32))
        parts = np.split(keys.astype(_FINGERPRINT), offsets[1:])
        block_id = docs["home"][0].as_py()
        return _to_message_table(
            (block_id, b, part.tobytes()) for b, part in zip(keys[offsets] >> 32, parts)
        )

    def count_heads(self, heads: pa.Table) -> pa.Table:
        """Return two flags per fingerprint: whether it occurs in another block and whether it is hot."""
        fingerprints = [
            np.frombuffer(payload, _FINGERPRINT)
            for payload in heads["payload"].to_pylist()
        ]
        _, inverse, counts = np.unique(
            np.concatenate(fingerprints), return_inverse=True, return_counts=True
        )
        flags = np.column_stack([counts > 1, counts > self.hot_blocks])[inverse]
        responses = np.split(
            flags, lengths_to_offsets([len(part) for part in fingerprints])[1:-1]
        )
        bucket = heads["bucket"][0].as_py()
        block_ids = heads["block"].to_pylist()
        return _to_message_table(
            (b, bucket, np.packbits(r).tobytes()) for b, r in zip(block_ids, responses)
        )

    def sort_block(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit one sorted run per bucket. Locally resolved spans go to a per-block passthrough bucket."""
        if not responses.num_rows:
            return _to_message_table([])
        block = TextBlock(docs, self.window)
        block_id = docs["home"][0].as_py()
        suffixes = block.suffixes()
        keys, inverse = np.unique(self._head_keys(suffixes), return_inverse=True)
        payloads = responses.sort_by("bucket")["payload"].to_pylist()
        bucket_sizes = np.unique(keys >> 32, return_counts=True)[1]
        flags = [
            np.unpackbits(np.frombuffer(p, np.uint8))[: 2 * n]
            for p, n in zip(payloads, bucket_sizes)
        ]
        is_repeated, is_hot = np.concatenate(flags).astype(bool).reshape(-1, 2).T
        representative_text = np.empty(len(keys), np.int64)
        representative_text[inverse] = suffixes.text
        is_repeated[inverse[representative_text[inverse] != suffixes.text]] = True
        parts = suffixes.take((is_repeated & ~is_hot)[inverse]), block.by_window(
            suffixes.take(is_hot[inverse])
        )
        candidates = Suffixes(*map(np.concatenate, zip(*parts)))
        local_spans, runs = block.sorted_runs(candidates, self._bucket(candidates))
        return _to_message_table(
            (block_id, *run)
            for run in [*runs.items(), (-1 - block_id, local_spans.tobytes())]
        )

    def merge_bucket(self, runs: pa.Table) -> pa.Table:
        bucket = runs["bucket"][0].as_py()
        block_ids = runs["block"].to_pylist()
        if bucket < 0:
            return runs
        duplicates = repeated_spans(runs["payload"].to_pylist(), self.window)
        return _to_message_table(
            (block_ids[run], bucket, spans.tobytes()) for run, spans in duplicates
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = TextBlock(docs, self.window)
        duplicates = np.frombuffer(b"".join(responses["payload"].to_pylist()), SPAN)
        starts = duplicates["start"].astype(np.int64)
        spans = np.column_stack(merge_spans(starts, starts + duplicates["length"]))
        spans_by_doc = np.split(spans, np.searchsorted(spans[:, 0], block.starts[1:-1]))
        results = []
        for doc_id, text, offset, doc_spans in zip(
            block.doc_ids, block.texts, block.starts, spans_by_doc
        ):
            removed_spans = list(map(tuple, (doc_spans - offset).tolist()))
            deduped_text = remove_spans(text, removed_spans)
            results.append(
                (
                    doc_id,
                    len(text),
                    len(text) - len(deduped_text),
                    removed_spans,
                    deduped_text,
                )
            )
        return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _to_message_table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(_MESSAGE_SCHEMA)))
