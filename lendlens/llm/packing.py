"""Pack related documents into the same training sequences.

Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. The document that overflows is split and seeds the next sequence. A chain
of such sequences is called a lane. Many lanes are built together, so one pass over the index
serves a batch of seeds. Once all documents are placed, the lanes' partial sequences are
concatenated, so only the final sequence needs padding. The texts are shuffled once, to join them
with their placements.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.kernels.arrays import lengths_to_offsets, record_batch, text_chunks
from lendlens.llm.kernels.bm25 import (
    N_TERMS,
    SCORE_UNIT,
    TERM_BITS,
    TermStatistics,
    build_term_bags,
)
from lendlens.llm.kernels.tokenizer import ID_TYPE, load_encoder
from lendlens.llm.kernels.words import ALPHANUMERIC_UNCASED, Words
from lendlens.llm.retrieval import HIT_COLUMNS, CorpusIndex
from lendlens.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
SHARD_BYTES = 2 << 20
LANE_BYTES = 128 << 10

# Limits for one pass over the index. A seed that exhausts its hits fetches more in a later pass.
_MAX_LANES = 4096
_HITS_PER_PASS = 1 << 19
_MIN_SEARCH_DEPTH = 64

# Placements use far more memory as tuples than in Arrow, so only one batch is buffered as tuples.
_PLACEMENTS_PER_BATCH = 2048
_BATCHES_PER_WRITE = 16

_ROW_BYTES = 16
_TERM_BAG_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "terms": pa.binary(),
        "counts": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lane": pa.int64(),
        "position": pa.int64(),
        "seed_id": pa.int64(),
        "bm25": pa.float64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "seed_id": pa.int64(),
        "bm25": pa.float64(),
        "token_ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    shard_bytes: int = SHARD_BYTES,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document segment.

    A document's tokens end with the EOS token ``end_id``, and each belongs to exactly one segment.
    A segment covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``,
    and is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` stores them as
    little-endian uint32 values. ``seed_id`` is the query document that retrieved this one with
    score ``bm25``; both are null for a lane's first document. Ties go to the smallest ``doc_id``.

    Every seed is scored against every unused document, so runtime is quadratic in corpus size.
    ``shard_bytes`` sets how much of the index a task loads at once and does not affect the
    result. One lane is created per ``lane_bytes`` of text, up to 4,096.

    Null or empty text produces only the EOS token, long text spans as many sequences as needed,
    and other columns are ignored. Null and duplicate ids are handled as in ``deduplicate_by_key``.
    Empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    spark = docs.sparkSession
    texts = deduplicate_texts_by_id(docs)
    statistics, corpus_bytes = _compute_term_statistics(texts)
    if not statistics.n_docs:
        return spark.createDataFrame([], from_arrow_schema(_SEGMENT_SCHEMA))
    build_index_batches = partial(_build_index_batches, tokenizer_file=tokenizer_file)
    term_bags = texts.mapInArrow(
        build_index_batches, from_arrow_schema(_TERM_BAG_SCHEMA)
    )
    index = CorpusIndex(term_bags, statistics, shard_bytes)
    lanes = _init_lanes(index, min(math.ceil(corpus_bytes / lane_bytes), _MAX_LANES))
    placements_path = new_scratch_path(spark, "places")
    for table in _batch_placements(_generate_placements(index, lanes, sequence_tokens)):
        spark.createDataFrame(table).write.parquet(placements_path, mode="append")
    split_into_segments = partial(
        _split_into_segments,
        lane_tokens=np.array([lane.placed for lane in lanes]),
        tokenizer_file=tokenizer_file,
        window=sequence_tokens,
        end_id=end_id,
    )
    texts_with_placements = texts.join(
        spark.read.parquet(placements_path).hint("shuffle_hash"), "doc_id"
    )
    return texts_with_placements.mapInArrow(
        split_into_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _compute_term_statistics(texts: DataFrame) -> tuple[TermStatistics, int]:
    """Return term statistics and corpus size in bytes. Tasks emit at most one row per hashed term."""
    n_counters = N_TERMS + 3

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.int64)
        for batch in batches:
            for _, chunk in text_chunks(batch["text"]):
                words = Words(chunk, ALPHANUMERIC_UNCASED)
                np.add.at(counters, words.bag(TERM_BITS)[1], 1)
                counters[N_TERMS:] += len(chunk), words.bounds[-1], sum(map(len, chunk))
        nonzero_indices = np.flatnonzero(counters)
        yield pa.record_batch(
            {"counter": nonzero_indices, "n": counters[nonzero_indices]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "counter bigint, n bigint"
    )
    totals = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(n_counters, np.int64)
    for batch in totals.to_batches():
        counters[batch["counter"].to_numpy()] = batch["n"].to_numpy()
    n_docs, n_words, n_bytes = counters[N_TERMS:].tolist()
    return (
        TermStatistics(counters[:N_TERMS], n_docs, n_words),
        n_bytes + _ROW_BYTES * n_docs,
    )


def _build_index_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count (including the EOS token) and term bag."""
    encoder = load_encoder(tokenizer_file)
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            docs = zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder.encode(texts),
                build_term_bags(texts),
            )
            yield record_batch(
                [(doc_id, len(token_ids) + 1, *bag) for doc_id, token_ids, bag in docs],
                _TERM_BAG_SCHEMA,
            )


@dataclass
class _Lane:
    """A chain of sequences with ``placed`` tokens so far. Its next search requests ``depth`` hits."""

    number: int
    seed_id: int
    seed_address: int
    placed: int
    depth: int = _MIN_SEARCH_DEPTH

    def fill(
        self, hits: np.ndarray, index: CorpusIndex, window: int
    ) -> Iterator[tuple]:
        """Yield placements for the top hits not yet used by another lane, until the sequence is full."""
        sequence_end = (self.placed // window + 1) * window
        for rank in np.flatnonzero(index.unused.holds(hits[:, 2])).tolist():
            score, doc_id, address, n_tokens = hits[rank].tolist()
            index.unused.remove(address)
            yield doc_id, self.number, self.placed, self.seed_id, score * SCORE_UNIT
            self.placed += n_tokens
            if self.placed >= sequence_end:
                self.seed_id, self.seed_address = doc_id, address
                self.depth = min(max(2 * rank, _MIN_SEARCH_DEPTH), _HITS_PER_PASS)
                return
        self.depth = min(4 * self.depth, _HITS_PER_PASS)


def _init_lanes(index: CorpusIndex, n_lanes: int) -> list[_Lane]:
    seed_rows = (
        index.rows.select(*HIT_COLUMNS)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(n_lanes)
    )
    return [_Lane(lane_id, *row) for lane_id, row in enumerate(seed_rows)]


def _generate_placements(
    index: CorpusIndex, lanes: Sequence[_Lane], window: int
) -> Iterator[tuple]:
    """Yield one ``_PLACEMENT_SCHEMA`` row per document, filling the lanes' sequences round-robin."""
    for lane in lanes:
        index.unused.remove(lane.seed_address)
        yield lane.seed_id, lane.number, 0, None, None
    lane_queue = deque(lanes)
    while index.unused.count:
        active_lanes, hit_budget = [], _HITS_PER_PASS
        while lane_queue and lane_queue[0].depth <= hit_budget:
            hit_budget -= lane_queue[0].depth
            active_lanes.append(lane_queue.popleft())
        hits = index.search({lane.seed_address: lane.depth for lane in active_lanes})
        for lane in active_lanes:
            yield from lane.fill(hits.pop(lane.seed_address), index, window)
        lane_queue.extend(active_lanes)


def _batch_placements(placements: Iterator[tuple]) -> Iterator[pa.Table]:
    batches = (
        record_batch(rows, _PLACEMENT_SCHEMA)
        for rows in batched(placements, _PLACEMENTS_PER_BATCH)
    )
    return map(pa.Table.from_batches, batched(batches, _BATCHES_PER_WRITE))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch],
    lane_tokens: np.ndarray,
    tokenizer_file: str,
    window: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Split each document's tokens into segments at sequence boundaries.

    Full sequences are numbered lane by lane, followed by the lanes' concatenated remainders.
    """
    encoder = load_encoder(tokenizer_file)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize
    full_sequence_tokens = (lane_tokens // window * window).tolist()
    lane_offsets = lengths_to_offsets(full_sequence_tokens).tolist()
    remainder_offsets = (
        lane_offsets[-1]
        + lengths_to_offsets(lane_tokens % window)[:-1]
        - full_sequence_tokens
    ).tolist()
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            placements = zip(
                *(
                    batch[name][row_slice].to_pylist()
                    for name in _PLACEMENT_SCHEMA.names
                )
            )
            segments = []
            for (doc_id, lane, position, *seed_and_score), token_ids in zip(
                placements, encoder.encode(texts)
            ):
                encoded = token_ids.tobytes() + eos_bytes
                doc_tokens = len(token_ids) + 1
                start = 0
                while start < doc_tokens:
                    base_offsets = (
                        lane_offsets
                        if position + start < full_sequence_tokens[lane]
                        else remainder_offsets
                    )
                    sequence_id, offset = divmod(
                        base_offsets[lane] + position + start, window
                    )
                    length = min(doc_tokens - start, window - offset)
                    segment_bytes = encoded[
                        start * bytes_per_token : (start + length) * bytes_per_token
                    ]
                    segments.append(
                        (
                            doc_id,
                            start,
                            length,
                            doc_tokens,
                            sequence_id,
                            offset,
                            *seed_and_score,
                            segment_bytes,
                        )
                    )
                    start += length
            yield record_batch(segments, _SEGMENT_SCHEMA)
