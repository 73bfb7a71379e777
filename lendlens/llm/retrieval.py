"""Exact BM25 search over the unused documents of a corpus."""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, octet_length, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.groups import map_small_groups
from lendlens.llm.kernels.arrays import lengths_to_offsets, record_batch, run_start_mask
from lendlens.llm.kernels.bm25 import ShardIndex, TermStatistics
from lendlens.llm.kernels.tokenizer import release_encoder
from lendlens.sources.scratch import new_scratch_path

# A hit is a row of four integers: the score in SCORE_UNIT, followed by these columns.
HIT_COLUMNS = ("doc_id", "address", "n_tokens")

# An address packs the partition id into the high bits and the row index into this many low bits.
_ROW_BITS = 33
_DOCS_PER_FILE = 4096
# Approximate size of the seed terms broadcast per request, as a multiple of the shard size.
_SHARDS_PER_REQUEST = 4
_RESULTS_PER_BATCH = 128
# Free the resources of completed requests after processing this many bytes of seeds and hits.
_BYTES_PER_RELEASE = 4 << 20
_HITS_SCHEMA = pa.schema({"seed": pa.int64(), "hits": pa.binary()})


class CorpusIndex:
    """An index of ``(doc_id, n_tokens, terms, counts)`` rows, each with a unique ``address``.

    Term bags are stored in the shared scratch directory. Only one bit per document stays in memory.
    """

    def __init__(
        self, term_bags: DataFrame, statistics: TermStatistics, shard_bytes: int
    ):
        spark = term_bags.sparkSession
        path = new_scratch_path(spark, "term-bags")
        addressed_df = term_bags.withColumns(
            {
                "address": monotonically_increasing_id(),
                "term_bytes": octet_length("terms"),
            }
        )
        addressed_df.write.options(maxRecordsPerFile=_DOCS_PER_FILE).parquet(path)
        self.rows = spark.read.schema(addressed_df.schema).parquet(path)
        self._context = spark.sparkContext
        self._shard_bytes = shard_bytes
        self._statistics = self._context.broadcast(statistics)
        sizes = dict(
            self.rows.groupBy(shiftright("address", _ROW_BITS)).count().collect()
        )
        self.unused = _UnusedAddresses(
            [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
        )
        self._spent_bytes = 0

    def search(self, depths: Mapping[int, int]) -> dict[int, np.ndarray]:
        """Return the top ``depths[address]`` unused documents for each seed address.

        Hits are ordered by descending score, then ``doc_id``. Every shard is searched with all
        terms of every seed, and the top hits from each task are merged by seed. Seeds are batched
        into requests of bounded size, regardless of text length.
        """
        requests, n_bytes, hits = defaultdict(dict), 0, {}
        for address, size in (
            self._rows_at(depths).select("address", "term_bytes").collect()
        ):
            request_id = n_bytes // (_SHARDS_PER_REQUEST * self._shard_bytes)
            requests[request_id][address] = depths[address]
            n_bytes += size
        for request in requests.values():
            hits |= self._answer(request)
            if self._spent_bytes >= _BYTES_PER_RELEASE:
                self._release()
        return hits

    def _release(self) -> None:
        """Force garbage collection so Spark frees old query plans, results and shuffle files.

        Otherwise the JVM grows its heap instead of collecting, and Python retains its references.
        """
        gc.collect()
        pa.default_memory_pool().release_unused()
        self._context._jvm.System.gc()
        self._spent_bytes = 0

    def _rows_at(self, addresses: Iterable[int]) -> DataFrame:
        filtered_df = self.rows.where(f"address IN ({', '.join(map(str, addresses))})")
        return filtered_df.coalesce(self._context.defaultParallelism)

    def _answer(self, depths: Mapping[int, int]) -> dict[int, np.ndarray]:
        corpus_df = self.rows.coalesce(self._context.defaultParallelism)
        seeds_df = self._rows_at(depths).select("address", "terms")
        seeds = [
            (address, bytes(terms), depths[address])
            for address, terms in seeds_df.collect()
        ]
        request = self._context.broadcast((seeds, self.unused))
        search = partial(
            _search_partition,
            request=request,
            statistics=self._statistics,
            shard_bytes=self._shard_bytes,
        )
        partials = corpus_df.mapInArrow(search, from_arrow_schema(_HITS_SCHEMA))
        merged = map_small_groups(
            partials, "seed", partial(_merge, depths=depths), _HITS_SCHEMA
        ).collect()
        request.destroy()
        self._spent_bytes += sum(len(row[1]) for row in (*seeds, *merged))
        return {seed: _decode_hits(hits) for seed, hits in merged}


class _UnusedAddresses:
    """A bitmap of unused addresses, initially covering all rows in partitions of the given sizes."""

    def __init__(self, sizes: list[int]):
        self.count = sum(sizes)
        self._starts = lengths_to_offsets(sizes)
        self._bits = np.full(self.count // 8 + 1, 255, np.uint8)

    def _locate(self, addresses: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        indices = self._starts[addresses >> _ROW_BITS] + (
            addresses & ((1 << _ROW_BITS) - 1)
        )
        return indices >> 3, 1 << (indices & 7)

    def holds(self, addresses: np.ndarray) -> np.ndarray:
        byte_index, bit_mask = self._locate(addresses)
        return (self._bits[byte_index] & bit_mask) > 0

    def remove(self, address: int) -> None:
        byte_index, bit_mask = self._locate(address)
        self._bits[byte_index] ^= bit_mask
        self.count -= 1


def _decode_hits(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, 1 + len(HIT_COLUMNS))


def _select_top_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    if len(hits) > 4 * depth:
        hits = hits[hits[:, 0] >= np.partition(hits[:, 0], -depth)[-depth]]
    return hits[np.lexsort((hits[:, 1], -hits[:, 0]))[:depth]]


class _TopHitsBuffer:
    """A buffer of one seed's top ``depth`` hits, sorted and trimmed when it exceeds ``1.5 * depth``."""

    def __init__(self, depth: int):
        self._depth = depth
        self._least = 0.0
        self._hits = _decode_hits(b"")

    def offer(self, scores: np.ndarray, unscored_hits: np.ndarray) -> None:
        (candidates,) = (scores >= self._least).nonzero()
        if len(candidates):
            hits = unscored_hits.take(candidates, axis=0)
            hits[:, 0] = scores[candidates]
            self._hits = np.concatenate((self._hits, hits))
            if 2 * len(self._hits) > 3 * self._depth:
                self._hits = self.best()
                self._least = float(self._hits[-1, 0])

    def best(self) -> np.ndarray:
        return _select_top_hits(self._hits, self._depth)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    request: Broadcast[tuple[list[tuple[int, bytes, int]], _UnusedAddresses]],
    statistics: Broadcast[TermStatistics],
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    release_encoder()
    seeds, unused = request.value
    addresses, query_terms, depths = zip(*seeds)
    buffers = [_TopHitsBuffer(depth) for depth in depths]
    for shard in _iter_unused_shards(batches, unused, shard_bytes):
        _search_shard(shard, statistics.value, query_terms, buffers)
    for chunk in batched(zip(addresses, buffers), _RESULTS_PER_BATCH):
        yield record_batch(
            [(seed, buffer.best().tobytes()) for seed, buffer in chunk], _HITS_SCHEMA
        )


def _iter_unused_shards(
    batches: Iterator[pa.RecordBatch], unused: _UnusedAddresses, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of unused rows, copying only about ``shard_bytes`` of terms at a time."""
    for batch in batches:
        unused_indices = np.flatnonzero(unused.holds(batch["address"].to_numpy()))
        offsets = lengths_to_offsets(batch["term_bytes"].to_numpy()[unused_indices])[
            :-1
        ]
        boundaries = np.flatnonzero(run_start_mask(offsets // shard_bytes)).tolist()
        for start, end in pairwise([*boundaries, len(unused_indices)]):
            yield batch.take(unused_indices[start:end])


def _search_shard(
    shard: pa.RecordBatch,
    statistics: TermStatistics,
    query_terms: Sequence[bytes],
    buffers: Sequence[_TopHitsBuffer],
) -> None:
    index = ShardIndex(
        shard["terms"].to_pylist(), shard["counts"].to_pylist(), statistics
    )
    columns = [shard[name].to_numpy() for name in HIT_COLUMNS]
    unscored_hits = np.column_stack([np.zeros(len(shard), np.int64), *columns])
    for buffer, scores in zip(buffers, index.scores(query_terms)):
        buffer.offer(scores, unscored_hits)


def _merge(
    partials: list[dict], depths: Mapping[int, int]
) -> Iterator[tuple[int, bytes]]:
    seed = partials[0]["seed"]
    hits = _decode_hits(b"".join(row["hits"] for row in partials))
    yield seed, _select_top_hits(hits, depths[seed]).tobytes()
