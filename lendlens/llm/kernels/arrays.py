"""Helpers for ragged data in flat arrays: item ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

# Process texts in chunks of roughly this size to limit each task's temporary arrays.
CHUNK_BYTES = 1 << 19

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values ^ values >> np.uint64(32)
    values *= np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(29)
    return values


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def remove_spans[Text: (str, bytes)](text: Text, spans: list[tuple[int, int]]) -> Text:
    """Return the text with the given spans removed. Spans must be sorted and disjoint."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return text[:0].join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def text_chunks(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, texts)`` chunks of roughly ``n_bytes`` without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(offsets // n_bytes)).tolist()
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()
