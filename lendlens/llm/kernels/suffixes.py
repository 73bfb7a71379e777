"""Find duplicate substrings by building and merging sorted runs of sampled suffixes.

A window is a substring of the minimum length that counts as a duplicate. Its anchor is the position
of its minimiser: the k-gram (the head) with the lowest hash. This depends only on the window's
bytes, so equal windows have the same head at the same offset, and only suffixes at anchors need
sorting. Each suffix also stores the left context covered by its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from lendlens.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    parent_indices,
    expand_ranges,
    run_start_mask,
)
from lendlens.llm.kernels.loser_tree import merge_runs

MAX_WINDOW = 255
SPAN = np.dtype([("start", "<u4"), ("length", "<u2")])

# Per-suffix metadata stored in a run alongside the tail and left context bytes.
_HEADER = np.dtype(
    [
        ("shared", "u1"),
        ("right", "u1"),
        ("left", "u1"),
        ("anchor", "<u4"),
        ("doc_id", "<i8"),
    ]
)
_POSITION_MASK = np.uint64(0xFFFF)
_WINDOWS_PER_BATCH = 1 << 15
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


class Suffixes(NamedTuple):
    """Sampled suffixes, each starting at ``anchor`` and covering windows ``first`` to ``last``."""

    head_hash: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray

    def take(self, selection: np.ndarray) -> Suffixes:
        return Suffixes(*(column[selection] for column in self))


class TextBlock:
    """Texts concatenated in id order, with a separator byte so spans never merge across texts."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by("doc_id")
        self.window = window
        self.doc_ids = docs["doc_id"].to_numpy()
        self.texts: list[bytes] = docs["text"].to_pylist()
        self.starts = window + lengths_to_offsets(
            [len(text) + 1 for text in self.texts]
        )
        padding = bytes(window)
        self._bytes = np.frombuffer(
            b"\0".join([padding[1:], *self.texts, padding]), np.uint8
        )

    def suffixes(self) -> Suffixes:
        """Return the sampled suffixes. Every window of every text maps to exactly one suffix."""
        n_windows = len(self._bytes) - self.window + 1
        batches = map(self._anchors_from, range(0, n_windows, _WINDOWS_PER_BATCH))
        head_hash, anchor, first = map(np.concatenate, zip(*batches))
        text_index = np.searchsorted(self.starts[1:-1], anchor, "right")
        last = (
            np.minimum(
                np.append(first[1:], n_windows),
                self.starts[text_index + 1] - self.window,
            )
            - 1
        )
        first = np.maximum(first, self.starts[text_index])
        return Suffixes(mix64(head_hash), anchor, first, last, text_index).take(
            first <= last
        )

    def _anchors_from(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def combine_hashes(
            left: np.ndarray, right: np.ndarray, step: int
        ) -> np.ndarray:
            return left * np.uint64(pow(HASH_MULTIPLIER, step, 2**64)) + right

        max_left = max_left_offset(self.window)
        chunk = self._bytes[start : start + _WINDOWS_PER_BATCH + self.window - 1]
        hashes = _sliding_reduce(
            chunk * np.uint64(HASH_MULTIPLIER), self.window - max_left, combine_hashes
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_reduce(
            packed_keys, max_left + 1, lambda a, b, _: np.minimum(a, b)
        )
        first = np.flatnonzero(run_start_mask(min_keys))
        anchor = (min_keys[first] & _POSITION_MASK).astype(np.int64)
        return hashes[anchor], start + anchor, start + first

    def by_window(self, suffixes: Suffixes) -> Suffixes:
        """Expand to one suffix per window, anchored at its start with the whole window as head."""
        counts = suffixes.last - suffixes.first + 1
        starts = expand_ranges(suffixes.first, counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.window):
            hashes = (hashes + self._bytes[starts + offset]) * np.uint64(
                HASH_MULTIPLIER
            )
        return Suffixes(
            mix64(hashes), starts, starts, starts, np.repeat(suffixes.text, counts)
        )

    def sorted_runs(
        self, suffixes: Suffixes, bucket: np.ndarray
    ) -> tuple[np.ndarray, dict[int, bytes]]:
        """Deduplicate suffixes within the block and build a sorted run per bucket from the rest.

        Returns the spans that duplicate an earlier text in this block, and the runs by bucket.
        """
        max_left = max_left_offset(self.window)
        headers = np.zeros(len(bucket), _HEADER)
        headers["right"] = suffixes.last + self.window - suffixes.anchor
        headers["left"] = suffixes.anchor - suffixes.first
        headers["anchor"], headers["doc_id"] = (
            suffixes.anchor,
            self.doc_ids[suffixes.text],
        )
        context = sliding_window_view(self._bytes, max_left + self.window)[
            suffixes.anchor - max_left
        ]
        right = context[:, max_left:] * _length_mask(headers["right"], self.window)
        left = context[:, :max_left] * _length_mask(headers["left"], max_left)[:, ::-1]
        key_columns = [
            _to_big_endian_bytes(bucket),
            right,
            headers["right"],
            left,
            headers["left"],
        ]
        sort_keys = np.column_stack([*key_columns, _to_big_endian_bytes(suffixes.text)])
        order = np.argsort(_to_byte_strings(sort_keys))

        is_start = run_start_mask(_to_byte_strings(sort_keys[order, :-4]))
        is_duplicate = (
            suffixes.text[order]
            > suffixes.text[order[is_start]][np.cumsum(is_start) - 1]
        )
        duplicates = suffixes.take(order[is_duplicate])
        order = order[~is_duplicate]
        headers, right, left, bucket = (
            headers[order],
            right[order],
            left[order],
            bucket[order],
        )
        bucket_starts = np.flatnonzero(run_start_mask(bucket))
        headers["shared"] = _common_prefix_lengths(right, headers["right"])
        headers["shared"][bucket_starts] = 0
        tail_mask = _length_mask(headers["right"], self.window) & ~_length_mask(
            headers["shared"], self.window
        )
        left_mask = _length_mask(headers["left"], max_left)[:, ::-1]
        runs = {
            int(bucket[a]): _serialize_run(
                headers[a:b], right[a:b][tail_mask[a:b]], left[a:b][left_mask[a:b]]
            )
            for a, b in pairwise([*bucket_starts, len(bucket)])
        }
        return _build_spans(duplicates.first, duplicates.last + self.window), runs


def max_left_offset(window: int) -> int:
    """Return the maximum offset of an anchor within its window, leaving room for a full head."""
    return window // 2


def repeated_spans(
    runs: Sequence[bytes], window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge a bucket's runs and yield ``(run index, spans)`` for duplicate windows.

    A window is a duplicate if it also occurs in a document with a smaller ``doc_id``.
    """
    unpacked = list(zip(*map(_deserialize_run, runs)))
    run_offsets = lengths_to_offsets([len(run_headers) for run_headers in unpacked[0]])
    headers, tails, left_bytes = map(np.concatenate, unpacked)
    strings = to_binary_array(
        lengths_to_offsets(headers["right"] - headers["shared"]), tails
    )
    order, lcps = merge_runs(
        run_offsets, headers["shared"].tolist(), strings.to_numpy(False)
    )

    max_left = max_left_offset(window)
    left = np.zeros((len(headers), max_left), np.uint8)
    left[_length_mask(headers["left"], max_left)[:, ::-1]] = left_bytes
    is_duplicate = np.zeros((len(headers), max_left + 3), bool)
    is_duplicate[order, 1:-1] = _find_repeated_windows(
        headers[order], lcps, left[order, ::-1], window
    )
    suffix, offset = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
    anchor = headers["anchor"][suffix[::2]]
    spans = _build_spans(anchor - offset[1::2] + 1, anchor - offset[::2] + window)
    span_offsets = np.searchsorted(
        parent_indices(run_offsets)[suffix[::2]], np.arange(len(run_offsets))
    )
    return (
        (run, spans[a:b]) for run, (a, b) in enumerate(pairwise(span_offsets)) if a < b
    )


def _find_repeated_windows(
    headers: np.ndarray, lcps: np.ndarray, reversed_left: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of windows found in an earlier text, indexed by sorted suffix and left offset.

    Two windows starting ``offset`` bytes before their suffixes are equal if the suffixes share
    ``window - offset`` bytes and their left contexts share ``offset`` bytes. Each condition
    corresponds to a contiguous range in a sort order.
    """
    n, max_left = reversed_left.shape
    left_order = np.argsort(
        _to_byte_strings(np.column_stack([reversed_left, headers["left"]]))
    )
    left_lcps = _common_prefix_lengths(
        reversed_left[left_order], headers["left"][left_order]
    )
    left_rank = np.argsort(left_order)
    is_duplicate = np.zeros((n, max_left + 1), bool)
    for offset in range(max_left + 1):
        rows = np.flatnonzero(
            (headers["left"] >= offset) & (headers["right"] >= window - offset)
        )
        right_group = np.cumsum(lcps < window - offset)[rows]
        group_keys = (
            right_group * (n + 1) + np.cumsum(left_lcps < offset)[left_rank[rows]]
        )
        order = np.argsort(group_keys)
        rows = rows[order]
        is_start = run_start_mask(group_keys[order])
        doc_ids = headers["doc_id"][rows]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))
        is_duplicate[rows, offset] = doc_ids > min_doc_ids[np.cumsum(is_start) - 1]
    return is_duplicate


def _serialize_run(
    headers: np.ndarray, tails: np.ndarray, left_bytes: np.ndarray
) -> bytes:
    """Encode a run, byte-shuffling headers and separating them from text for better compression."""
    header_bytes = _COMPRESSOR.compress(
        headers.view(np.uint8).reshape(len(headers), -1).T.tobytes()
    )
    payload = _COMPRESSOR.compress(tails.tobytes() + left_bytes.tobytes())
    return len(header_bytes).to_bytes(4) + header_bytes + payload


def _deserialize_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    payload_start = 4 + int.from_bytes(run[:4])
    parts = map(_DECOMPRESSOR.decompress, (run[4:payload_start], run[payload_start:]))
    header_bytes, payload = (np.frombuffer(part, np.uint8) for part in parts)
    headers = np.frombuffer(
        header_bytes.reshape(_HEADER.itemsize, -1).T.tobytes(), _HEADER
    )
    n_tail_bytes = len(payload) - int(headers["left"].sum())
    return headers, payload[:n_tail_bytes], payload[n_tail_bytes:]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) < lengths[:, None]


def _to_big_endian_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype(">u4").view(np.uint8).reshape(-1, 4)


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix with the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return np.minimum(differs.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1)))


def _build_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), SPAN)
    spans["start"], spans["length"] = starts, ends - starts
    return spans
