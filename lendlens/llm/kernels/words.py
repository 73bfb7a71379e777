"""Vectorised word tokenisation of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lendlens.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    parent_indices,
)

_BYTES = bytes(range(256))
_SPACE = ord(" ")


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps each separator to a space."""
    table = _BYTES.lower() if fold_case else _BYTES
    return bytes(_SPACE if byte in separators else byte for byte in table)


# Split on whitespace, either preserving case or lowercasing A-Z.
WHITESPACE_CASED = _build_translation_table(b" \t\n\r", fold_case=False)
WHITESPACE_UNCASED = _build_translation_table(b" \t\n\v\f\r", fold_case=True)
# Match runs of ASCII letters, digits and non-ASCII bytes, lowercasing A-Z.
ALPHANUMERIC_UNCASED = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

# Indexed by word length (up to 8): masks a 64-bit load at the word's start to the word's own bytes.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """The words of a batch of texts, in order. Text ``i`` starts at word index ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self._ends = boundaries[1::2] + 1
        self._text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def spelled(self, word_indices: np.ndarray) -> list[bytes]:
        spans = zip(
            self._starts[word_indices].tolist(), self._ends[word_indices].tolist()
        )
        return [self._joined[start:end] for start, end in spans]

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = lengths_to_offsets(self._ends - self._starts)
        word_bytes = self._joined.translate(None, b" ")
        encoded = to_binary_array(offsets, word_bytes).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Two 64-bit loads cover words of up to 16 bytes."""
        uint64_view = np.ndarray(len(self._joined) - 7, "<u8", self._joined, strides=1)
        lengths = self._ends - self._starts
        prefixes = uint64_view[self._starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(prefixes) + lengths.view(np.uint64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        over_16_bytes = np.flatnonzero(lengths > 16)
        hashes[over_8_bytes] = (
            mix64(hashes[over_8_bytes]) ^ uint64_view[self._ends[over_8_bytes] - 8]
        )
        hashes[over_16_bytes] = np.fromiter(
            map(xxh3_64_intdigest, self.spelled(over_16_bytes)), np.uint64
        )
        return mix64(hashes)

    def bag(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash words into ``2 ** bits`` slots and return sorted ``(text, slot, count)`` arrays."""
        slots = (self.hashes() >> np.uint64(64 - bits)).view(np.int64)
        packed_keys, counts = np.unique(
            parent_indices(self.bounds) << bits | slots, return_counts=True
        )
        return packed_keys >> bits, packed_keys & ((1 << bits) - 1), counts

    def byte_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte offsets of words ``[start_word, end_word)`` within the given text."""
        word_offset = self.bounds[text_index]
        text_start = self._text_starts[text_index]
        return (
            self._starts[word_offset + start_word] - text_start,
            self._ends[word_offset + end_word - 1] - text_start,
        )
