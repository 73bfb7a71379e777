"""Feature extraction for the quality model: text statistics, metadata and hashed bag of words."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from lendlens.llm.kernels.arrays import lengths_to_offsets
from lendlens.llm.kernels.factorization import SparseRows
from lendlens.llm.kernels.words import WHITESPACE_UNCASED, Words

# Each class contributes one statistic, based on the fraction of a text's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_|~",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)

WORD_BITS = 13
METADATA_SLOTS = 1024
N_STATISTICS = len(_BYTE_CLASSES) + 6
# Feature order: statistics, bias term, metadata, words.
N_DENSE = N_STATISTICS + 1
_FIRST_WORD_SLOT = N_DENSE + METADATA_SLOTS
N_FEATURES = _FIRST_WORD_SLOT + (1 << WORD_BITS)


def extract_features(texts: Sequence[bytes], metadata: np.ndarray) -> SparseRows:
    """Return one sparse feature row per text. ``metadata`` holds one row of hashes per text."""
    n = len(texts)
    words = Words(texts, WHITESPACE_UNCASED)
    row, slot, count = words.bag(WORD_BITS)
    term_freq = count / words.counts[row]
    fixed_slots = np.hstack([np.tile(np.arange(N_DENSE), (n, 1)), N_DENSE + metadata])
    fixed_values = np.ones(fixed_slots.shape)
    fixed_values[:, :N_STATISTICS] = _statistics(texts, words.counts, row, term_freq)
    n_distinct = np.bincount(row, minlength=n)
    n_fixed = fixed_slots.shape[1]
    insert_indices = np.repeat(lengths_to_offsets(n_distinct)[:-1], n_fixed)
    return SparseRows(
        lengths_to_offsets(n_distinct + n_fixed),
        np.insert(_FIRST_WORD_SLOT + slot, insert_indices, fixed_slots.ravel()).astype(
            np.int16
        ),
        np.insert(np.sqrt(term_freq), insert_indices, fixed_values.ravel()).astype(
            np.float32
        ),
    )


def statistic_indices(rows: SparseRows) -> np.ndarray:
    """Return the indices of each row's statistics in ``rows.values``."""
    return rows.bounds[:-1, None] + np.arange(N_STATISTICS)


def _statistics(
    texts: Sequence[bytes], n_words: np.ndarray, row: np.ndarray, term_freq: np.ndarray
) -> np.ndarray:
    n = len(texts)
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    lines_by_text = [text.split(b"\n") for text in texts]
    inv_n_words = 1 / np.maximum(n_words, 1)
    repeat_probability = np.maximum(
        np.bincount(row, np.square(term_freq), n) - inv_n_words, 0
    )
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _BYTE_CLASS_MATRIX / n_bytes[:, None]),
            np.log1p(n_words),
            np.log1p(n_bytes * inv_n_words),
            np.bincount(row, minlength=n) * inv_n_words,
            np.sqrt(repeat_probability),
            [len(set(lines)) / len(lines) for lines in lines_by_text],
            np.log1p([max(map(len, lines)) for lines in lines_by_text]),
        ]
    )
