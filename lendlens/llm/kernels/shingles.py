"""Shingling, MinHash signatures and near-duplicate detection between two blocks of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from lendlens.llm.kernels.arrays import lengths_to_offsets, run_start_mask
from lendlens.llm.kernels.words import WHITESPACE_UNCASED, Words

# Signatures store each MinHash value truncated to this type.
MINHASH_TYPE = np.dtype("<u2")

# Reject a pair on its signatures only if their match count is this many standard deviations
# below the count expected at the similarity threshold.
_SIGNATURE_MARGIN = 5.5


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH matcher for texts with a shingle Jaccard similarity of at least ``percent``%.

    A pair with similarity s is compared with probability ``1 - (1 - s ** band_size) ** bands``.
    With the defaults, the false negative rate at the threshold is about one in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive and percent within (0, 100]")

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_size

    @cached_property
    def _word_weights(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**64, size=self.shingle_words, dtype=np.uint64) | 1

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed + 1)
        return rng.integers(2**32, size=(self.n_minima, 2), dtype=np.uint32)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than ``shingle_words`` produces one shingle; a blank text produces none.
        """
        words = Words(texts, WHITESPACE_UNCASED)
        word_hashes, sets = words.hashes(), []
        for start, end in pairwise(words.bounds.tolist()):
            hashes = word_hashes[start:end]
            if len(hashes):
                hashes = np.sort(
                    np.correlate(hashes, self._word_weights[: len(hashes)])
                )
            sets.append(hashes[run_start_mask(hashes)])
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature, using hashes ``(a x + b) mod 2 ** 32``, a odd."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        keys = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        hashed = np.empty_like(keys)
        minima = np.empty((self.n_minima, len(starts)), np.uint32)
        for minima_row, (a, b) in zip(minima, self._hash_functions):
            np.multiply(keys, a | 1, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, starts, out=minima_row)
        signatures = np.zeros((len(sets), self.n_minima), MINHASH_TYPE)
        signatures[sizes > 0] = minima.T
        return signatures

    def screen(self, tile: list[dict]) -> Iterator[tuple]:
        """Find candidate near-duplicate pairs in a tile by comparing MinHash signatures.

        Pairs with the same ``label`` are already connected and are skipped. A pair is considered
        only in its first matching band, unless the band index is negative.
        Yields ``(tile, doc_id, label, partners)`` for each document in a candidate pair.
        """
        ids, labels, sizes, on_left, on_right = (
            np.array([doc[name] for doc in tile])
            for name in ("doc_id", "label", "n_shingles", "on_left", "on_right")
        )
        signatures = np.frombuffer(
            b"".join(doc["signature"] for doc in tile), MINHASH_TYPE
        )
        signatures = signatures.reshape(len(tile), self.bands, self.band_size)
        threshold = self.percent / 100
        expected = self.n_minima * threshold
        min_matches = expected - _SIGNATURE_MARGIN * math.sqrt(
            expected * (1 - threshold)
        )
        candidates = {}
        is_candidate = np.zeros(len(tile), bool)
        for row in np.flatnonzero(on_left):
            other_rows = np.flatnonzero(
                on_right
                & (~on_left | (ids > ids[row]))
                & (labels != labels[row])
                & (100 * sizes >= self.percent * sizes[row])
                & (100 * sizes[row] >= self.percent * sizes)
            )
            matches = signatures[other_rows] == signatures[row]
            is_close = matches.sum(axis=(1, 2)) >= min_matches
            other_rows = other_rows[is_close]
            band = tile[row]["band"]
            if band >= 0:
                other_rows = other_rows[
                    matches[is_close].all(axis=2).argmax(axis=1) == band
                ]
            if len(other_rows):
                candidates[row] = ids[other_rows]
                is_candidate[row] = is_candidate[other_rows] = True
        for row in np.flatnonzero(is_candidate):
            yield tile[row]["tile"], ids[row], labels[row], candidates.get(row, [])

    def confirm(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Verify candidate pairs using exact Jaccard similarity.

        Yields a minimal set of edges connecting the labels of matching documents.
        """
        sets = self.shingle_sets([doc["text"] for doc in tile])
        docs_by_id = {
            doc["doc_id"]: (doc["label"], shingles) for doc, shingles in zip(tile, sets)
        }
        parents = {doc["label"]: doc["label"] for doc in tile}

        def find_root(label: int) -> int:
            while parents[label] != label:
                parents[label] = label = parents[parents[label]]
            return label

        for doc, shingles in zip(tile, sets):
            for label, other_shingles in map(docs_by_id.__getitem__, doc["partners"]):
                low, high = sorted((find_root(doc["label"]), find_root(label)))
                if low != high and self._similar(shingles, other_shingles):
                    parents[high] = low
        return (
            (label, find_root(label)) for label in parents if parents[label] != label
        )

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            a.take(np.searchsorted(a, b), mode="clip") == b
        )
        return 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )
