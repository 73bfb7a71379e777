"""BM25 over hashed terms, with corpus-wide statistics and an inverted index per shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np

from lendlens.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_start_mask,
)
from lendlens.llm.kernels.words import ALPHANUMERIC_UNCASED, Words

TERM_BITS = 20
N_TERMS = 1 << TERM_BITS
BAG_TYPE = np.dtype("<u4")

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

# Weights are quantised to multiples of this unit so scores do not depend on summation order.
SCORE_UNIT = 2.0**-32

# Minimum count and fraction of a shard's documents that must contain a term to store it densely.
_DENSE_TEXTS, _DENSE_SHARE = 32, 0.08

# Score 2 ** _SEED_BITS seed queries per batch, reading roughly this many postings at a time.
_SEED_BITS = 7
_POSTINGS_PER_BATCH = 1 << 14


def build_term_bags(texts: Sequence[bytes]) -> list[tuple[bytes, bytes]]:
    """Return each text's distinct terms and their counts, both packed as ``BAG_TYPE``."""
    doc, term, count = Words(texts, ALPHANUMERIC_UNCASED).bag(TERM_BITS)
    term, count = term.astype(BAG_TYPE), count.astype(BAG_TYPE)
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1))
    return [(term[a:b].tobytes(), count[a:b].tobytes()) for a, b in pairwise(offsets)]


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide statistics. ``docs_with_term`` has ``N_TERMS`` entries for any corpus size."""

    docs_with_term: np.ndarray
    n_docs: int
    n_words: int

    def weigh(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Return BM25 weights in ``SCORE_UNIT``, given all postings for a set of documents."""
        doc_freq = self.docs_with_term[term]
        doc_lengths = np.bincount(doc, count)
        idf = np.log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * doc_lengths * (self.n_docs / max(self.n_words, 1))
        )
        return np.rint(idf * count * (K1 + 1) / (count + length_norm[doc]) / SCORE_UNIT)


class ShardIndex:
    """BM25 index for one shard: a dense matrix for frequent terms and postings for the rest."""

    def __init__(
        self,
        terms: Sequence[bytes],
        counts: Sequence[bytes],
        statistics: TermStatistics,
    ):
        doc, term = _flatten_bags(terms)
        weight = statistics.weigh(doc, term, np.frombuffer(b"".join(counts), BAG_TYPE))
        doc_freq = np.bincount(term)
        vocab = np.flatnonzero(doc_freq)
        doc_freq = doc_freq[vocab]
        is_dense = doc_freq >= max(_DENSE_TEXTS, _DENSE_SHARE * len(terms))
        n_dense = np.count_nonzero(is_dense)
        # Slots below n_dense are matrix rows; the rest are posting lists. Absent terms map to -1.
        self._slots = np.full(N_TERMS, -1, np.int32)
        self._slots[np.concatenate((vocab[is_dense], vocab[~is_dense]))] = np.arange(
            len(vocab)
        )
        self._bounds = lengths_to_offsets(doc_freq[~is_dense])
        slot = self._slots.take(term)
        dense = np.flatnonzero(slot < n_dense)
        sparse = np.flatnonzero(slot >= n_dense)
        self._matrix = np.zeros((n_dense, len(terms)))
        self._matrix[slot[dense], doc[dense]] = weight[dense]
        by_term = sparse[np.argsort(slot[sparse])]
        self._texts = doc[by_term].astype(np.int32)
        self._weights = weight[by_term]

    def scores(self, queries: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield all document scores, in ``SCORE_UNIT``, for each seed query's terms."""
        n_dense = len(self._matrix)
        for batch in batched(queries, 1 << _SEED_BITS):
            query, term = _flatten_bags(batch)
            # Sort by term so each query batch reads the index in one sequential pass.
            keys = np.sort(term << _SEED_BITS | query.astype(BAG_TYPE))
            query = keys & ((1 << _SEED_BITS) - 1)
            slot = self._slots.take(keys >> _SEED_BITS)
            dense = np.flatnonzero((slot >= 0) & (slot < n_dense))
            query_matrix = np.zeros((len(batch), n_dense))
            query_matrix[query[dense], slot[dense]] = 1
            scores = query_matrix @ self._matrix
            sparse = np.flatnonzero(slot >= n_dense)
            self._add_postings(scores, query[sparse], slot[sparse] - n_dense)
            yield from scores

    def _add_postings(
        self, scores: np.ndarray, query: np.ndarray, term: np.ndarray
    ) -> None:
        """Add sparse term weights to each query's scores. ``term`` holds posting list indices."""
        starts = self._bounds.take(term)
        lengths = self._bounds.take(term + 1) - starts
        row_offsets = query.astype(np.int64) * scores.shape[1]
        flat_scores = scores.reshape(-1)
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // _POSTINGS_PER_BATCH)
        ).tolist()
        for a, b in pairwise([*batch_starts, len(term)]):
            postings = expand_ranges(starts[a:b], lengths[a:b])
            flat_indices = np.repeat(row_offsets[a:b], lengths[a:b])
            flat_indices += self._texts.take(postings)
            np.add.at(flat_scores, flat_indices, self._weights.take(postings))


def _flatten_bags(bags: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten term bags into parallel arrays of bag indices and term ids."""
    offsets = lengths_to_offsets([len(bag) // BAG_TYPE.itemsize for bag in bags])
    return parent_indices(offsets), np.frombuffer(b"".join(bags), BAG_TYPE)
