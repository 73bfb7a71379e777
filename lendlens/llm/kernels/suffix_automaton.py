"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlens.llm.kernels.words import ALPHANUMERIC_UNCASED, Words

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram in any item and tracks which n-grams are match windows.

    An item's windows are its n-grams of length ``window_size_fn(item word count)``.
    """

    def __init__(
        self, items: Sequence[tuple[str, bytes]], window_size_fn: Callable[[int], int]
    ):
        words = Words([text for _, text in items], ALPHANUMERIC_UNCASED)
        self._vocabulary, codes = words.coded()
        self._neighbours = pa.array(np.unique(self._pairs(codes)))
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        sequences = [codes[start:end].tolist() for start, end in pairwise(words.bounds)]
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = self._extend(state, word)
        # Maps state -> n-gram length -> ids of the items that have that n-gram as a window.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for (item_id, _), sequence in zip(items, sequences):
            self._mark_windows(item_id, sequence, window_size_fn(len(sequence)))
        self._shortest = min(
            (window_size_fn(len(seq)) for seq in sequences if seq), default=1
        )
        self._marked_suffix = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            has_windows = link in self._windows
            self._marked_suffix[state] = (
                link if has_windows else self._marked_suffix[link]
            )

    def _pairs(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1].astype(np.int64) << 32 | codes[1:]

    def _add_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self._longest[last] + 1, _ROOT, {})
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` followed by ``word``.

        Clones the transition target if no such state exists yet.
        """
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, item_id: str, sequence: list[int], window: int) -> None:
        state = _ROOT
        for end, word in enumerate(sequence, 1):
            state = self._moves[state][word]
            if end >= window:
                while self._longest[self._link[state]] >= window:
                    state = self._link[state]
                self._windows.setdefault(state, {}).setdefault(window, set()).add(
                    item_id
                )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, set[str]]]:
        """Yield ``(text index, start word, end word, item ids)`` for each window in ``words``."""
        vocabulary, local_codes = words.coded()
        codes = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[local_codes]
        )
        # A match cannot span a bigram that is absent from all items, so most text can be skipped.
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~np.asarray(
            pc.is_in(pa.array(self._pairs(codes)), self._neighbours)
        )
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(
            (np.diff(offsets) >= self._shortest) & (codes[offsets[:-1]] >= 0)
        ):
            text_index = int(np.searchsorted(words.bounds, offsets[i], "right")) - 1
            segment_start = int(offsets[i] - words.bounds[text_index])
            for start, end, item_ids in self._walk(
                codes[offsets[i] : offsets[i + 1]].tolist()
            ):
                yield text_index, segment_start + start, segment_start + end, item_ids

    def _walk(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield matching windows by tracking the longest match ending at each word.

        Every word in ``sequence`` must occur in at least one item.
        """
        state, match_length = _ROOT, 0
        for end, word in enumerate(sequence, 1):
            while word not in self._moves[state]:
                state = self._link[state]
                match_length = self._longest[state]
            suffix = state = self._moves[state][word]
            match_length += 1
            while suffix != _ROOT:
                for length, item_ids in self._windows.get(suffix, {}).items():
                    if length <= match_length:
                        yield end - length, end, item_ids
                suffix = self._marked_suffix[suffix]
