"""Encode text with a ``tokenizers`` file, caching the token ids of frequent words per process."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh32_hexdigest

from lendlens.llm.kernels.arrays import lengths_to_offsets, expand_ranges
from lendlens.llm.kernels.words import WHITESPACE_CASED, Words

DEFAULT_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# The word cache has 2 ** SLOT_BITS slots and uses 24 bytes per slot.
SLOT_BITS = 22

_SLOT = np.dtype([("hash", "u8"), ("start", "u4"), ("length", "u4")])
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]{0,8})")
# The plain-word fast path is enabled only if it matches the full tokenizer on these words.
_PROBE_WORDS = ("the", "McQueen,", "Ärgerß!?", "SÍàÿ).")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_BYTE_TO_UNICODE = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``. It must exist at that path on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_version(path: str) -> str:
    """Return the file stem plus a content hash, so editing the file changes the version."""
    return f"{Path(path).stem}@{xxh32_hexdigest(Path(path).read_bytes())}"


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    A vocabulary with an end-of-word suffix drops whitespace, so a word's token ids do not depend
    on context. In that case they are cached in a fixed-size table keyed by the word's 64-bit hash.
    """

    def __init__(self, path: str, slot_bits: int = SLOT_BITS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = bool(getattr(self._model, "end_of_word_suffix", None))
        self._encode_punctuation = lru_cache(4096)(self._encode_text)
        use_fast_path = all(
            self._encode_plain_word(word) == self._encode_text(word)
            for word in _PROBE_WORDS
        )
        self._encode_word = (
            self._encode_plain_word if use_fast_path else self._encode_text
        )
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(1 << slot_bits, _SLOT)
        self._ids = np.empty(2 << slot_bits, ID_TYPE)
        self._n_ids = 0

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if not self._by_word:
            return [
                np.array(self._encode_text(t.decode(errors="replace")), ID_TYPE)
                for t in texts
            ]
        if 8 * self._n_ids > 7 * len(self._ids):
            self._slots[:], self._n_ids = 0, 0
        words = Words(texts, WHITESPACE_CASED)
        hashes = words.hashes()
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        if len(new_hashes):
            entries[misses] = self._learn(new_hashes, words.spelled(misses[first]))[
                inverse
            ]
        ids = self._ids[expand_ranges(entries["start"], entries["length"])]
        return [
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(entries["length"])[words.bounds]
            )
        ]

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, lengths = [], []
        for word in words:
            word_token_ids = self._encode_word(word.decode(errors="replace"))
            ids += word_token_ids
            lengths.append(len(word_token_ids))
        entries = np.empty(len(words), _SLOT)
        entries["hash"], entries["length"] = hashes, lengths
        entries["start"] = self._n_ids + lengths_to_offsets(entries["length"])[:-1]
        end = self._n_ids + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._n_ids : end], self._n_ids = ids, end
        self._slots[self._slot_of(hashes)] = entries
        return entries

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_plain_word(self, word: str) -> list[int]:
        """Encode Latin letters directly with the model.

        This skips the tokenizer's preprocessing, which costs twice as much as the model itself.
        """
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode_text(word)
        letters, punctuation = match[1].lower(), match[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        ids = [token.id for token in self._model.tokenize(letters)]
        return ids + self._encode_punctuation(punctuation) if punctuation else ids


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def release_encoder() -> None:
    """Free the encoder cached in this process by an earlier task, if any."""
    if load_encoder.cache_info().currsize:
        load_encoder.cache_clear()
        # An encoder references its own bound methods, so only cyclic garbage collection frees it.
        gc.collect()
