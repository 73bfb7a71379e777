"""Generate synthetic text for tests."""

from __future__ import annotations

import random


def words(n: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghijklmnopqrstué", k=rng.randint(3, 8))) for _ in range(n)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def replace_words(text: str, n_changes: int, seed: object) -> str:
    """Return the text with ``n_changes`` randomly selected words replaced."""
    tokens = text.split()
    positions = random.Random(str(seed)).sample(range(len(tokens)), n_changes)
    for position, word in zip(positions, words(n_changes, ("edit", seed))):
        tokens[position] = word
    return " ".join(tokens)
