"""Random texts made up for the tests."""

from __future__ import annotations

import random


def sentence(rng: random.Random, words: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))
