"""Made-up texts shared by the corpus tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A maker of made-up prose: words(seed, n) gives n words, some of them frequent."""

    def make(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(3000)}" for _ in range(n)]

    return make
