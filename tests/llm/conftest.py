import random

import pytest


@pytest.fixture()
def prose():
    """Made-up prose: a function of a seed and a number of words."""

    def write(seed, n):
        rng = random.Random(seed)
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
        return " ".join(rng.choice(words) for _ in range(n))

    return write
