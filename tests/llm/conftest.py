import os

import pytest

from tripvault.sources.tables import read_table

WORDS = "alpha bravo carol delta eagle fancy grape hotel india joker karma lemon mango ninja ocean piano".split()


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "documents")


@pytest.fixture(scope="session")
def odd_documents(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "documents")


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n made-up words, the same ones for the same seed."""
    import random

    def make(seed, n):
        r = random.Random(seed)
        return " ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(n))

    return make
