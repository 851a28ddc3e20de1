import random

import pytest

TEXT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def words():
    """Invented prose of n words, the same for the same seed."""

    def make(n, seed=0, letters="etaoinshrdlu"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))

    return make


@pytest.fixture
def documents(spark, words):
    """Odd rows: null, empty, repeated and very long texts, and columns with clashing names."""

    def make(*texts):
        rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row long, word string")

    return make
