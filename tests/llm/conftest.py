"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone amber cloud paper winter garden signal copper violet morning harbor candle meadow thunder".split()


@pytest.fixture
def prose():
    """Returns a function that invents ``n`` words from a seed."""
    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))
    return make


@pytest.fixture
def odd_rows(prose):
    """Ids, texts and sources with nulls, repeats, empty, blank and very long texts."""
    return [(1, prose(80, 1), "a"), (2, prose(80, 1), "a"), (2, prose(80, 1), "a"), (3, None, "b"), (4, "", None),
            (5, " \n\t ", "b"), (6, "one", "b"), (None, prose(80, 1), None), (7, prose(60_000, 7), "c"),
            (8, "é\x0bü\x1f日本\n" * 3, "c"), (9, "x " * 500, "a")]


@pytest.fixture
def odd(spark, odd_rows):
    """The odd rows, with extra columns named like those that operators add."""
    return spark.createDataFrame([(*r, "kept as is", 5) for r in odd_rows],
                                 "doc_id long, text string, source string, n_words string, size int")


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
