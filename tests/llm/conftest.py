"""Small tables for the tests of this folder. All texts, names and numbers in them are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string"


@pytest.fixture(scope="session")
def words():
    """A function that makes ``n`` random words from a seed."""

    def make(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n)]

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a document table, with extra columns named like results and helpers."""

    def make(rows):
        return spark.createDataFrame(
            [(*r, "x", 7, 1.5) for r in rows], f"{DOCUMENTS}, _id string, n_bytes int, score double"
        )

    return make
