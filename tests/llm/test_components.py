from __future__ import annotations

import random

from tickflow.llm.components import components


def test_paths_stars_and_cycles(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(300, i) for i in range(200, 290)] + [(7, 7), (9, 8), (8, 9)]
    links += [(400 + rng.randrange(60), 400 + rng.randrange(60)) for _ in range(50)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        return n if parent[n] == n else root(parent[n])

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    want = {(n, root(n)) for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0
