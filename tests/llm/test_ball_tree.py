from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import ball_tree
from tickflow.llm.ball_tree import top_k_inner_product

VECTORS = "vec_id bigint, embedding array<float>, label int, _v string"


def test_matches_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 150)
    monkeypatch.setattr(ball_tree, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 6)).astype(np.float32)
    vectors[100:300] = vectors[0]  # very many ties
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    bad = [(1000, None, 1, "x"), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x"), (1020, [float("nan")] * 6, 1, "x"),
           (1030, [float("inf")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x")]
    found = top_k_inner_product(spark.createDataFrame(rows + bad, VECTORS), F.col("vec_id") % 10 == 0, k=7)
    whole = np.floor(vectors.astype(np.float64) * 64).astype(np.int64)
    want = set()
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        others = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(others)}
    assert {tuple(r) for r in found.collect()} == want


def test_few_candidates_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [0.5, 0.0], 1, "x"), (10, [1.0], 1, "x")]
    df = spark.createDataFrame(rows, VECTORS)
    assert [tuple(r) for r in top_k_inner_product(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048)]
    assert top_k_inner_product(df.limit(0), F.lit(True)).count() == 0
