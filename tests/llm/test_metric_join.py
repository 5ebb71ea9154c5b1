from __future__ import annotations

import numpy as np

from tickflow.llm import metric_join
from tickflow.llm.metric_join import near_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, _rep string"


def expected(ids, vectors, labels, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        lower = np.minimum(component, np.where(linked, component, 10**9).min(axis=1))
        if (lower == component).all():
            return {(i, int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), component)}
        component = lower


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "CELL_ROWS", 60)
    monkeypatch.setattr(metric_join, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 5))
    vectors = (centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 5)) * 0.25).astype(np.float32)
    vectors[50:160] = vectors[3]  # a third of a label in one place
    labels = rng.integers(0, 3, 500)
    ids = list(range(500))
    rows = [(i, v.tolist(), int(n), "x") for i, v, n in zip(ids, vectors, labels)]
    alone = [(900, None, 1, "x"), (901, [0.0] * 5, 1, "x"), (902, vectors[3].tolist(), None, "x"),
             (903, [float("nan")] * 5, 1, "x"), (904, [], 1, "x"), (905, [1.0, None, 0.0, 0.0, 0.0], 1, "x")]
    found = {tuple(r) for r in near_vectors(spark.createDataFrame(rows + alone, VECTORS)).collect()}
    want = expected(ids, vectors.astype(np.float64), labels, 0.93)
    assert found == want | {(i, 0, i, True) for i in range(900, 906)}
    assert sum(n for _, n, _, _ in want) > 1000


def test_writes_each_vector_to_one_block(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "CELL_ROWS", 60)
    monkeypatch.setattr(metric_join, "BLOCK_ROWS", 20)
    written = {}

    def stage(df, purpose):
        written[purpose] = metric_join_stage(df, purpose)
        return written[purpose]

    metric_join_stage = metric_join.stage
    monkeypatch.setattr(metric_join, "stage", stage)
    vectors = np.random.default_rng(5).normal(size=(400, 16))
    near_vectors(spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], VECTORS)).collect()
    assert written["vector-cells"].count() == 400
    blocks = written["vector-blocks"].collect()
    assert len(blocks) > 15 and sorted(i for b in blocks for i in b["_reps"]) == list(range(400))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
