from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm.whitening import principal_components, whiten
from tests.llm.test_centroid_clusters import ODD, table


def reference(rows, components):
    """Eigenvectors of the covariance of the distinct vectors, all at once."""
    x = np.array([[int(v * 256 // 1) for v in vector] for _, vector in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes[:, :components] / np.sqrt(values[:components]), values


def test_equals_the_eigenvectors_and_odd_rows_have_no_result(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(3) * [0.9, 0.5, 0.2]).astype(np.float32).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # copies count once
    n, deviation, whitened, values = reference(rows, 3)
    found = whiten(table(spark, rows + ODD)).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 3 * len(rows) and set(found["n"]) == {n}
    assert found["deviation"].tolist() == np.repeat(deviation, 3).tolist()
    got = found["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, rtol=0, atol=1e-10)
    assert np.allclose(found["explained"].to_numpy()[:3], values / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 5, 1, 0.1], [3, 3, 0, 0, 0, 0], [1, 1, 1, 1, 1, 1], [2, 0, 0, 0, 0, 0]])
def test_repeated_and_missing_singular_values(spectrum):
    rng = np.random.default_rng(0)
    left, right = np.linalg.qr(rng.standard_normal((40, 6)))[0], np.linalg.qr(rng.standard_normal((6, 6)))[0]
    x = left * spectrum @ right.T
    values, axes = principal_components(lambda r: x.T @ (x @ r), float(np.sum(x * x)), 6, 4)
    expected = [s for s in spectrum[:4] if s]
    assert np.allclose(values, expected, rtol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(x.T @ (x @ axes), axes * values**2, atol=1e-9)


def test_vectors_without_variance_and_empty_tables_give_no_rows(spark):
    assert whiten(table(spark, [(i, [0.5, 0.25, 0.5]) for i in range(5)])).collect() == []
    assert whiten(table(spark, [(1, None), (2, [])])).collect() == []
