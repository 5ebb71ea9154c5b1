"""Whiten embeddings along their principal components.

The components are the right singular vectors of the centred vectors X, found by
Golub-Kahan-Lanczos bidiagonalisation: it alternates the products Xv and X'u, builds
two orthonormal bases, and leaves a small bidiagonal matrix with the singular values
of X. The left basis has an entry for every vector of the corpus. It is never stored:
each left vector is X times a short vector, so one pass over the rows gives both
products, and the driver holds a few short vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.integer_vectors import integer_vectors
from tickflow.llm.slices import batches_of
from tickflow.session import stage

# Blocks of up to 10,000 vectors that a worker receives at once.
BLOCKS_AT_ONCE = 8
# A singular vector is final when its residual is below this share of the largest singular value.
CONVERGED = 1e-15
LONG_MAX = (1 << 63) - 1

Product = Callable[[np.ndarray], np.ndarray]


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def blocks_of(grid: DataFrame, dimensions: int) -> DataFrame:
    """Matrices of many vectors each, in the smallest integer type that holds them."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"], dimensions)
                kind = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(x.max()))
                kind = kind if np.issubdtype(kind, np.integer) else np.dtype(np.int64)
                yield pa.RecordBatch.from_pydict({"kind": [kind.str], "data": [x.astype(kind).tobytes()]})

    return stage(grid.select("x").mapInArrow(packed, "kind string, data binary"), "vector-blocks")


def summed(blocks: DataFrame, mean: np.ndarray, of_block: Product, size: int) -> np.ndarray:
    """``of_block(centred matrix)``, an array of ``size`` numbers, summed over all blocks."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for kind, data in zip(batch["kind"].to_pylist(), batch["data"]):
                x = np.frombuffer(data.as_buffer(), dtype=kind).reshape(-1, len(mean))
                total += of_block(x - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["i", "v"])

    with batches_of(blocks.sparkSession, BLOCKS_AT_ONCE):
        total = np.zeros(size)
        for i, v in blocks.mapInArrow(per_task, "i int, v double").groupBy("i").agg(F.sum("v")).collect():
            total[i] = v
    return total


def against(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` made orthogonal to the columns of an orthonormal basis."""
    for _ in range(2):  # once more, for what rounding left
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(gram: Product, total: float, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors (as columns).

    ``gram(r)`` gives X'(Xr), and ``total`` is the sum of all squared singular values.
    The left vectors are X @ left[:, j], and back[:, j] = X'(X @ left[:, j]).
    """
    rng = np.random.default_rng(0)
    right, left, back = (np.zeros((dimensions, 0)) for _ in range(3))
    small = np.zeros((dimensions, dimensions))
    tiny = dimensions * np.finfo(float).eps * np.sqrt(total)
    v, beta = rng.standard_normal(dimensions), 0.0
    v /= np.linalg.norm(v)
    for step in range(dimensions):
        right = np.column_stack([right, v])
        r = v - beta * left[:, -1] if step else v
        p = gram(r)
        for _ in range(2):
            shares = back.T @ r
            r, p = r - left @ shares, p - back @ shares
        alpha = np.sqrt(max(0.0, r @ p))
        r, p = (r / alpha, p / alpha) if alpha > tiny else (0 * r, 0 * p)
        alpha = alpha if alpha > tiny else 0.0
        left, back = np.column_stack([left, r]), np.column_stack([back, p])
        small[step, step] = alpha

        v = against(p - alpha * v, right)
        beta = np.linalg.norm(v)
        u, values, vt = np.linalg.svd(small[: step + 1, : step + 1])
        # No component outside of the basis can be larger than what is left of the total.
        rest = total - np.sum(values**2)
        if step + 1 >= wanted and rest < values[wanted - 1] ** 2:
            if np.all(beta * np.abs(u[-1, :wanted]) <= CONVERGED * values[0]):
                break
        if step + 1 == dimensions:
            break
        if beta <= tiny:  # the basis holds all that the start could reach: go on elsewhere
            beta, v = 0.0, against(rng.standard_normal(dimensions), right)
        v = against(v, right)
        v /= np.linalg.norm(v)
        small[step, step + 1] = beta
    kept = values[:wanted] > tiny
    return values[:wanted][kept], (right @ vt.T)[:, :wanted][:, kept]


def whiten(
    vectors: DataFrame,
    components: int = 4,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Every vector along the first principal components, with variance 1 along each.

    Components are taken to ``floor(scale * component)``. Each distinct vector counts
    once for the mean and the covariance, so copies don't turn the components.
    Returns one row per usable vector and component: the id, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (squared distance of n * vector from the sum
    of all, exact), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (largest difference of the whitened covariance from identity).

    Null vectors, those with null or non-finite components and those of another length
    than most (the longer among equals) have no row; repeated rows are returned each
    time. Components without variance are left out, so a corpus of equal vectors gives
    no rows. A deviation that no bigint holds is null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    grid = stage(integer_vectors(vectors, scale, id_col, vector_col), "integer-vectors")
    id_type = grid.schema["id"].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    length = F.size("x")
    commonest = grid.filter(length > 0).groupBy(length.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if commonest is None:
        return spark.createDataFrame([], schema)
    d = commonest["d"]
    grid = grid.filter(length == d)
    distinct = stage(grid.select("x").distinct(), "distinct-vectors")
    n, *sums = distinct.agg(F.count("*"), *[F.expr(f"sum(x[{i}])") for i in range(d)]).first()
    mean = np.array([s / n for s in sums])
    blocks = blocks_of(distinct, d)

    total = summed(blocks, mean, lambda x: np.array([np.sum(x * x)]), 1)[0]
    values, axes = principal_components(
        lambda r: summed(blocks, mean, lambda x: x.T @ (x @ r), d), total, d, min(components, d)
    )
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    projection = axes * (np.sqrt(n) / values)

    def products(x: np.ndarray) -> np.ndarray:
        y = x @ projection
        return (y.T @ y).ravel()

    covariance = summed(blocks, mean, products, k * k).reshape(k, k) / n
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = values**2 / total

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], d)
            rows = len(x)
            largest = max([abs(s) for s in sums] + [n * abs(int(e)) for e in (x.min(), x.max())] if rows else [0])
            fits = 4 * d * largest**2 <= LONG_MAX
            off = (x if fits else x.astype(object)) * n - np.array(sums, dtype=np.int64 if fits else object)
            deviation = np.sum(off * off, axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                    pa.array(np.full(rows * k, n), pa.int64()),
                    pa.array([v if v <= LONG_MAX else None for v in deviation for _ in range(k)], pa.int64()),
                    pa.array(((x - mean) @ projection).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return grid.mapInArrow(judged, schema)
