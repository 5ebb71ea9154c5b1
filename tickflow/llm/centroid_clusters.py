"""Group embeddings around centroids with integer arithmetic inside the JVM.

Components are integers, so distances, sums and means are exact and the result
depends neither on the order of rows nor on their partitions. Centroids are
small literals in the query; each round is one aggregation over all vectors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.integer_vectors import integer_vectors
from tickflow.session import stage


def _array(numbers: list[int]) -> str:
    return f"array({', '.join(f'{n}L' for n in numbers)})"


def _dot(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (p, q) -> p * q), 0L, (s, t) -> s + t)"


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid nearest to ``x``; the smaller number among equals.

    The squared distance is x.x - 2 x.c + c.c, and ``square`` holds x.x.
    """
    distances = [
        f"struct(square + {sum(v * v for v in c)}L - 2L * {_dot('x', _array(c))} AS distance, {number} AS cluster)"
        for number, c in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(distances)}))")


def first_centroids(grid: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    drawn = grid.select("x", order.alias("_order")).orderBy(F.col("_order").asc_nulls_last(), "x").limit(clusters)
    return [list(row.x) for row in drawn.collect()]


def moved(grid: DataFrame, centroids: list[list[int]], dimensions: int) -> list[list[int]]:
    """Each centroid at the floored mean of the vectors nearest to it; without any, where it was."""
    sums = [F.expr(f"sum(x[{i}])") for i in range(dimensions)]
    found = grid.select("x", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster")
    after = list(centroids)
    for cluster, count, *totals in found.agg(F.count("*"), *sums).collect():
        after[cluster] = [total // count for total in totals]
    return after


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of moving the centroids.

    Returns one row per usable vector: the id, ``cluster``, ``distance`` (squared, on
    the grid), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all vectors) and ``centroid_sha256`` (of the final centroid's components).

    Null vectors, those with null or non-finite components and those of another
    length than ``dimensions`` have no row. Repeated rows count and are returned each
    time. With fewer vectors than ``clusters`` there are as many centroids as vectors.
    Components of 2**27 / scale and more can overflow the distances, which stops the
    job with an error. Other columns are ignored.
    """
    grid = integer_vectors(vectors, scale, id_col, vector_col).filter(F.size("x") == dimensions)
    grid = stage(grid.withColumn("square", F.expr(_dot("x", "x"))), "integer-vectors")
    centroids = first_centroids(grid, clusters, seed)
    if not centroids:
        nothing = "0 AS cluster, 0L AS distance, 0L AS cluster_inertia, 0L AS inertia, '' AS centroid_sha256"
        return grid.selectExpr(f"id AS `{id_col}`", *nothing.split(", "))
    for _ in range(rounds):
        centroids = moved(grid, centroids, dimensions)
    assigned = stage(grid.select("id", nearest(centroids).alias("near")).select("id", "near.*"), "vector-clusters")

    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    inertia = _array([sums.get(i, 0) for i in range(len(centroids))])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return assigned.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        F.expr(f"{inertia}[cluster]").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        F.element_at(F.lit(digests), F.col("cluster") + 1).alias("centroid_sha256"),
    )
