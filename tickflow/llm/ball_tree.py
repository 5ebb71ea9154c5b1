"""Exact top-k inner-product search with a ball tree per shard.

Vectors are dealt into shards and queries into blocks. Each block searches each
shard's ball tree by branch and bound: for a ball with centre c and radius r, no
vector inside scores above q.c + |q| r, so balls are visited from the highest
bound down until the bound falls below the query's k-th score. Every query
first searches one shard; the k-th score found there prunes all the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import stage

LEAF_ROWS = 128
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048

# Largest integer up to which sums of doubles are exact.
EXACT = 2**53

FOUND = "query_id bigint, vec_id bigint, score bigint"


def usable_vector(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def numbers(count: int) -> Column:
    """The array 0, 1, ..., ``count`` - 1."""
    return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))


class BallTree:
    """Balls over rows of a matrix, halved along their widest direction."""

    def __init__(self, rows: np.ndarray):
        self.leaves: list[np.ndarray] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | int] = []
        self._grow(rows, np.arange(len(rows)))

    def _grow(self, rows: np.ndarray, inside: np.ndarray) -> int:
        node, own = len(self.centres), rows[inside]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(float(distance.max()))
        self.children.append(len(self.leaves))
        if len(inside) <= LEAF_ROWS or self.radii[node] == 0:
            self.leaves.append(inside)
            return node
        pole = own[np.argmax(distance)]
        other = own[np.argmax(((own - pole) ** 2).sum(axis=1))]
        order = np.argsort(own @ (other - pole), kind="stable")
        half = len(inside) // 2
        self.children[node] = (self._grow(rows, inside[order[:half]]), self._grow(rows, inside[order[half:]]))
        return node

    def leaf_bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Upper bound of each query's scores in each leaf; -inf below ``floor``."""
        length = np.sqrt((queries**2).sum(axis=1))
        bounds = np.full((len(queries), len(self.leaves)), -np.inf)
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, active = todo.pop()
            reach = queries[active] @ self.centres[node] + length[active] * self.radii[node]
            reach += 1e-9 * (1 + length[active] * (np.abs(self.centres[node]).sum() + self.radii[node]))
            reach = np.nan_to_num(reach, nan=np.inf, posinf=np.inf)
            keep = reach >= floor[active]
            children = self.children[node]
            if isinstance(children, tuple):
                todo += [(child, active[keep]) for child in children if keep.any()]
            else:
                bounds[active[keep], children] = reach[keep]
        return bounds


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond 64 bits stop at the largest long."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in queries], [[int(x) for x in row] for row in rows]
    product = np.array(whole[0], dtype=object) @ np.array(whole[1], dtype=object).T
    return np.clip(product, -(2**63), 2**63 - 1).astype(np.int64)


def search(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query position, id, score) of each query that reach ``floor``.

    Equal scores rank by id, and a row with the query's own id is left out.
    """
    tree = BallTree(rows)
    kth = floor.astype(np.float64)
    bounds = tree.leaf_bounds(queries, kth)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    for turn in range(len(tree.leaves)):
        leaf_of = order[:, turn]
        bound = bounds[np.arange(len(queries)), leaf_of]
        active = np.flatnonzero((bound > -np.inf) & (bound >= kth))
        if not len(active):
            break
        found = [best]
        for leaf in np.unique(leaf_of[active]):
            asking, inside = active[leaf_of[active] == leaf], tree.leaves[leaf]
            scores = exact_scores(queries[asking], rows[inside])
            q, r = np.nonzero((scores >= kth[asking, None]) & (ids[inside] != query_ids[asking, None]))
            found.append((asking[q], ids[inside[r]], scores[q, r]))
        position, vec, score = (np.concatenate(x) for x in zip(*found))
        ranked = np.lexsort((vec, ~score, position))  # ~x reverses the order of integers without overflow
        position, vec, score = position[ranked], vec[ranked], score[ranked]
        starts = np.flatnonzero(np.r_[True, position[1:] != position[:-1]]) if len(position) else np.empty(0, int)
        rank = np.arange(len(position)) - np.repeat(starts, np.diff(np.r_[starts, len(position)]))
        best = tuple(x[rank < k] for x in (position, vec, score))
        last = rank == k - 1
        kth[position[last]] = np.maximum(kth[position[last]], np.nextafter(score[last], -np.inf))
    return best


def top_k_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Components x count as floor(``scale`` * x). Candidates of a query are all rows
    with another id and as many components. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer candidates has fewer rows. Rows whose id or vector is null, or
    whose vector holds null or non-finite components, take no part; repeated
    ids count as the query's own row. Other columns are ignored. An empty table
    gives an empty result.
    """
    usable = stage(
        vectors.filter(F.col(id_col).isNotNull() & usable_vector(F.col(vector_col))).select(
            F.col(id_col).cast("bigint").alias("_id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("_v"),
            F.size(vector_col).alias("_d"),
            F.coalesce(is_query, F.lit(False)).alias("_asks"),
        ),
        "search-vectors",
    )
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("_asks").alias("asks")).first()
    shards, blocks = sizes.rows // SHARD_ROWS + 1, sizes.asks // BLOCK_QUERIES + 1

    rows = usable.withColumn("_shard", F.pmod(F.xxhash64("_id"), F.lit(shards)))
    queries = usable.filter("_asks").withColumn("_block", F.pmod(F.xxhash64(F.col("_id"), F.lit(1)), F.lit(blocks)))
    home = F.col("_block") % shards

    def search_shard(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        position, vec, score = search(
            np.stack(asked["_v"].to_numpy()),
            asked["_id"].to_numpy(),
            asked["_floor"].to_numpy(),
            np.stack(held["_v"].to_numpy()),
            held["_id"].to_numpy(),
            k,
        )
        return pd.DataFrame({"query_id": asked["_id"].to_numpy()[position], "vec_id": vec, "score": score})

    def searched(asked: DataFrame, block_shards: Column) -> DataFrame:
        """Search each query in the shards listed for its block."""
        key = ["_block", "_shard", "_d"]
        held = rows.withColumn("_block", F.explode(numbers(blocks))).filter(
            F.array_contains(block_shards, F.col("_shard"))
        )
        return (
            asked.withColumn("_shard", F.explode(block_shards))
            .groupBy(*key)
            .cogroup(held.groupBy(*key))
            .applyInPandas(search_shard, FOUND)
        )

    first = stage(
        searched(queries.withColumn("_floor", F.lit(float("-inf"))), F.array(home)), "search-first-shard"
    )
    kth = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("_kth")
    )
    bounded = queries.join(kth.withColumnRenamed("query_id", "_id"), "_id", "left").withColumn(
        "_floor", F.coalesce("_kth", F.lit(float("-inf")))
    )
    bounded = bounded.drop("_kth")
    rest = searched(bounded.toDF(*bounded.columns), F.array_remove(numbers(shards), home))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(rest)
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
