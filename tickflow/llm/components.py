"""Connected components of a link table, by alternating large and small stars.

Every round points each node's neighbours at the smallest node it knows of,
first the larger neighbours and then the smaller ones, until every component is
a star around its smallest node. A round is an aggregation and a join, so a node
with very many links is reduced before the shuffle and split by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import stage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    ``links`` has the greater node in ``a`` and the smaller in ``b``; so has the result.
    """
    if larger:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    met = near.join(least, "u")
    if larger:
        moved = met.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("u"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    sides = ends.groupBy("u").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return sides.filter("smaller > 1 OR (smaller > 0 AND larger > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has two columns of one ordered type; direction, repeats and
    self-links don't matter. Returns ``node`` and ``component`` for every node
    with a link to another one, so none for an empty table.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stage(
        links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    while not _all_stars(now):
        now = stage(_star(_star(now, larger=True), larger=False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
