"""Latest value per key: the row with the greatest order value wins.

One aggregation with a partial (map-side) step: each partition keeps one
candidate per key before the shuffle, so a hot key never gathers in one
task. ``order`` must be unique per key (an arrival position, or file and
line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: str | list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` (one or more columns) is greatest."""
    order_cols = [order] if isinstance(order, str) else list(order)
    values = [c for c in df.columns if c not in keys]
    rank = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
