"""Joins against the symbol table.

The symbol side grows with the number of listed symbols, not with the
quote history, so it is usually small enough to broadcast. It is only
broadcast after its row count has been checked; above the limit the join
falls back to a shuffle join, where adaptive execution splits the
partitions of hot symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (stops counting past the limit)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: list[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large fact table with a dimension, broadcasting it when its size allows."""
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)
