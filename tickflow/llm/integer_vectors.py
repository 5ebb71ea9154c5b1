"""Embeddings on an integer grid, so that sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``x``) with x = floor(scale * component), for the usable vectors.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.filter(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("bigint")).alias("x"),
    )
