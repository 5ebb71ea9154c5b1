"""Pack documents into padded batches with the least padding.

Documents of similar length share a bucket, and every document of a bucket is
padded to the bucket's length. The bucket lengths come from a dynamic program
over the histogram of all document lengths, so no other choice of that many
bounds on the histogram's grid pads less. Inside a bucket, batches hold as many
documents as fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import stage

# A token is a run of letters and digits, or any other single visible character.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"

# Documents placed by one window; keeps every window small whatever the corpus.
BLOCK_ROWS = 1024


def token_count(text: Column) -> Column:
    """Number of tokens of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("int")


def grid_length(length: Column) -> Column:
    """``length`` rounded up to a grid of at most 256 values between powers of two.

    Lengths up to 512 stay exact and longer ones grow by less than 1 %, which
    bounds the histogram whatever the longest document.
    """
    bits = F.length(F.bin(length))
    step = F.pow(F.lit(2), F.greatest(bits - 9, F.lit(0))).cast("bigint")
    return (F.ceil(length / step) * step).cast("bigint")


def best_bounds(lengths: list[int], rows: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` bounds that minimise padded tokens.

    ``lengths`` are distinct and ascending, ``rows`` their counts. Every bound
    is one of the lengths and the last bound is the greatest length.
    """
    size = np.asarray(lengths, dtype=np.float64)
    before = np.concatenate([[0.0], np.cumsum(np.asarray(rows, dtype=np.float64))])
    n = len(size)
    if n == 0:
        return []
    cost = size * before[1:]  # one bucket for the first j + 1 lengths
    cuts = []
    for _ in range(1, min(buckets, n)):
        longer, cut = cost.copy(), np.zeros(n, dtype=np.int64)
        for j in range(1, n):
            options = cost[:j] + size[j] * (before[j + 1] - before[1 : j + 1])
            i = int(np.argmin(options))
            if options[i] < longer[j]:
                longer[j], cut[j] = options[i], i + 1
        cuts.append(cut)
        cost = longer
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if cut[j]:
            bounds.append(int(lengths[j]))
            j = int(cut[j]) - 1
    bounds.append(int(lengths[j]))
    return bounds[::-1]


def pack_by_length(
    docs: DataFrame,
    buckets: int = 16,
    token_budget: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in a batch of its length bucket.

    Returns one row per input row: the id, ``n_tokens``, ``bucket`` (from 0),
    ``bucket_length`` (tokens each row of the bucket is padded to), ``batch``
    (from 0 within the bucket) and ``slot`` (place in the batch). A batch holds
    ``token_budget // bucket_length`` rows, at least one: a document above the
    budget has a batch to itself. Null and empty texts have length 0 and count
    as the shortest rows. Repeated rows and null ids are placed like any other
    row. Other columns are ignored. An empty table gives an empty result.
    """
    sized = stage(
        docs.select(F.col(id_col).alias(id_col), token_count(F.col(text_col)).alias("n_tokens")),
        "document-lengths",
    )
    histogram = (
        sized.groupBy(grid_length(F.col("n_tokens")).alias("length"))
        .agg(F.count("*").alias("rows"))
        .orderBy("length")
        .collect()
    )
    bounds = best_bounds([r.length for r in histogram], [r.rows for r in histogram], buckets) or [0]
    total = sum(r.rows for r in histogram)

    bucket = sum(((F.col("n_tokens") > b).cast("int") for b in bounds[:-1]), F.lit(0))
    bucket_length = F.element_at(F.array(*[F.lit(int(b)).cast("bigint") for b in bounds]), F.col("bucket") + 1)
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(bucket_length, F.lit(1))))

    # Row numbers within a bucket: places in small blocks, plus the rows of earlier blocks.
    blocks = total // BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64(id_col, "n_tokens"), F.lit(blocks))
    placed = sized.withColumn("bucket", bucket).withColumn("_block", block)
    earlier = Window.partitionBy("bucket").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("bucket", "_block")
        .agg(F.count("*").alias("_rows"))
        .select("bucket", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("bucket", "_block").orderBy("n_tokens", id_col)
    place = F.col("_start") + F.col("_place") - 1
    return (
        placed.withColumn("_place", F.row_number().over(within))
        .join(starts, ["bucket", "_block"])
        .select(
            id_col,
            "n_tokens",
            "bucket",
            bucket_length.alias("bucket_length"),
            F.floor(place / capacity).alias("batch"),
            (place % capacity).cast("int").alias("slot"),
        )
    )
