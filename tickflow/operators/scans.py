"""Running aggregates in arrival order without hot tasks.

"Value so far, in seq order" results (the stream clock, update logs,
positions in a topic) are prefix scans. A plain window partitioned by the
group would put a hot symbol, or the whole feed when there is no group,
into one task. Instead the scan runs in two levels:

1. rows are cut into blocks of consecutive order values (``bucket``);
   a window partitioned by (group, bucket) gives the running value inside
   each block, so no task holds more than one block;
2. each block's total goes into a small table (one row per group and
   block); a window over it gives the total of all earlier blocks, which
   is joined back and combined with the in-block value.

The rows with their in-block values are written to the shared working folder
before step 2, so the input is read and shuffled once.

The result equals a single running window over the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import stage

# Rows aimed at per block; a block is sorted inside one task.
DEFAULT_BLOCK_ROWS = 1_000_000


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` is 'sum', 'count', 'min', 'max' or 'last' (newest value that isn't null)."""

    name: str
    kind: str
    source: str | None = None


_RUNNING = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}
_BLOCK_TOTAL = {
    "sum": lambda c, order: F.sum(c),
    "count": lambda c, order: F.count(c),
    "min": lambda c, order: F.min(c),
    "max": lambda c, order: F.max(c),
    "last": lambda c, order: F.max_by(c, F.when(c.isNotNull(), F.struct(*order))),
}
_COMBINE_TOTALS = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def _combine(kind: str, local: Column, prior: Column) -> Column:
    if kind in ("sum", "count"):
        return (
            F.when(prior.isNull(), local)
            .when(local.isNull(), prior)
            .otherwise(local + prior)
        )
    if kind == "last":
        return F.coalesce(local, prior)
    if kind == "min":
        return F.least(local, prior)
    return F.greatest(local, prior)


def block_width(df: DataFrame, order_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Width of ``order_col`` ranges holding about ``block_rows`` rows each.

    One small aggregate over the order column (min, max, count).
    """
    stats = df.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None:
        return 1
    return width_for(stats["lo"], stats["hi"], stats["n"], block_rows)


def width_for(lo, hi, n, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Block width for ``n`` rows with order values in [lo, hi]."""
    if not n or lo is None or hi is None:
        return 1
    span = int(hi) - int(lo) + 1
    blocks = max(1, -(-int(n) // block_rows))
    return max(1, -(-span // blocks))


def running_aggregates(
    df: DataFrame,
    group: list[str],
    order: list[str],
    buckets: list[Column],
    measures: list[Measure],
    exclusive: bool = False,
    one_block: bool = False,
) -> DataFrame:
    """Add one column per measure holding its running value in ``order``.

    ``buckets`` are expressions that never decrease along ``order`` inside a
    group (for example ``seq div width``). Group columns must not be null, and
    rows with equal order values must not exist within a group. With ``exclusive`` the value covers the
    rows strictly before each row (null, or 0 for counts, on the first). With
    ``one_block``, for input known to fit in one block, a single window does it all.
    """

    def source(m: Measure) -> Column:
        return F.col(m.source) if m.source else F.lit(1)

    if one_block:
        whole = Window.partitionBy(*group).orderBy(*order)
        whole = whole.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
        return df.select("*", *[_RUNNING[m.kind](source(m)).over(whole).alias(m.name) for m in measures])
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    staged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])

    in_block = (
        Window.partitionBy(*group, *bucket_names)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )

    # Written once: the totals and the final join both read these rows, and the input is computed once.
    local = stage(
        staged.select(
            "*",
            *[_RUNNING[m.kind](source(m)).over(in_block).alias(f"_l_{m.name}") for m in measures],
        ),
        "running-blocks",
    )
    totals = local.groupBy(*group, *bucket_names).agg(
        *[_BLOCK_TOTAL[m.kind](source(m), order).alias(f"_t_{m.name}") for m in measures]
    )
    earlier = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    if group:
        earlier = (
            Window.partitionBy(*group)
            .orderBy(*bucket_names)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
    prior = totals.select(
        *group, *bucket_names,
        *[_COMBINE_TOTALS[m.kind](f"_t_{m.name}").over(earlier).alias(f"_p_{m.name}") for m in measures],
    )
    joined = local.join(prior, [*group, *bucket_names], "left")
    result = joined.select(
        *df.columns,
        *[_combine(m.kind, F.col(f"_l_{m.name}"), F.col(f"_p_{m.name}")).alias(m.name) for m in measures],
    )
    return result
