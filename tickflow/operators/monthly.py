"""Monthly summary per (year, month, stock, stock_name).

close_avg is the unweighted mean of close; low/high are the extremes and
volume_sum the total volume. Sums go through an exact decimal so the
result does not depend on row order or partitioning; values too large for
it are summed beside it as doubles. Every row counts:
repeated lines and intraday snapshots all add to the month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.expressions import exact_part, large_part, month_text, total, year_text
from tickflow.operators.scans import Measure, running_aggregates

MONTH_KEY = ["year", "month", "stock", "stock_name"]
MONTHLY_COLUMNS = [*MONTH_KEY, "close_avg", "low", "high", "volume_sum"]


def with_month(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("year", year_text(F.col("date"))).withColumn(
        "month", month_text(F.col("date"))
    )


def month_accumulators(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable monthly state: exact sums, count and extremes per group, and per value of ``by``.

    Two accumulators for the same group combine by adding sums and counts
    and taking min/max, which is what incremental merges rely on.
    """
    return (
        with_month(enriched)
        .groupBy(*by, *MONTH_KEY)
        .agg(
            F.sum(exact_part(F.col("close"))).alias("close_sum"),
            F.sum(large_part(F.col("close"))).alias("close_large"),
            F.count(F.lit(1)).alias("quotes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum(exact_part(F.col("volume"))).alias("volume_sum"),
            F.sum(large_part(F.col("volume"))).alias("volume_large"),
        )
    )


def merge_month_accumulators(*accumulators: DataFrame) -> DataFrame:
    """Combine accumulator tables, and rows of the same group within them, group by group."""
    return (
        reduce(DataFrame.unionByName, accumulators)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("close_sum").alias("close_sum"),
            F.sum("close_large").alias("close_large"),
            F.sum("quotes").alias("quotes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume_sum").alias("volume_sum"),
            F.sum("volume_large").alias("volume_large"),
        )
    )


def finish_months(acc: DataFrame) -> DataFrame:
    """Accumulators to the published monthly columns."""
    return acc.select(
        *MONTH_KEY,
        (total(F.col("close_sum"), F.col("close_large")) / F.col("quotes")).alias("close_avg"),
        "low",
        "high",
        total(F.col("volume_sum"), F.col("volume_large")).alias("volume_sum"),
    )


def monthly_summary(enriched: DataFrame) -> DataFrame:
    """The monthly summary over named quotes (one aggregation, partial map-side)."""
    return finish_months(month_accumulators(enriched))


def monthly_update_log(enriched: DataFrame, width: int) -> DataFrame:
    """Each quote's group values over the group's quotes up to it, in seq order."""
    staged = with_month(enriched).select(
        "seq", *MONTH_KEY,
        exact_part(F.col("close")).alias("_close"),
        large_part(F.col("close")).alias("_close_large"),
        exact_part(F.col("volume")).alias("_volume"),
        large_part(F.col("volume")).alias("_volume_large"),
        "low", "high",
    )
    running = running_aggregates(
        staged,
        group=MONTH_KEY,
        order=["seq"],
        buckets=[F.floor(F.col("seq") / F.lit(width))],
        measures=[
            Measure("r_close", "sum", "_close"),
            Measure("r_close_large", "sum", "_close_large"),
            Measure("r_quotes", "count"),
            Measure("r_low", "min", "low"),
            Measure("r_high", "max", "high"),
            Measure("r_volume", "sum", "_volume"),
            Measure("r_volume_large", "sum", "_volume_large"),
        ],
    )
    return running.select(
        "seq", *MONTH_KEY,
        (total(F.col("r_close"), F.col("r_close_large")) / F.col("r_quotes")).alias("close_avg"),
        F.col("r_low").alias("low"),
        F.col("r_high").alias("high"),
        total(F.col("r_volume"), F.col("r_volume_large")).alias("volume_sum"),
    )


def latest_months(view: DataFrame, n: int = 5) -> DataFrame:
    """The n newest monthly rows overall (a top-n, planned as TakeOrderedAndProject)."""
    return view.orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("stock").asc(), F.col("stock_name").asc()
    ).limit(n)


def monthly_close_change(monthly: DataFrame) -> DataFrame:
    """Change of each company's average close against the calendar month before.

    Companies are told apart by symbol, so a rename does not start a new
    history; a month with several names counts by the mean of their averages.
    prev_close_avg and change = close_avg / prev - 1 are null when the month
    before has no quotes, and change also when its average is 0. The window runs
    over monthly rows, so the calendar bounds its size.
    """
    month_number = F.col("year").cast("int") * 12 + F.col("month").cast("int")
    month_before = Window.partitionBy("stock").orderBy("_month").rangeBetween(-1, -1)
    compared = monthly.withColumn("_month", month_number).withColumn(
        "prev_close_avg", F.avg("close_avg").over(month_before)
    )
    change = F.try_divide(F.col("close_avg"), F.col("prev_close_avg")) - F.lit(1.0)
    return compared.select(*MONTH_KEY, "close_avg", "prev_close_avg", change.alias("change"))
