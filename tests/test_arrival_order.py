"""Arrival order: late quotes, renames, and the running scans behind them.

Symbols, names and prices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.operators import enrich as en
from tickflow.operators import monthly as mo
from tickflow.operators import scans
from tickflow.operators import windows as wi
from tickflow.operators.enrich import ENRICHED_COLUMNS

ENRICHED_SCHEMA = (
    "seq BIGINT, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume DOUBLE, stock STRING, stock_name STRING"
)


def _quote(seq, day, stock, low, high, close=1.0, name="N"):
    return (seq, day, float(close), float(high), float(low), float(close), float(close), 1.0, stock, name)


def test_late_quote_leaves_only_closed_windows(spark):
    rows = [
        _quote(1, dt.date(2020, 3, 11), "BBB", 99, 100),
        _quote(2, dt.date(2020, 3, 9), "AAA", 50, 100),
        _quote(3, dt.date(2020, 3, 9), "CCC", 50, 100),
    ]
    enriched = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    windows = wi.on_time_windows(enriched, width=1000, days=3, keep=["low", "high"])
    anomalies = wi.on_time_anomalies(windows, 3, 40).collect()
    starts = sorted((r.stock, str(r.start_date)) for r in anomalies)
    assert starts == [("AAA", "2020-03-09"), ("CCC", "2020-03-09")]
    late = {r.seq: r for r in wi.late_quote_report(windows).collect()}
    assert set(late) == {2, 3}
    assert late[2].windows_dropped == 2 and late[2].lateness_days == 2
    # Late quotes still count fully in the monthly summary.
    months = mo.monthly_summary(enriched).count()
    assert months == 3


def test_rename_splits_month_by_arrival(spark):
    lines = spark.createDataFrame(
        [(2, "AAA", "Alpha"), (4, "AAA", "Alpha New")], "seq BIGINT, stock STRING, stock_name STRING"
    )
    quotes = spark.createDataFrame(
        [
            (1, dt.date(2020, 3, 2), 10.0, 10.0, 10.0, 10.0, 10.0, 1.0, "AAA"),
            (3, dt.date(2020, 3, 3), 20.0, 20.0, 20.0, 20.0, 20.0, 1.0, "AAA"),
            (5, dt.date(2020, 3, 4), 30.0, 30.0, 30.0, 30.0, 30.0, 1.0, "AAA"),
        ],
        "seq BIGINT, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "adj_close DOUBLE, volume DOUBLE, stock STRING",
    )
    named = en.enrich_as_of_arrival(quotes, lines)
    assert {r.seq: r.stock_name for r in named.collect()} == {3: "Alpha", 5: "Alpha New"}
    months = {r.stock_name: r.close_avg for r in mo.monthly_summary(named).collect()}
    assert months == {"Alpha": 20.0, "Alpha New": 30.0}
    early = en.quotes_before_symbol(quotes, lines).collect()
    assert [(r.stock, r.dropped_quotes, r.first_symbol_seq) for r in early] == [("AAA", 1, 2)]


def test_two_level_scan_equals_single_window(spark):
    rnd = random.Random(7)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice("ABC"), float(rnd.randint(-50, 50))) for i in range(400)]
    df = spark.createDataFrame(rows, "seq BIGINT, g STRING, v DOUBLE").dropDuplicates(["seq"])
    for width in (1, 7, 50, 10_000):
        out = scans.running_aggregates(
            df, ["g"], ["seq"], [F.floor(F.col("seq") / F.lit(width))],
            [scans.Measure("s", "sum", "v"), scans.Measure("n", "count"),
             scans.Measure("lo", "min", "v"), scans.Measure("hi", "max", "v")],
        )
        w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        ref = df.select(
            "seq", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"),
            F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"),
        )
        got = {r.seq: (r.s, r.n, r.lo, r.hi) for r in out.collect()}
        want = {r.seq: (r.s, r.n, r.lo, r.hi) for r in ref.collect()}
        assert got == want, width


def test_global_scan_without_groups(spark):
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=(s * 37) % 23)) for s in range(1, 300)]
    df = spark.createDataFrame(rows, "seq BIGINT, date DATE")
    out = scans.running_aggregates(
        df, [], ["seq"], [F.floor(F.col("seq") / F.lit(16))], [scans.Measure("m", "max", "date")]
    )
    got = {r.seq: r.m for r in out.collect()}
    best = None
    for seq, day in rows:
        best = day if best is None or day > best else best
        assert got[seq] == best


def test_update_log_ends_with_final_values(spark, sf001):
    from tickflow.plans.batch import Feeds

    feeds = Feeds(spark, sf001)
    log = mo.monthly_update_log(feeds.enriched_as_of, 5_000_000)
    last = log.groupBy(*mo.MONTH_KEY).agg(F.max_by(F.struct("close_avg", "volume_sum"), "seq").alias("v"))
    final = mo.monthly_summary(feeds.enriched_as_of)
    joined = last.join(final, mo.MONTH_KEY)
    bad = joined.filter(
        (F.abs(F.col("v.close_avg") - F.col("close_avg")) > 1e-9 * F.abs(F.col("close_avg")) + 1e-12)
        | (F.col("v.volume_sum") != F.col("volume_sum"))
    )
    assert bad.count() == 0
    assert joined.count() == final.count()


def test_enriched_columns(spark, sf001):
    from tickflow.plans.batch import enrich_as_of_arrival

    assert enrich_as_of_arrival(spark, sf001).columns == ENRICHED_COLUMNS


def test_name_intervals_follow_next_line(spark):
    rows = [(s, "AAA" if s % 3 else "BBB", f"n{s}") for s in range(1, 200)]
    symbols = spark.createDataFrame(rows, "seq BIGINT, stock STRING, stock_name STRING")
    for width in (1, 5, 1000):
        got = {r.from_seq: r.to_seq for r in en.name_intervals(symbols, width).collect()}
        w = Window.partitionBy("stock").orderBy("seq")
        want = {r.seq: r.nxt for r in symbols.select("seq", F.lead("seq").over(w).alias("nxt")).collect()}
        assert got == want, width
