"""Properties of the window jobs over the sf0.01 tables."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tickflow.operators import windows as wi
from tickflow.plans import batch
from tickflow.plans.batch import Feeds


def test_quantiles_within_rank_bound(spark, sf001):
    ranges = wi.hopping_range(Feeds(spark, sf001).enriched, 3)
    ratios = sorted(r[0] for r in ranges.filter("high_low_diff IS NOT NULL").select("high_low_diff").collect())
    n = len(ratios)
    rows = batch.swing_ratio_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.windows == n
        below = bisect.bisect_left(ratios, r.value) / n
        at_or_below = bisect.bisect_right(ratios, r.value) / n
        assert below <= r.q + 0.001 and at_or_below >= r.q - 0.001
        assert ratios[0] <= r.value <= ratios[-1]


def test_daily_range_is_one_day_window(spark, sf001):
    enriched = Feeds(spark, sf001).enriched
    daily = wi.daily_range(enriched).select("stock", "stock_name", F.col("date").alias("start_date"),
                                            "low", "high", "high_low_diff", "quotes")
    one_day = wi.hopping_range(enriched, 1).drop("end_date")
    assert daily.exceptAll(one_day).count() == 0 and one_day.exceptAll(daily).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in batch.monthly_summary_as_of_arrival(spark, sf001).collect()))
            results.append(sorted(tuple(r) for r in batch.on_time_anomalies(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[2] and results[1] == results[3]


def test_each_quote_lies_in_d_windows_away_from_origin(spark, sf001):
    windows = batch.on_time_windows(spark, sf001)
    per_quote = windows.groupBy("seq", "date").count()
    far = per_quote.filter(F.col("date") >= F.lit("1960-01-03"))
    assert far.filter("count <> 3").count() == 0


def test_sweep_counts_never_grow_with_threshold(spark, sf001):
    rows = batch.anomaly_parameter_sweep(spark, sf001).collect()
    assert len(rows) == 24
    by_days = {}
    for r in rows:
        by_days.setdefault(r.days, []).append((r.percent, r.anomalies, r.windows))
    for days, vals in by_days.items():
        vals.sort()
        counts = [a for _, a, _ in vals]
        assert counts == sorted(counts, reverse=True), days
        assert len({w for _, _, w in vals}) == 1


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in batch.on_time_anomalies(spark, sf001).collect()))
            results.append(sorted(tuple(r) for r in batch.quote_event_time(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[2] == results[4]
    assert results[1] == results[3] == results[5]
