"""Hopping day windows, price-swing anomalies and lateness.

A window is the calendar range [start_date, start_date + D) and advances
one day at a time, so a quote dated d lies in the D windows starting
d - D + 1 .. d; no window starts before the 1960-01-01 origin.

The windowed range fans each row out to its D start dates and aggregates
by (stock, stock_name, start_date) in one shuffle; the map-side partial
aggregation folds the fan-out (and a hot symbol's intraday rows) before
anything is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.expressions import (
    ORIGIN_DATE,
    month_text,
    swing_ratio,
    year_text,
)
from tickflow.operators.scans import Measure, running_aggregates

WINDOW_KEY = ["stock", "stock_name", "start_date"]
ANOMALY_COLUMNS = ["stock", "stock_name", "start_date", "end_date", "low", "high", "high_low_diff"]


def check_parameters(days: int, percent: float | None = None) -> None:
    if int(days) != days or days < 1:
        raise ValueError(f"window length must be a whole number of days >= 1, got {days}")
    if percent is not None and percent < 0:
        raise ValueError(f"threshold percent must be >= 0, got {percent}")


def threshold(percent: float) -> Column:
    return F.lit(percent / 100.0)


def window_starts(date: Column, days: int) -> Column:
    """Start dates of the windows holding ``date`` that do not precede the origin."""
    starts = F.sequence(F.date_sub(date, days - 1), date)
    return F.filter(starts, lambda s: s >= F.lit(ORIGIN_DATE))


def explode_windows(rows: DataFrame, days: int, date_col: str = "date") -> DataFrame:
    """One row per (row, window start) with start_date and end_date."""
    check_parameters(days)
    out = rows.withColumn("start_date", F.explode(window_starts(F.col(date_col), days)))
    return out.withColumn("end_date", F.date_add(F.col("start_date"), days))


def range_from_rows(exploded: DataFrame, days: int, count_col: str | None = None) -> DataFrame:
    """Aggregate window rows to low/high/ratio/quotes per window."""
    quotes = F.sum(count_col) if count_col else F.count(F.lit(1))
    agg = exploded.groupBy(*WINDOW_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), quotes.cast("bigint").alias("quotes")
    )
    return agg.select(
        "stock", "stock_name", "start_date",
        F.date_add(F.col("start_date"), days).alias("end_date"),
        "low", "high",
        swing_ratio(F.col("low"), F.col("high")).alias("high_low_diff"),
        "quotes",
    )


def hopping_range(enriched: DataFrame, days: int = 3) -> DataFrame:
    """Lowest low, highest high, swing ratio and row count per D-day window."""
    rows = enriched.select("stock", "stock_name", "date", "low", "high")
    return range_from_rows(explode_windows(rows, days), days)


def daily_range(enriched: DataFrame) -> DataFrame:
    """The one-day case of the windowed range, keyed by date."""
    agg = enriched.groupBy("stock", "stock_name", "date").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.count(F.lit(1)).alias("quotes")
    )
    return agg.select(
        "stock", "stock_name", "date", "low", "high",
        swing_ratio(F.col("low"), F.col("high")).alias("high_low_diff"), "quotes",
    )


def anomalies_from_ranges(ranges: DataFrame, percent: float = 40) -> DataFrame:
    """Windows whose swing is strictly above percent / 100 (null ratios never pass)."""
    check_parameters(1, percent)
    return ranges.filter(F.col("high_low_diff") > threshold(percent)).select(*ANOMALY_COLUMNS)


def price_swing_anomalies(enriched: DataFrame, days: int = 3, percent: float = 40) -> DataFrame:
    return anomalies_from_ranges(hopping_range(enriched, days), percent)


def with_stream_day(enriched: DataFrame, width: int, one_block: bool = False) -> DataFrame:
    """Add stream_day: the newest date among named quotes up to each seq.

    A running maximum over the whole feed, computed as a two-level scan so
    no single task sees more than one block of seq.
    """
    return running_aggregates(
        enriched,
        group=[],
        order=["seq"],
        buckets=[F.floor(F.col("seq") / F.lit(width))],
        measures=[Measure("stream_day", "max", "date")],
        one_block=one_block,
    )


def on_time_windows(
    enriched: DataFrame, width: int, days: int = 3, grace_days: int = 0, keep: list[str] | None = None
) -> DataFrame:
    """Per quote and window: whether the window was still open when the quote arrived.

    A window is open while end_date + grace > stream_day. ``keep`` carries
    extra quote columns (for example low, high) through.
    """
    keep = keep or []
    clocked = with_stream_day(
        enriched.select("seq", "stock", "stock_name", "date", *keep), width
    )
    exploded = explode_windows(clocked, days)
    on_time = F.date_add(F.col("end_date"), grace_days) > F.col("stream_day")
    return exploded.select(
        "seq", "stock", "stock_name", "date", "start_date", "end_date",
        on_time.alias("on_time"), "stream_day", *keep,
    )


def on_time_anomalies(windows: DataFrame, days: int = 3, percent: float = 40) -> DataFrame:
    """Anomalies over the on-time window rows (rows must carry low and high)."""
    on_time = windows.filter(F.col("on_time"))
    return anomalies_from_ranges(range_from_rows(on_time, days), percent)


def late_quote_report(windows: DataFrame) -> DataFrame:
    """Quotes left out of at least one window, with lateness in days."""
    late = windows.filter(~F.col("on_time"))
    agg = late.groupBy("seq", "stock", "stock_name", "date", "stream_day").agg(
        F.count(F.lit(1)).cast("int").alias("windows_dropped")
    )
    return agg.select(
        "seq", "stock", "stock_name", "date", "stream_day",
        F.datediff(F.col("stream_day"), F.col("date")).alias("lateness_days"),
        "windows_dropped",
    )


def anomaly_update_log(windows: DataFrame, width: int, percent: float = 40) -> DataFrame:
    """Each on-time window row's window values so far, kept when above the threshold.

    Windows carry ``arrived_at`` through when the input rows have it.
    """
    extra = ["arrived_at"] if "arrived_at" in windows.columns else []
    on_time = windows.filter(F.col("on_time")).select(
        "seq", *WINDOW_KEY, "end_date", "low", "high", *extra
    )
    running = running_aggregates(
        on_time,
        group=WINDOW_KEY,
        order=["seq"],
        buckets=[F.floor(F.col("seq") / F.lit(width))],
        measures=[Measure("r_low", "min", "low"), Measure("r_high", "max", "high")],
    )
    logged = running.select(
        "seq", *WINDOW_KEY, "end_date",
        F.col("r_low").alias("low"), F.col("r_high").alias("high"),
        swing_ratio(F.col("r_low"), F.col("r_high")).alias("high_low_diff"),
        *extra,
    )
    return logged.filter(F.col("high_low_diff") > threshold(percent))


def anomaly_first_alert(update_log: DataFrame) -> DataFrame:
    """Per logged window: the first quote that pushed it over, and its final ratio."""
    return update_log.groupBy(*WINDOW_KEY).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("arrived_at", "seq").alias("first_arrived_at"),
        F.min_by("high_low_diff", "seq").alias("first_diff"),
        F.max_by("high_low_diff", "seq").alias("final_diff"),
    )


def latest_anomalies(view: DataFrame, n: int = 5) -> DataFrame:
    """The n anomalies with the newest window end overall."""
    return view.orderBy(
        F.col("end_date").desc(), F.col("stock").asc(), F.col("stock_name").asc()
    ).limit(n)


def latest_anomaly_per_stock(anomalies: DataFrame) -> DataFrame:
    """Per symbol: its newest anomaly (smallest name on ties) and its anomaly count.

    One aggregation: the winning row is the minimum by (-end_date, name).
    """
    cols = [c for c in ANOMALY_COLUMNS if c != "stock"]
    pick = F.struct((-F.unix_date(F.col("end_date"))).alias("k"), F.col("stock_name").alias("n"))
    agg = anomalies.groupBy("stock").agg(
        F.min_by(F.struct(*cols), pick).alias("_r"), F.count(F.lit(1)).alias("anomalies")
    )
    return agg.select("stock", *[F.col(f"_r.{c}").alias(c) for c in cols], "anomalies")


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Runs of anomalous windows on consecutive start dates, per (stock, name).

    Gaps-and-islands: start_date minus the row's rank is constant along a
    run. The window holds one row per anomalous day of a company, bounded
    by the calendar rather than by trading volume.
    """
    w = Window.partitionBy("stock", "stock_name").orderBy("start_date")
    island = F.date_sub(F.col("start_date"), F.row_number().over(w).cast("int"))
    tagged = anomalies.withColumn("_island", island)
    return tagged.groupBy("stock", "stock_name", "_island").agg(
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("high_low_diff").alias("peak_diff"),
    ).drop("_island")


def anomaly_counts_by_month(anomalies: DataFrame) -> DataFrame:
    """Anomalous windows per (year, month of start_date, stock)."""
    return (
        anomalies.select(
            year_text(F.col("start_date")).alias("year"),
            month_text(F.col("start_date")).alias("month"),
            "stock", "high_low_diff",
        )
        .groupBy("year", "month", "stock")
        .agg(F.count(F.lit(1)).alias("anomalies"), F.max("high_low_diff").alias("peak_diff"))
    )


def anomaly_parameter_sweep(
    enriched: DataFrame,
    days_grid: list[int] = (1, 2, 3, 5, 10, 20),
    percent_grid: list[int] = (20, 40, 60, 80),
) -> DataFrame:
    """Window and anomaly counts for every (D, P) of a grid in one pass.

    Quotes are first folded to one row per company and day. A window takes its range
    from its first day with quotes, as running ranges over the days from there on, so
    that only the day rows are shuffled, whatever the grid. Counts per P are conditional
    counts.
    """
    for d in days_grid:
        check_parameters(d)
    daily = enriched.groupBy("stock", "stock_name", "date").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    company = Window.partitionBy("stock", "stock_name").orderBy("_day")
    ratios = []
    for length in range(1, max(days_grid) + 1):
        ahead = company.rangeBetween(0, length - 1)
        ratios.append(swing_ratio(F.min("low").over(ahead), F.max("high").over(ahead)))
    since_last = F.col("_day") - F.lag("_day").over(company)
    ranged = daily.withColumn("_day", F.unix_date("date")).select(
        "stock", "date", F.array(*ratios).alias("_ratios"), since_last.alias("_since")
    )
    # A window of D days that starts k days before its first quotes sees D - k days from there on.
    pairs = F.array(*[
        F.struct(F.lit(d).alias("days"), F.lit(k).alias("k")) for d in days_grid for k in range(d)
    ])
    starts = F.filter(
        pairs,
        lambda p: (F.col("_since").isNull() | (p["k"] < F.col("_since")))
        & (F.date_sub("date", p["k"]) >= F.lit(ORIGIN_DATE)),
    )
    windows = ranged.select("stock", "_ratios", F.explode(starts).alias("_p")).select(
        "stock", "_p.days", F.get("_ratios", F.col("_p.days") - F.col("_p.k") - 1).alias("high_low_diff")
    )
    # Per (D, stock): window count, anomalies per P and the largest ratio. A
    # stock has anomalies at P exactly when its largest ratio exceeds P, so
    # distinct stocks become conditional counts (no distinct aggregation).
    per_stock = windows.groupBy("days", "stock").agg(
        F.count(F.lit(1)).alias("windows"),
        F.max("high_low_diff").alias("_peak"),
        *[F.count_if(F.col("high_low_diff") > threshold(p)).alias(f"a{p}") for p in percent_grid],
    )
    aggs = [F.sum("windows").alias("windows")]
    for p in percent_grid:
        aggs.append(F.sum(f"a{p}").alias(f"a{p}"))
        aggs.append(F.count_if(F.col("_peak") > threshold(p)).alias(f"s{p}"))
    per_days = per_stock.groupBy("days").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(p).alias("percent"), F.col(f"a{p}").alias("anomalies"), F.col(f"s{p}").alias("stocks")
        )
        for p in percent_grid
    ])
    found = per_days.select("days", "windows", F.explode(rows).alias("_r")).select(
        "days", "_r.percent", "windows", "_r.anomalies", "_r.stocks"
    )
    grid = enriched.sparkSession.createDataFrame(
        [(d, p) for d in days_grid for p in percent_grid], "days INT, percent INT"
    )
    # A window length without any window has its rows too.
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("windows", "anomalies", "stocks")]
    return grid.join(found, ["days", "percent"], "left").select("days", "percent", *counts)


def swing_ratio_quantiles(
    ranges: DataFrame, quantiles: list[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000
) -> DataFrame:
    """Approximate quantiles of the window swing ratio (mergeable sketches, one pass).

    With ``accuracy`` a, the rank error is at most n / a.
    """
    ratios = ranges.filter(F.col("high_low_diff").isNotNull())
    agg = ratios.agg(
        F.percentile_approx("high_low_diff", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("windows"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"), "windows"
    ).select(F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "windows")
