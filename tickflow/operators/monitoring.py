"""Reports on the feeds and the live job: missing history, late alerts and lines never published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.expressions import swing_ratio
from tickflow.operators.joins import lookup_join
from tickflow.operators.quotes import data_lines, is_valid_quote
from tickflow.operators.windows import (
    ANOMALY_COLUMNS,
    WINDOW_KEY,
    check_parameters,
    explode_windows,
    hopping_range,
    threshold,
)

# Ratios closer than this are equal.
SAME_RATIO = 1e-9

# Arrival positions per block in which quotes look for the micro-batches that read them.
BATCH_BLOCK = 10_000


def quote_history_gaps(enriched: DataFrame) -> DataFrame:
    """Runs of trading days between a stock's first and last quote on which it has none.

    A trading day is a date on which any stock has a quote. Per run: its first and last
    trading day and their number. Each stock is reduced to its distinct dates first, so the
    calendar bounds every window.
    """
    days = enriched.groupBy("stock", "date").agg(F.max("stock_name").alias("stock_name"))
    in_order = Window.orderBy("date")
    calendar = days.select("date").distinct().select(
        "date",
        F.row_number().over(in_order).alias("_day"),
        F.lag("date").over(in_order).alias("_day_before"),
        F.lead("date").over(in_order).alias("_day_after"),
    )
    previous = F.lag(F.struct("_day", "_day_after")).over(Window.partitionBy("stock").orderBy("date"))
    return (
        lookup_join(days, calendar, ["date"])
        .withColumn("_previous", previous)
        .withColumn("missing_days", (F.col("_day") - F.col("_previous._day") - 1).cast("bigint"))
        .filter("missing_days > 0")
        .select(
            "stock",
            "stock_name",
            F.col("_previous._day_after").alias("first_missing"),
            F.col("_day_before").alias("last_missing"),
            "missing_days",
        )
    )


def _block_of(seq: str) -> Column:
    return F.floor(F.col(seq) / F.lit(BATCH_BLOCK))


def _published_by_block(live_batches: DataFrame) -> DataFrame:
    """The micro-batches that were published, once for each block of positions they read from."""
    return live_batches.filter(F.col("published_at").isNotNull()).select(
        "batch_id", "published_at", "from_seq", "to_seq",
        F.explode(F.sequence(_block_of("from_seq"), _block_of("to_seq"))).alias("_block"),
    )


def _with_times_published(lines: DataFrame, live_batches: DataFrame) -> DataFrame:
    """Data lines with ``times_published`` and ``_piece``.

    A piece starts where a block or a micro-batch starts or ends, so all its lines were
    published equally often. Lines find their micro-batches in a short list per block.
    """
    read = _published_by_block(live_batches).groupBy("_block").agg(
        F.collect_list(F.struct("from_seq", "to_seq")).alias("_read")
    )
    placed = lookup_join(data_lines(lines).withColumn("_block", _block_of("seq")), read, ["_block"], "left")
    seq = F.col("seq")
    covering = F.filter("_read", lambda b: seq.between(b["from_seq"], b["to_seq"]))
    edges = F.flatten(F.transform("_read", lambda b: F.array(b["from_seq"], b["to_seq"] + 1)))
    return placed.withColumns({
        "times_published": F.when(F.col("_read").isNull(), 0).otherwise(F.size(covering)).cast("bigint"),
        "_piece": F.greatest(F.col("_block") * BATCH_BLOCK, F.array_max(F.filter(edges, lambda edge: edge <= seq))),
    }).drop("_read", "_block")


def unpublished_lines(lines: DataFrame, live_batches: DataFrame) -> DataFrame:
    """The data lines that no published micro-batch read, in the columns of ``lines``."""
    counted = _with_times_published(lines, live_batches)
    return counted.filter("times_published = 0").select(*lines.columns)


def live_run_coverage(lines: DataFrame, live_batches: DataFrame) -> DataFrame:
    """Ranges of quote lines that a live run never published, or published more than once.

    A range holds neighbouring data lines of a file that were published equally often;
    ``quotes`` counts those that can change a result. Lines are first reduced to pieces
    between the ends of micro-batches, so a file costs a few rows however long it is.
    """
    valid = is_valid_quote(F.col("line"), F.split(F.col("line"), ",", -1))
    pieces = (
        _with_times_published(lines.select("src_file", "seq", "line_no", "line"), live_batches)
        .groupBy("src_file", "_piece", "times_published")
        .agg(
            F.min("seq").alias("from_seq"), F.max("seq").alias("to_seq"),
            F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("quotes"),
        )
    )
    in_file = Window.partitionBy("src_file").orderBy("from_seq")
    changed = ~F.col("times_published").eqNullSafe(F.lag("times_published").over(in_file))
    return (
        pieces.withColumn("_changed", changed.cast("int"))
        .withColumn("_range", F.sum("_changed").over(in_file))
        .filter("times_published <> 1")
        .groupBy("src_file", "_range", "times_published")
        .agg(
            F.min("from_seq").alias("from_seq"), F.max("to_seq").alias("to_seq"),
            F.sum("lines").alias("lines"), F.sum("quotes").alias("quotes"),
        )
        .select("src_file", "from_seq", "to_seq", "times_published", "lines", "quotes")
    )


def anomaly_alert_latency(first_alerts: DataFrame, live_batches: DataFrame) -> DataFrame:
    """Per alert, when the live job first published it and how long after its quote arrived.

    The micro-batches that read a quote are those whose range of arrival positions holds
    it; batches and alerts meet in blocks of positions. An alert that no batch published
    has nulls.
    """
    batches = _published_by_block(live_batches)
    alerts = first_alerts.select(*WINDOW_KEY, "first_seq", "first_arrived_at")
    published = (
        alerts.withColumn("_block", _block_of("first_seq"))
        .join(batches, "_block")
        .filter(F.col("first_seq").between(F.col("from_seq"), F.col("to_seq")))
        .groupBy(*WINDOW_KEY)
        .agg(F.min(F.struct("published_at", "batch_id")).alias("_by"))
    )
    micros = F.unix_micros(F.col("published_at").cast("timestamp")) - F.unix_micros(
        F.col("first_arrived_at").cast("timestamp")
    )
    return (
        alerts.join(published, WINDOW_KEY, "left")
        .select(*alerts.columns, "_by.batch_id", "_by.published_at")
        .withColumn("latency_seconds", micros / F.lit(1e6))
    )


def adjusted_anomaly_check(enriched: DataFrame, days: int = 3, percent: float = 40) -> DataFrame:
    """Whether each price-swing anomaly is still one at prices adjusted for splits.

    A quote's low and high are scaled by its adj_close / close; suspended days (a close of
    0) don't count. Both the quoted and the adjusted extremes of every window come from one
    aggregation, so the quotes are read once and no anomaly looks for its quotes again.
    """
    check_parameters(days, percent)
    factor = F.when(F.col("close") > 0, F.col("adj_close") / F.col("close"))
    rows = enriched.select(
        "stock", "stock_name", "date", "low", "high",
        (F.col("low") * factor).alias("_low"), (F.col("high") * factor).alias("_high"),
    )
    ranges = explode_windows(rows, days).groupBy(*WINDOW_KEY).agg(
        swing_ratio(F.min("low"), F.max("high")).alias("high_low_diff"),
        F.min("_low").alias("adjusted_low"),
        F.max("_high").alias("adjusted_high"),
    )
    adjusted = swing_ratio(F.col("adjusted_low"), F.col("adjusted_high"))
    return (
        ranges.filter(F.col("high_low_diff") > threshold(percent))
        .withColumn("adjusted_diff", adjusted)
        .withColumn("confirmed", F.coalesce(F.col("adjusted_diff") > threshold(percent), F.lit(False)))
    )


def live_anomaly_reconciliation(
    enriched: DataFrame, live_windows: DataFrame, days: int = 3, percent: float = 40
) -> DataFrame:
    """Which anomalies the live job missed or understated, and why.

    ``enriched`` has all quotes with current names, ``live_windows`` the live job's view of
    each quote and window, with low and high. Per anomaly, quotes can be lost in three ways:
    they came after the window had closed (``late_quotes``), before their symbol was listed
    (``unnamed_quotes``), or a rename split the window (``live_names`` above 1).
    """
    on_time = F.col("on_time")
    by_name = live_windows.groupBy(*WINDOW_KEY).agg(
        swing_ratio(F.min(F.when(on_time, F.col("low"))), F.max(F.when(on_time, F.col("high")))).alias("_diff"),
        F.count_if(on_time).alias("_on_time"),
        F.count(F.lit(1)).alias("_named"),
    )
    live = by_name.groupBy("stock", "start_date").agg(
        F.max(F.when(F.col("_diff") > threshold(percent), F.col("_diff"))).alias("live_diff"),
        F.sum(F.col("_named") - F.col("_on_time")).alias("late_quotes"),
        F.sum("_named").alias("_named"),
        F.count_if(F.col("_on_time") > 0).alias("live_names"),
    )
    anomalies = hopping_range(enriched, days).filter(F.col("high_low_diff") > threshold(percent))
    found = anomalies.select(*ANOMALY_COLUMNS, "quotes").join(live, ["stock", "start_date"], "left")
    status = (
        F.when(F.col("live_diff").isNull(), "missed")
        .when(F.col("live_diff") < F.col("high_low_diff") - SAME_RATIO, "understated")
        .otherwise("equal")
    )

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return found.select(
        *WINDOW_KEY, "high_low_diff", "live_diff", status.alias("status"),
        count("late_quotes").alias("late_quotes"),
        (F.col("quotes") - count("_named")).alias("unnamed_quotes"),
        count("live_names").alias("live_names"),
    )
