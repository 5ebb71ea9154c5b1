"""Batch jobs over a data folder holding the feed tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame;
nothing is collected. The shared steps (typed quotes, parsed symbols, the
two enrichments) are built once per call by :class:`Feeds`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import enrich as en
from tickflow.operators import monitoring
from tickflow.operators import monthly as mo
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators import windows as wi
from tickflow.operators.scans import block_width
from tickflow.sources import tables

DAYS = 3
PERCENT = 40


class Feeds:
    """The feed tables of one data folder and the steps every job shares."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def quote_lines(self) -> DataFrame:
        return tables.quote_lines(self.spark, self.data_dir)

    @cached_property
    def symbol_lines(self) -> DataFrame:
        return tables.symbol_lines(self.spark, self.data_dir)

    @cached_property
    def feed_files(self) -> DataFrame:
        return tables.feed_files(self.spark, self.data_dir)

    @cached_property
    def quotes(self) -> DataFrame:
        """Typed quotes with no reject reason."""
        return qu.valid_quotes(self.quote_lines)

    @cached_property
    def symbols(self) -> DataFrame:
        """Parsed (seq, stock, stock_name) symbol lines."""
        return sy.parse_symbol_lines(self.symbol_lines)

    @cached_property
    def names(self) -> DataFrame:
        """Current symbol table (latest name per symbol)."""
        return sy.latest_names(self.symbols)

    @cached_property
    def enriched(self) -> DataFrame:
        """Quotes named with the current symbol table."""
        return en.enrich_quotes(self.quotes, self.names)

    @cached_property
    def symbol_width(self) -> int:
        """Seq block width for scans over symbol lines (from the raw seq column)."""
        return block_width(self.symbol_lines, "seq")

    @cached_property
    def enriched_as_of(self) -> DataFrame:
        """Quotes named as of arrival."""
        return en.enrich_as_of_arrival(self.quotes, self.symbols, width=self.symbol_width)

    @cached_property
    def seq_width(self) -> int:
        """Seq block width for the two-level scans, from the quote feed's seq range."""
        return block_width(self.quote_lines, "seq")

    def on_time_windows(self, keep: list[str] | None = None, days: int = DAYS) -> DataFrame:
        return wi.on_time_windows(self.enriched_as_of, self.seq_width, days, keep=keep)

    def on_time_anomalies(self, days: int = DAYS, percent: float = PERCENT) -> DataFrame:
        windows = self.on_time_windows(keep=["low", "high"], days=days)
        return wi.on_time_anomalies(windows, days, percent)

    def anomaly_update_log(self, days: int = DAYS, percent: float = PERCENT) -> DataFrame:
        quotes = qu.valid_quotes(self.quote_lines, keep=["arrived_at"])
        enriched = en.enrich_as_of_arrival(quotes, self.symbols, width=self.symbol_width)
        windows = wi.on_time_windows(
            enriched, self.seq_width, days, keep=["low", "high", "arrived_at"]
        )
        return wi.anomaly_update_log(windows, self.seq_width, percent)

    def monthly_as_of(self) -> DataFrame:
        return mo.monthly_summary(self.enriched_as_of)


# ---------------------------------------------------------------- quote lines


def valid_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote lines that pass the feed's line pattern."""
    return qu.valid_quote_lines(Feeds(spark, data_dir).quote_lines)


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote data line typed, or given a reject reason."""
    return qu.parse_quotes(Feeds(spark, data_dir).quote_lines)


def quote_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with their event day counted from 1960-01-01."""
    return qu.quote_event_time(Feeds(spark, data_dir).quotes)


def quote_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected quote lines per file and reason."""
    return qu.quote_reject_summary(Feeds(spark, data_dir).quote_lines)


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and date range per listed quote file."""
    feeds = Feeds(spark, data_dir)
    return qu.file_ingest_audit(feeds.quote_lines, feeds.feed_files)


def repeated_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote line texts delivered more than once."""
    return qu.repeated_quote_lines(Feeds(spark, data_dir).quote_lines)


# ---------------------------------------------------------------- symbols


def parse_symbol_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, stock, stock_name) from the symbol feed, reading quoted CSV fields."""
    return Feeds(spark, data_dir).symbols


def parse_symbols_plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol lines split at every comma, flagged where the CSV reading differs."""
    return sy.parse_symbols_plain_split(Feeds(spark, data_dir).symbol_lines)


def symbol_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each symbol has carried."""
    return sy.symbol_rename_history(Feeds(spark, data_dir).symbols)


def symbol_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol lines with no symbol or no usable name."""
    return sy.symbol_line_audit(Feeds(spark, data_dir).symbol_lines)


# ---------------------------------------------------------------- enrichment


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes named with the current symbol table."""
    return Feeds(spark, data_dir).enriched.select(*en.ENRICHED_COLUMNS)


def enrich_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes named as of their arrival."""
    return Feeds(spark, data_dir).enriched_as_of.select(*en.ENRICHED_COLUMNS)


def unknown_symbol_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes whose symbol never appears in the symbol feed."""
    feeds = Feeds(spark, data_dir)
    return en.unknown_symbol_quotes(feeds.quotes, feeds.symbols)


def quotes_before_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes that arrived before their symbol was first listed."""
    feeds = Feeds(spark, data_dir)
    return en.quotes_before_symbol(feeds.quotes, feeds.symbols)


# ---------------------------------------------------------------- monthly


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary over quotes named with the current symbol table."""
    return mo.monthly_summary(Feeds(spark, data_dir).enriched)


def monthly_summary_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary over quotes named as of arrival."""
    return Feeds(spark, data_dir).monthly_as_of()


def monthly_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly view's values after each named quote, in arrival order."""
    feeds = Feeds(spark, data_dir)
    return mo.monthly_update_log(feeds.enriched_as_of, feeds.seq_width)


def monthly_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each company's average close (names as of arrival)."""
    return mo.monthly_close_change(Feeds(spark, data_dir).monthly_as_of())


# ---------------------------------------------------------------- windows


def hopping_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, high, swing ratio and quote count per 3-day window."""
    return wi.hopping_range(Feeds(spark, data_dir).enriched, DAYS)


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, high, swing ratio and quote count per company and day."""
    return wi.daily_range(Feeds(spark, data_dir).enriched)


def price_swing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-day windows with a swing above 40 % of the high."""
    return wi.price_swing_anomalies(Feeds(spark, data_dir).enriched, DAYS, PERCENT)


def on_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote and window: whether the window was still open on arrival."""
    out = Feeds(spark, data_dir).on_time_windows()
    return out.select("seq", "stock", "stock_name", "date", "start_date", "end_date", "on_time")


def on_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies as the live job reports them (names as of arrival, no late rows)."""
    return Feeds(spark, data_dir).on_time_anomalies()


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that missed some of their windows, and by how much."""
    return wi.late_quote_report(Feeds(spark, data_dir).on_time_windows())


def anomaly_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert changelog: window values each time a quote leaves it above the threshold."""
    return Feeds(spark, data_dir).anomaly_update_log().drop("arrived_at")


def anomaly_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anomaly: the quote that first pushed it over the threshold."""
    return wi.anomaly_first_alert(Feeds(spark, data_dir).anomaly_update_log())


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five anomalies with the newest window end."""
    return wi.latest_anomalies(Feeds(spark, data_dir).on_time_anomalies(), 5)


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest monthly rows."""
    return mo.latest_months(Feeds(spark, data_dir).monthly_as_of(), 5)


def latest_anomaly_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: newest anomaly and anomaly count."""
    return wi.latest_anomaly_per_stock(Feeds(spark, data_dir).on_time_anomalies())


def anomaly_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window and anomaly counts over a grid of window lengths and thresholds."""
    return wi.anomaly_parameter_sweep(Feeds(spark, data_dir).enriched)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive anomalous windows per company."""
    feeds = Feeds(spark, data_dir)
    return wi.anomaly_episodes(wi.price_swing_anomalies(feeds.enriched, DAYS, PERCENT))


def anomaly_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous windows per month and symbol."""
    feeds = Feeds(spark, data_dir)
    return wi.anomaly_counts_by_month(wi.price_swing_anomalies(feeds.enriched, DAYS, PERCENT))


def swing_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the 3-day swing ratio."""
    return wi.swing_ratio_quantiles(wi.hopping_range(Feeds(spark, data_dir).enriched, DAYS))


# ---------------------------------------------------------------- monitoring


def quote_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading days missing from each company's quote history."""
    return monitoring.quote_history_gaps(Feeds(spark, data_dir).enriched)


def anomaly_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert, the time from its quote's arrival to its publication."""
    return monitoring.anomaly_alert_latency(
        anomaly_first_alert(spark, data_dir), tables.live_batches(spark, data_dir)
    )


def adjusted_anomaly_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-swing anomalies, each checked against prices adjusted for splits."""
    return monitoring.adjusted_anomaly_check(Feeds(spark, data_dir).enriched, DAYS, PERCENT)


def live_anomaly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All anomalies against those of the live job, with what the live job lost."""
    feeds = Feeds(spark, data_dir)
    live = feeds.on_time_windows(keep=["low", "high"])
    return monitoring.live_anomaly_reconciliation(feeds.enriched, live, DAYS, PERCENT)
