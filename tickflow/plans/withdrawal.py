"""Take a wrongly delivered quote file back out of the stored results.

A lowest low or highest high can't be undone from the result alone. The store
therefore keeps each file's own share of every month and window: a few numbers per
company instead of its lines. Withdrawing a file merges the other files' shares again,
for the groups that the file touched and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.expressions import swing_ratio
from tickflow.operators import enrich as en
from tickflow.operators import monthly as mo
from tickflow.operators import quotes as qu
from tickflow.operators import windows as wi
from tickflow.operators.joins import lookup_join
from tickflow.plans.batch import DAYS, PERCENT, Feeds
from tickflow.session import new_work_dir
from tickflow.sources.storage import KeyedIndex, batch_paths, write_once
from tickflow.streaming.live import MONTH_STATE_COLUMNS, MONTH_STATE_SCHEMA, WINDOW_STATE_KEY, WINDOW_STATE_SCHEMA

FILE = "src_file"


def merge_windows(shares: DataFrame) -> DataFrame:
    """One row per window from the shares of several files."""
    return shares.groupBy(*WINDOW_STATE_KEY).agg(F.min("low").alias("low"), F.max("high").alias("high"))


def merge_months(shares: DataFrame) -> DataFrame:
    """One row per month and company from the shares of several files."""
    return mo.merge_month_accumulators(shares).select(*MONTH_STATE_COLUMNS)


class WithdrawableResults:
    """Monthly summary and anomalies from which any quote file can be withdrawn."""

    def __init__(self, spark: SparkSession, root: str, days: int = DAYS, percent: float = PERCENT):
        wi.check_parameters(days, percent)
        self.spark = spark
        self.root = root.rstrip("/")
        self.days = days
        self.percent = percent
        self.withdrawn = KeyedIndex(spark, f"{self.root}/withdrawn", [FILE], f"{FILE} STRING, version BIGINT")
        self.months = KeyedIndex(spark, f"{self.root}/months", mo.MONTH_KEY, MONTH_STATE_SCHEMA)
        self.windows = KeyedIndex(spark, f"{self.root}/windows", WINDOW_STATE_KEY, WINDOW_STATE_SCHEMA)

    def _shares(self, kind: str, schema: str) -> DataFrame:
        paths = batch_paths(self.spark, f"{self.root}/{kind}-shares")
        return self.spark.read.schema(f"{FILE} STRING, {schema}").parquet(*paths)

    def store(self, enriched: DataFrame) -> None:
        """Build both results from named quotes that carry their ``src_file``."""
        months = mo.month_accumulators(enriched, by=(FILE,)).select(FILE, *MONTH_STATE_COLUMNS)
        ranges = wi.explode_windows(enriched.select(FILE, "stock", "stock_name", "date", "low", "high"), self.days)
        windows = ranges.groupBy(FILE, *WINDOW_STATE_KEY).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        # Sorted by file, so that a withdrawal reads little of the other files' shares to find its own.
        write_once(months.sortWithinPartitions(FILE), f"{self.root}/month-shares/batch_id=0")
        write_once(windows.sortWithinPartitions(FILE), f"{self.root}/window-shares/batch_id=0")
        self.months.upsert(merge_months(self._shares("month", MONTH_STATE_SCHEMA)), 0)
        self.windows.upsert(merge_windows(self._shares("window", WINDOW_STATE_SCHEMA)), 0)

    def withdraw(self, src_file: str) -> None:
        """Take a file's quotes out of both results.

        A file that is unknown, has no valid quotes or is withdrawn already changes
        nothing. After a stop halfway, the same call completes the withdrawal.
        """
        versions = {r[FILE]: r.version for r in self.withdrawn.current().collect()}
        version = versions.get(src_file, len(versions) + 1)
        if src_file not in versions:
            if self._shares("month", MONTH_STATE_SCHEMA).filter(F.col(FILE) == src_file).isEmpty():
                return
            row = self.spark.createDataFrame([(src_file, version)], self.withdrawn.schema)
            self.withdrawn.upsert(row, version)
        for index, kind, merge in (
            (self.months, "month", merge_months), (self.windows, "window", merge_windows),
        ):
            if index.has_batch(version):
                continue
            shares = self._shares(kind, index.schema)
            touched = shares.filter(F.col(FILE) == src_file).select(*index.key)
            gone = self.withdrawn.current().select(FILE)
            others = lookup_join(shares.join(touched, index.key, "left_semi"), gone, [FILE], "left_anti")
            # A group that no other file has is stored without values, which hides it.
            index.upsert(touched.join(merge(others), index.key, "left").select(*index.columns), version)

    def monthly(self) -> DataFrame:
        """The monthly summary without the withdrawn files."""
        return mo.finish_months(self.months.current().filter("quotes IS NOT NULL"))

    def anomalies(self) -> DataFrame:
        """The anomalies without the withdrawn files."""
        ranges = self.windows.current().withColumn("high_low_diff", swing_ratio(F.col("low"), F.col("high")))
        return wi.anomalies_from_ranges(ranges, self.percent)


def withdraw_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly summary after the quote file that was changed last is withdrawn."""
    feeds = Feeds(spark, data_dir)
    results = WithdrawableResults(spark, new_work_dir(spark, "withdrawable"))
    results.store(en.enrich_quotes(qu.valid_quotes(feeds.quote_lines, keep=[FILE]), feeds.names))
    latest = feeds.feed_files.filter("feed = 'quotes'").orderBy(F.desc("modified_at"), FILE).select(FILE).first()
    if latest is not None:
        results.withdraw(latest[FILE])
    return results.monthly()
