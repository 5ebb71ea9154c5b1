"""Incremental merges: update stored results from newly arrived lines only.

* Monthly (names as of arrival) reuses :class:`tickflow.streaming.live.LiveJob`:
  each increment is one batch, merged into the stored accumulators.
* Anomalies with current names (:class:`AnomalyStore`) keep window
  accumulators per (stock, start_date) without names, plus the symbol
  state. An increment merges the windows its quotes touch, and re-emits
  the windows of symbols whose name its symbol lines change, so a rename
  moves every window of that symbol to the new name.

A window's swing can only grow as quotes are added (a lower low or a
higher high both raise (high - low) / high), so an anomaly never has to
be withdrawn. Increments are write-once by increment number: rerunning an
increment that completed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.expressions import name_or_default, swing_ratio
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators import windows as wi
from tickflow.sources.storage import KeyedIndex

WINDOW_SCHEMA = "stock STRING, start_date DATE, end_date DATE, low DOUBLE, high DOUBLE"
NAME_SCHEMA = "stock STRING, seq BIGINT, stock_name STRING"
ANOMALY_SCHEMA = (
    "stock STRING, start_date DATE, stock_name STRING, end_date DATE, "
    "low DOUBLE, high DOUBLE, high_low_diff DOUBLE"
)


class AnomalyStore:
    """Price-swing anomalies (current names) kept up to date increment by increment."""

    def __init__(self, spark: SparkSession, root: str, days: int = 3, percent: float = 40):
        wi.check_parameters(days, percent)
        self.spark = spark
        self.days = days
        self.percent = percent
        root = root.rstrip("/")
        self.windows = KeyedIndex(spark, f"{root}/windows", ["stock", "start_date"], WINDOW_SCHEMA)
        self.names = KeyedIndex(spark, f"{root}/names", ["stock"], NAME_SCHEMA)
        self.anomalies = KeyedIndex(spark, f"{root}/anomalies", ["stock", "start_date"], ANOMALY_SCHEMA)

    def apply(self, quote_lines: DataFrame, symbol_lines: DataFrame, increment: int) -> None:
        """Merge one increment of raw lines (both feeds) into the stored tables."""
        quotes = qu.valid_quotes(quote_lines).select("stock", "date", "low", "high")
        rows = wi.explode_windows(quotes, self.days)
        batch = rows.groupBy("stock", "start_date", "end_date").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        touched = batch.select("stock", "start_date")
        stored = self.windows.current(before=increment).join(
            touched, ["stock", "start_date"], "left_semi"
        )
        merged = (
            stored.unionByName(batch)
            .groupBy("stock", "start_date", "end_date")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        )
        self.windows.upsert(merged, increment)

        new_symbols = sy.parse_symbol_lines(symbol_lines)
        self.names.upsert(new_symbols, increment, order="seq")

        names = self.names.current(before=increment + 1).select(
            "stock", name_or_default(F.col("stock_name")).alias("stock_name")
        )
        renamed = new_symbols.select("stock").distinct()
        all_windows = self.windows.current(before=increment + 1)
        affected = self.windows.read_batch(increment).unionByName(
            all_windows.join(renamed, ["stock"], "left_semi")
        ).dropDuplicates(["stock", "start_date"])
        named = affected.join(names, ["stock"], "inner").withColumn(
            "high_low_diff", swing_ratio(F.col("low"), F.col("high"))
        )
        hits = named.filter(F.col("high_low_diff") > wi.threshold(self.percent))
        self.anomalies.upsert(
            hits.select("stock", "start_date", "stock_name", "end_date", "low", "high", "high_low_diff"),
            increment,
        )

    def table(self) -> DataFrame:
        return self.anomalies.current().select(*wi.ANOMALY_COLUMNS)
