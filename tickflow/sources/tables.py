"""The feed tables: quote lines, symbol lines and the file listing.

``quote_lines`` and ``symbol_lines`` hold one row per delivered line:
``seq`` (arrival position, unique across both feeds), ``src_file``,
``line_no`` (1-based, line 1 is the header), ``line`` and ``arrived_at``.
``feed_files`` lists every file with its feed and modification time,
``live_batches`` the micro-batches of a live run with the range of quote
lines each read (``from_seq`` to ``to_seq``) and when it was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_LINES = "quote_lines"
SYMBOL_LINES = "symbol_lines"
FEED_FILES = "feed_files"
LIVE_BATCHES = "live_batches"

LINE_SCHEMA = "seq BIGINT, src_file STRING, line_no INT, line STRING, arrived_at TIMESTAMP"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; columns are pruned lazily."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_LINES)


def symbol_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SYMBOL_LINES)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_FILES)


def live_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LIVE_BATCHES)
