"""Validate and type raw quote lines.

A quote line is ``yyyy-MM-ddT<time>,open,high,low,close,adj_close,volume,stock``.
Lines are checked against the feed's line pattern, then read by position.
Rows that cannot be typed get a reject reason instead of failing the job.
All of it is column expressions over the line, so it is a narrow, fully
code-generated stage that scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.expressions import (
    ORIGIN_DATE,
    PLAIN_MEASURES_PATTERN,
    QUOTE_LINE_PATTERN_EVAL,
    event_day,
    trade_date,
)

MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]

QUOTE_COLUMNS = ["date", *MEASURES, "stock"]

# Reject reasons, in the order they are tested.
BAD_FORMAT = "bad_format"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
NO_SYMBOL = "no_symbol"
BEFORE_ORIGIN = "before_origin"


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line (line 1)."""
    return lines.filter(F.col("line_no") > 1)


def matches_quote_pattern(line: Column) -> Column:
    """Whether the line contains a match of the feed's line pattern."""
    return line.rlike(QUOTE_LINE_PATTERN_EVAL)


def valid_quote_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass the feed's line pattern, unchanged (seq, line)."""
    return lines.filter(matches_quote_pattern(F.col("line"))).select("seq", "line")


def _typed_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("_fields", fields)


def quote_reason(line: Column, fields: Column) -> Column:
    """The first reject reason that applies to a line, or null."""
    numbers_ok = line.rlike(PLAIN_MEASURES_PATTERN)
    symbol = F.get(fields, 7)
    date = trade_date(line)
    return (
        F.when(~matches_quote_pattern(line), F.lit(BAD_FORMAT))
        .when(date.isNull(), F.lit(BAD_DATE))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .when(symbol.isNull() | (symbol == F.lit("")), F.lit(NO_SYMBOL))
        .when(date < F.lit(ORIGIN_DATE), F.lit(BEFORE_ORIGIN))
    )


def parse_quotes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type every data line into a quote, or give it a reject reason.

    Output: ``seq``, the typed columns (null for rejected rows), ``reason``,
    plus any columns named in ``keep`` (e.g. ``src_file``, ``line_no``).
    Header lines (line_no = 1) are skipped.
    """
    keep = keep or []
    staged = _typed_fields(data_lines(lines)).withColumn(
        "reason", quote_reason(F.col("line"), F.col("_fields"))
    )
    ok = F.col("reason").isNull()
    typed = [F.when(ok, trade_date(F.col("line"))).alias("date")]
    for i, name in enumerate(MEASURES, start=1):
        typed.append(F.when(ok, F.get(F.col("_fields"), i).try_cast("double")).alias(name))
    typed.append(F.when(ok, F.get(F.col("_fields"), 7)).alias("stock"))
    return staged.select("seq", *keep, *typed, "reason")


def is_valid_quote(line: Column, fields: Column) -> Column:
    """True exactly when :func:`quote_reason` is null, as one conjunction."""
    date = trade_date(line)
    symbol = F.get(fields, 7)
    return (
        matches_quote_pattern(line)
        & line.rlike(PLAIN_MEASURES_PATTERN)
        & date.isNotNull()
        & symbol.isNotNull()
        & (symbol != F.lit(""))
        & (date >= F.lit(ORIGIN_DATE))
    )


def valid_quotes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed quotes of the lines with no reject reason.

    The checks run once, as a filter ahead of the typing projection, so the
    optimizer has no reason column to copy into both.
    """
    keep = keep or []
    fields = F.split(F.col("line"), ",", -1)
    passed = data_lines(lines).filter(is_valid_quote(F.col("line"), fields))
    typed = passed.select(
        "seq", *keep, F.col("line"), fields.alias("_fields")
    )
    measures = [
        F.get(F.col("_fields"), i).try_cast("double").alias(n) for i, n in enumerate(MEASURES, 1)
    ]
    return typed.select(
        "seq", *keep,
        trade_date(F.col("line")).alias("date"),
        *measures,
        F.get(F.col("_fields"), 7).alias("stock"),
    )


def rejected_quotes(lines: DataFrame) -> DataFrame:
    """Data lines that were rejected: seq, src_file, line_no, line, reason."""
    staged = _typed_fields(data_lines(lines))
    return staged.select(
        "seq", "src_file", "line_no", "line",
        quote_reason(F.col("line"), F.col("_fields")).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def quote_event_time(quotes: DataFrame) -> DataFrame:
    """Each typed quote's event day: whole days from the 1960-01-01 origin."""
    return quotes.select("seq", "stock", "date", event_day(F.col("date")).alias("event_day"))


def quote_reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per (src_file, reason): count and seq range."""
    return (
        rejected_quotes(lines)
        .groupBy("src_file", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def file_ingest_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed quote file: data, valid and rejected line counts and date range."""
    parsed = parse_quotes(lines, keep=["src_file"])
    per_file = parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("date").alias("valid_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = files.filter(F.col("feed") == "quotes").select("src_file", "modified_at")
    joined = listed.join(per_file, "src_file", "left")
    data = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "src_file", "modified_at",
        data.alias("data_lines"), valid.alias("valid_lines"),
        (data - valid).alias("rejected_lines"),
        "first_date", "last_date",
    )


def repeated_quote_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once, with copies, seq range and file count.

    The aggregation is partial before the shuffle, so a line repeated in
    many places costs one row per partition, not one per copy.
    """
    return (
        data_lines(lines)
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_distinct("src_file").alias("files"),
        )
        .filter(F.col("copies") >= 2)
    )
