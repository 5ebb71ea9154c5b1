"""Build small line tables for tests."""

from __future__ import annotations

import datetime as dt

from tickflow.sources.tables import LINE_SCHEMA

QUOTE_HEADER = "date,open,high,low,close,adj_close,volume,stock"
SYMBOL_HEADER = "flag,symbol,name,exchange"


def line_rows(lines, start_seq=1, src_file="feed/f_0001.csv", with_header=True, header=""):
    """Rows (seq, src_file, line_no, line, arrived_at) with a header as line 1."""
    rows = []
    base = dt.datetime(2025, 1, 1)
    all_lines = ([header] if with_header else []) + list(lines)
    for i, line in enumerate(all_lines):
        seq = start_seq + i
        rows.append((seq, src_file, i + 1, line, base + dt.timedelta(seconds=seq)))
    return rows


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)
