"""Worked examples of the checks on anomalies. All lines are made up."""

from __future__ import annotations

import pytest

from tests.helpers import QUOTE_HEADER, SYMBOL_HEADER, line_rows, lines_df
from tickflow.operators import enrich as en
from tickflow.operators import monitoring
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators import windows as wi


def quote(day, low, high, stock, close=1.0, adjusted=1.0):
    return f"2020-01-{day:02d}T00:00:00.000Z,{low},{high},{low},{close},{adjusted},1,{stock}"


@pytest.fixture(scope="module")
def feeds(spark):
    """Quotes in the order of arrival, with symbol lines between them."""
    quotes = [
        (10, quote(1, 10, 11, "LATE")), (11, quote(9, 1, 1, "OTHER")), (12, quote(1, 1, 11, "LATE")),
        (20, quote(11, 10, 11, "NEW")), (22, quote(11, 5, 6, "NEW")),
        (30, quote(12, 10, 11, "NAMED")), (32, quote(12, 5, 6, "NAMED")),
        (40, quote(13, 10, 20, "FINE")),
        (50, quote(14, 10, 10, "SPLIT", close=10, adjusted=5)), (51, quote(15, 5, 5, "SPLIT", close=5, adjusted=5)),
        (60, quote(16, 0, 0, "HALT", close=0, adjusted=0)), (61, quote(16, 9, 10, "HALT")),
    ]
    symbols = [(1, s) for s in ("LATE", "OTHER", "NAMED", "FINE", "SPLIT", "HALT")] + [(21, "NEW"), (31, "NAMED")]
    q = [line_rows([line], seq - 1, header=QUOTE_HEADER)[1] for seq, line in quotes]
    s = [line_rows([f"Y,{name},{name} {seq}"], seq - 1, header=SYMBOL_HEADER)[1] for seq, name in symbols]
    typed, parsed = qu.valid_quotes(lines_df(spark, q)), sy.parse_symbol_lines(lines_df(spark, s))
    return en.enrich_quotes(typed, sy.latest_names(parsed)), en.enrich_as_of_arrival(typed, parsed)


def test_each_cause_of_a_lost_anomaly(feeds):
    enriched, as_of = feeds
    live = wi.on_time_windows(as_of, 1000, days=1, keep=["low", "high"])
    found = monitoring.live_anomaly_reconciliation(enriched, live, days=1)
    rows = {r.stock: (r.status, r.late_quotes, r.unnamed_quotes, r.live_names) for r in found.collect()}
    assert rows == {
        "LATE": ("missed", 1, 0, 1),
        "NEW": ("missed", 0, 1, 1),
        "NAMED": ("missed", 0, 0, 2),
        "FINE": ("equal", 0, 0, 1),
        "HALT": ("equal", 0, 0, 1),
    }


def test_splits_and_suspended_days_are_false_alarms(feeds):
    enriched, _ = feeds
    found = monitoring.adjusted_anomaly_check(enriched, days=3).filter("stock IN ('SPLIT', 'HALT', 'FINE')")
    confirmed = {}
    for r in found.collect():
        confirmed.setdefault(r.stock, set()).add((round(r.adjusted_diff, 6), r.confirmed))
    assert confirmed == {"SPLIT": {(0.0, False)}, "HALT": {(0.1, False)}, "FINE": {(0.5, True)}}
