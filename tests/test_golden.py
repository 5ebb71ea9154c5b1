"""Worked examples: monthly summary and anomalies over a small feed (D=3, P=40).

The companies, names and prices below are made up for the test.
"""

from __future__ import annotations

import pytest

from tests.helpers import QUOTE_HEADER, SYMBOL_HEADER, line_rows, lines_df
from tickflow.operators import enrich as en
from tickflow.operators import monthly as mo
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators import windows as wi

SYMBOL_LINES = [
    "Y,AAA,Alpha Corp,N",
    "Y,BBB,Beta Ltd,N",
    'Y,CCC,"Gamma, Inc.",N',
    "Y,OLD,Oldtimer Co,N",
    "Y,ZZZ,Zero Co,N",
    "Y,BBB,Beta Holdings,N",
]

QUOTE_LINES = [
    "1962-01-02T00:00:00.000Z,8,10,5,9,9,100,OLD",
    "2020-01-30T00:00:00.000Z,95,100,90,96,96,1000,AAA",
    "2020-01-30T00:00:00.000Z,80,100,60,70,70,500,BBB",
    "2020-01-31T00:00:00.000Z,90,92,55,60,60,3000,AAA",
    "2020-01-31T00:00:00.000Z,0,0,0,0,0,0,ZZZ",
    "2020-01-31T00:00:00.000Z,1,2,1,2,2,10,NOPE",
    "2020-02-03T00:00:00.000Z,60,62,58,61,61,2000,AAA",
    "2020-02-03T00:00:00.000Z,20,21,19,20.5,20.5,16777217,CCC",
    "2020-02-03T00:00:00.000Z,,,,,,,AAA",
]

EXPECTED_MONTHLY = {
    ("2020", "02", "AAA", "Alpha Corp"): (61.0, 58.0, 62.0, 2000.0),
    ("2020", "02", "CCC", "Gamma, Inc."): (20.5, 19.0, 21.0, 16777217.0),
    ("2020", "01", "AAA", "Alpha Corp"): (78.0, 55.0, 100.0, 4000.0),
    ("2020", "01", "BBB", "Beta Holdings"): (70.0, 60.0, 100.0, 500.0),
    ("2020", "01", "ZZZ", "Zero Co"): (0.0, 0.0, 0.0, 0.0),
    ("1962", "01", "OLD", "Oldtimer Co"): (9.0, 5.0, 10.0, 100.0),
}

EXPECTED_ANOMALIES = {
    ("AAA", "2020-01-31", "2020-02-03"): (55.0, 92.0, 0.402174),
    ("AAA", "2020-01-30", "2020-02-02"): (55.0, 100.0, 0.45),
    ("AAA", "2020-01-29", "2020-02-01"): (55.0, 100.0, 0.45),
    ("OLD", "1962-01-02", "1962-01-05"): (5.0, 10.0, 0.5),
    ("OLD", "1962-01-01", "1962-01-04"): (5.0, 10.0, 0.5),
    ("OLD", "1961-12-31", "1962-01-03"): (5.0, 10.0, 0.5),
}


@pytest.fixture(scope="module")
def enriched(spark):
    symbols = lines_df(spark, line_rows(SYMBOL_LINES, 1, "symbols/s.csv", header=SYMBOL_HEADER))
    quotes = lines_df(spark, line_rows(QUOTE_LINES, 100, "quotes/q.csv", header=QUOTE_HEADER))
    names = sy.latest_names(sy.parse_symbol_lines(symbols))
    return en.enrich_quotes(qu.valid_quotes(quotes), names)


def test_monthly_summary(enriched):
    rows = mo.monthly_summary(enriched).collect()
    got = {(r.year, r.month, r.stock, r.stock_name): (r.close_avg, r.low, r.high, r.volume_sum) for r in rows}
    assert got == EXPECTED_MONTHLY


def test_latest_months_takes_newest_overall(enriched):
    rows = mo.latest_months(mo.monthly_summary(enriched), 5).collect()
    assert [(r.year, r.month, r.stock) for r in rows] == [
        ("2020", "02", "AAA"), ("2020", "02", "CCC"), ("2020", "01", "AAA"),
        ("2020", "01", "BBB"), ("2020", "01", "ZZZ"),
    ]


def test_anomalies(enriched):
    rows = wi.price_swing_anomalies(enriched, 3, 40).collect()
    got = {
        (r.stock, str(r.start_date), str(r.end_date)): (r.low, r.high, round(r.high_low_diff, 6))
        for r in rows
    }
    assert got == EXPECTED_ANOMALIES
    # Exactly 40 % (BBB) is not an anomaly; a zero high (ZZZ) gives none and no error.
    assert not any(r.stock in ("BBB", "ZZZ") for r in rows)


def test_latest_anomalies_by_window_end(enriched):
    rows = wi.latest_anomalies(wi.price_swing_anomalies(enriched, 3, 40), 5).collect()
    assert [str(r.end_date) for r in rows] == [
        "2020-02-03", "2020-02-02", "2020-02-01", "1962-01-05", "1962-01-04",
    ]


def test_one_quote_lies_in_d_windows(enriched):
    ranges = wi.hopping_range(enriched.filter("stock = 'OLD'"), 3).collect()
    assert sorted(str(r.start_date) for r in ranges) == ["1961-12-31", "1962-01-01", "1962-01-02"]
    assert all(r.quotes == 1 for r in ranges)


def test_raising_threshold_only_removes(enriched):
    keys = []
    for p in (0, 20, 40, 45, 60):
        rows = wi.price_swing_anomalies(enriched, 3, p).collect()
        keys.append({(r.stock, r.start_date) for r in rows})
    for lower, higher in zip(keys, keys[1:]):
        assert higher <= lower


def test_bad_parameters_are_rejected(enriched):
    with pytest.raises(ValueError):
        wi.hopping_range(enriched, 0)
    with pytest.raises(ValueError):
        wi.price_swing_anomalies(enriched, 3, -1)
