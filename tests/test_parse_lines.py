"""Quote line classification and symbol CSV reading.

Quote lines here are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from tests.helpers import QUOTE_HEADER, SYMBOL_HEADER, line_rows, lines_df
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.sources import tables

EDGE_LINES = [
    ("2020-01-02T00:00:00.000Z,1,2,1,2,2,10,AAA", None),
    ("2020-01-02T,1,2,1,2,2,10,AAA", None),
    ("2020-01-02T00:00:00.000Z,1,2,1,2,2,10,AAA,x", None),
    ("2020-01-02T00:00:00.000Z,9,1,2,1,2,2,10,AAA", None),
    ("date,open,high,low,close,adj_close,volume,stock", "bad_format"),
    ("2020-01-02,1,2,1,2,2,10,AAA", "bad_format"),
    ("2020-01-02T00:00:00.000Z,,,,,,,AAA", "bad_format"),
    ("2020-01-02T00:00:00.000Z,1,2,-1,2,2,10,AAA", "bad_format"),
    ("2020-01-02T00:00:00.000Z,1,2,1,2,2,1e7,AAA", "bad_format"),
    ("2020-01-02T00:00:00.000Z,1,2,.5,2,2,10,AAA", "bad_format"),
    ("2020-01-02T00:00:00.000Z,1,2,1,2,2,10,", "bad_format"),
    ("", "bad_format"),
    ("   ", "bad_format"),
    ("2020-02-30T00:00:00.000Z,1,2,1,2,2,10,AAA", "bad_date"),
    ("1996-13-01T00:00:00.000Z,1,2,1,2,2,10,AAA", "bad_date"),
    ("2020-01-02T00:00:00.000Z,x,1,2,1,2,2,10,AAA", "bad_number"),
    ("2020-01-02T00:00:00.000Z,n/a,1,2,1,2,2,10,AAA", "bad_number"),
    ("2020-01-02T00:00:00.000Z,1,2,1,2,2,10,,", "no_symbol"),
    ("1959-12-31T00:00:00.000Z,1,2,1,2,2,10,AAA", "before_origin"),
    ("1960-01-01T00:00:00.000Z,1,2,1,2,2,10,AAA", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = line_rows([line for line, _ in EDGE_LINES], 1, header=QUOTE_HEADER)
    return {r.seq: r for r in qu.parse_quotes(lines_df(spark, rows)).collect()}


@pytest.mark.parametrize("index", range(len(EDGE_LINES)))
def test_edge_line_reason(parsed, index):
    line, reason = EDGE_LINES[index]
    row = parsed[index + 2]
    assert row.reason == reason, line
    if reason is None:
        assert row.date is not None and row.stock is not None
    else:
        assert row.date is None and row.stock is None and row.high is None


def test_shifted_line_is_read_as_it_stands(parsed):
    row = parsed[5]
    assert (row.open, row.high, row.volume, row.stock) == (9.0, 1.0, 2.0, "10")


def test_valid_quotes_agree_with_reasons(spark, parsed):
    rows = line_rows([line for line, _ in EDGE_LINES], 1, header=QUOTE_HEADER)
    valid = {r.seq: r for r in qu.valid_quotes(lines_df(spark, rows)).collect()}
    assert set(valid) == {seq for seq, r in parsed.items() if r.reason is None}
    for seq, r in valid.items():
        full = parsed[seq].asDict()
        full.pop("reason")
        assert r.asDict() == full


def test_header_lines_are_skipped(parsed):
    assert 1 not in parsed


def _python_csv_fields(line):
    return next(csv.reader(io.StringIO(line)), [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_symbol_fields_match_python_csv(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    lines = tables.symbol_lines(spark, data_dir)
    got = {r.seq: (r.stock, r.stock_name) for r in sy.parse_symbol_lines(lines).collect()}
    want = {}
    for r in lines.filter("line_no > 1").collect():
        fields = _python_csv_fields(r.line)
        if len(fields) < 2 or fields[1] == "":
            continue
        want[r.seq] = (fields[1], fields[2] if len(fields) > 2 else None)
    assert got == want


def test_symbol_quoting_cases(spark):
    # Made-up symbol lines covering quoting, short lines and empty fields.
    lines = [
        'Y,AAA,"Alpha, Inc.",N',
        'Y,BBB,"Beta ""The Best"" Corp",N',
        "Y,CCC, Gamma Padded ,N",
        "Y,DDD",
        "Y,EEE,,N",
        ",,,",
        "Y,,Nameless,N",
        "",
        "Y,FFF,Ünïcode Ltd;Class A,N",
    ]
    df = lines_df(spark, line_rows(lines, 1, header="flag,symbol,name,exchange"))
    got = {r.stock: r.stock_name for r in sy.parse_symbol_lines(df).collect()}
    assert got == {
        "AAA": "Alpha, Inc.",
        "BBB": 'Beta "The Best" Corp',
        "CCC": " Gamma Padded ",
        "DDD": None,
        "EEE": "",
        "FFF": "Ünïcode Ltd;Class A",
    }
    audit = {r.line: r.reason for r in sy.symbol_line_audit(df).collect()}
    assert audit == {
        "Y,DDD": "no_name", "Y,EEE,,N": "empty_name", ",,,": "no_symbol",
        "Y,,Nameless,N": "no_symbol", "": "no_symbol",
    }
    plain = {r.stock: (r.stock_name, r.differs) for r in sy.parse_symbols_plain_split(df).collect()}
    assert plain["AAA"] == ('"Alpha', True)
    assert plain["CCC"] == (" Gamma Padded ", False)
    names = {r.stock: r.stock_name for r in sy.latest_names(sy.parse_symbol_lines(df)).collect()}
    assert names["DDD"] == "Not Found" and names["EEE"] == "Not Found"
    assert names["CCC"] == " Gamma Padded "


def test_long_quoted_names(spark):
    names = ["n" * 100_000, '""' * 50_000]
    rows = line_rows([f'f,S{i},"{n}",X' for i, n in enumerate(names)], header=SYMBOL_HEADER)
    found = {r.stock: r.stock_name for r in sy.parse_symbol_lines(lines_df(spark, rows)).collect()}
    assert found == {"S0": names[0], "S1": '"' * 50_000}


def test_a_volume_beyond_the_exact_sums(spark):
    from tickflow.operators import monthly as mo

    large = "1" + "0" * 27
    lines = [f"2020-01-0{d}T,1,2,1,1,1,{v},AB" for d, v in ((1, "5"), (2, large), (3, "7"))]
    quotes = qu.valid_quotes(lines_df(spark, line_rows(lines, header=QUOTE_HEADER))).withColumn("stock_name", F.lit("A"))
    assert [r.volume_sum for r in mo.monthly_summary(quotes).collect()] == [float(large) + 12]
    log = {r.seq: r.volume_sum for r in mo.monthly_update_log(quotes, 10).collect()}
    assert sorted(log.values()) == [5.0, float(large) + 5, float(large) + 12]
