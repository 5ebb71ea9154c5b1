"""Generated quote lines: Spark's classification equals a plain-Python reading.

The lines are made up for the test from random dates, measures and symbols,
with broken variants mixed in (signs, exponents, leading dots, words, blank
fields, impossible dates, missing parts).
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import QUOTE_HEADER, line_rows, lines_df
from tickflow.functions.expressions import QUOTE_LINE_PATTERN
from tickflow.operators import quotes as qu

PLAIN = re.compile(r"[0-9]+(\.[0-9]+)?")

dates = st.one_of(
    st.tuples(st.integers(1950, 2030), st.integers(1, 12), st.integers(1, 28)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.sampled_from(["2021-02-30", "1996-13-01", "2020-00-10", "1959-12-31", "1960-01-01"]),
)
times = st.sampled_from(["T00:00:00.000Z", "T", "T13:30:00", "", " 00:00"])
measures = st.one_of(
    st.integers(0, 10**7).map(str),
    st.tuples(st.integers(0, 9999), st.integers(0, 10**12)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.sampled_from(["", "-1", "1e7", ".5", "n/a", "4.372e+06", "7.", " 3"]),
)
symbols = st.sampled_from(["QZX", "ABCDE", "abcde", "ABCDE ", "", "X,Y"])


@st.composite
def quote_line(draw):
    fields = [draw(dates) + draw(times)]
    count = draw(st.sampled_from([5, 6, 6, 6, 7]))
    fields += [draw(measures) for _ in range(count)]
    if draw(st.booleans()) or count < 6:
        fields.append(draw(symbols))
    if draw(st.integers(0, 4)) == 0:
        fields.append(draw(st.sampled_from(["x", "", "12", "tail,more"])))
    return ",".join(fields)


def python_reason(line: str):
    if not re.search(QUOTE_LINE_PATTERN, line):
        return "bad_format"
    try:
        date = dt.date.fromisoformat(line[:10])
    except ValueError:
        return "bad_date"
    fields = line.split(",")
    if len(fields) < 7 or not all(PLAIN.fullmatch(f) for f in fields[1:7]):
        return "bad_number"
    if len(fields) < 8 or fields[7] == "":
        return "no_symbol"
    if date < dt.date(1960, 1, 1):
        return "before_origin"
    return None


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(quote_line(), min_size=100, max_size=300))
def test_generated_lines_match_python_reading(spark, lines):
    rows = line_rows(lines, 1, header=QUOTE_HEADER)
    parsed = {r.seq: r for r in qu.parse_quotes(lines_df(spark, rows)).collect()}
    valid = {r.seq for r in qu.valid_quotes(lines_df(spark, rows)).collect()}
    for i, line in enumerate(lines):
        seq = i + 2
        want = python_reason(line)
        assert parsed[seq].reason == want, line
        assert (seq in valid) == (want is None), line
        if want is None:
            fields = line.split(",")
            assert parsed[seq].stock == fields[7]
            assert parsed[seq].close == float(fields[4])
