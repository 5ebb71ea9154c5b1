"""Lines that a live run missed or published twice. All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck
from tests.helpers import QUOTE_HEADER, line_rows, lines_df
from tickflow.operators import monitoring
from tickflow.plans import batch_sql, publish
from tickflow.sources.tables import quote_lines

BATCHES = "batch_id BIGINT, from_seq BIGINT, to_seq BIGINT, published_at TIMESTAMP"
QUOTE = "2020-01-02T00:00:00.000Z,1,1,1,1,1,1,ABC"


def test_ranges_across_blocks_and_stopped_batches(spark):
    # Lines 9992 to 10011 of one file cross the edge of a block at 10000; a second file was never read.
    first = line_rows([QUOTE] * 19 + ["junk"], 9991, "a.csv", header=QUOTE_HEADER)
    second = line_rows([QUOTE, QUOTE], 10012, "b.csv", header=QUOTE_HEADER)
    at = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [(1, 9991, 9994, at), (2, 9995, 10008, None), (3, 9998, 10002, at), (4, 9998, 10002, at), (5, 10003, 10007, at)], BATCHES
    )
    lines = lines_df(spark, first + second)
    found = monitoring.live_run_coverage(lines, runs).orderBy("from_seq").collect()
    assert [tuple(r) for r in found] == [
        ("a.csv", 9995, 9997, 0, 3, 3),
        ("a.csv", 9998, 10002, 2, 5, 5),
        ("a.csv", 10008, 10011, 0, 4, 3),
        ("b.csv", 10013, 10014, 0, 2, 2),
    ]
    missed = monitoring.unpublished_lines(lines, runs)
    assert missed.columns == lines.columns
    assert sorted(r.seq for r in missed.collect()) == [*range(9995, 9998), *range(10008, 10012), 10013, 10014]


def test_nothing_published(spark):
    lines = lines_df(spark, line_rows([QUOTE] * 3, 1, "a.csv", header=QUOTE_HEADER))
    found = monitoring.live_run_coverage(lines, spark.createDataFrame([], BATCHES)).collect()
    assert [tuple(r) for r in found] == [("a.csv", 2, 4, 0, 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_reference_sql(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    found = publish.live_run_coverage(spark, data_dir)
    want = duck(data_dir).execute(batch_sql.LIVE_RUN_COVERAGE_SQL)
    assert [d[0] for d in want.description] == found.columns
    rows = [tuple(r) for r in found.collect()]
    assert_same_rows(rows, want.fetchall(), found.columns, ["src_file", "from_seq"])
    written = publish.VersionedTable(spark, publish.job_folder(spark, "unpublished_lines", data_dir)).read()
    assert written.columns == quote_lines(spark, data_dir).columns
    assert written.count() == sum(r[4] for r in rows if r[3] == 0)
