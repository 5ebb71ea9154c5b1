"""The live job, fed batch by batch, ends equal to the batch definitions."""

from __future__ import annotations

import os
import tempfile
import threading
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickflow.plans.batch import Feeds
from tickflow.plans.incremental import AnomalyStore


def _cuts(feed, pieces):
    qs = feed.agg(F.percentile_approx("seq", [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    return [None, *sorted(set(int(q) for q in qs)), None]


def _slice(df, lo, hi):
    if lo is not None:
        df = df.filter(F.col("seq") > lo)
    if hi is not None:
        df = df.filter(F.col("seq") <= hi)
    return df


def test_anomaly_store_merges_increments(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    store = AnomalyStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "s"))
    bounds = _cuts(feeds.quote_lines, 3)
    for i in range(len(bounds) - 1):
        store.apply(
            _slice(feeds.quote_lines, bounds[i], bounds[i + 1]),
            _slice(feeds.symbol_lines, bounds[i], bounds[i + 1]),
            i,
        )
    from tickflow.operators import windows as wi

    want_df = wi.price_swing_anomalies(feeds.enriched, 3, 40)
    got_df = store.table()
    assert_same_rows(
        [tuple(r) for r in got_df.collect()], [tuple(r) for r in want_df.collect()],
        got_df.columns, ["stock", "stock_name", "start_date"],
    )
