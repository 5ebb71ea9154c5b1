"""From plain input topics through the live job to the served index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tickflow.operators import enrich as en
from tickflow.plans.batch import Feeds

RECORDS = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING"


def plain_records(lines, topic):
    """What a plain loader sends: times and lines, no headers."""
    return lines.filter("line_no > 1").select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.timestamp_seconds("seq").alias("timestamp"), F.col("line").alias("value"),
    )


def test_folders_and_state_stay_flat_over_many_batches(spark, tmp_path):
    from tickflow.sources.storage import KeyedIndex, list_dirs

    index = KeyedIndex(spark, str(tmp_path / "i"), ["k"], "k INT, v BIGINT")
    most = 0
    for batch in range(24):
        index.upsert(spark.range(1).selectExpr(f"{batch % 5} AS k", f"{batch}L AS v"), batch)
        if batch % 4 == 3:
            index.compact(batch)
        most = max(most, len(list_dirs(spark, index.root)))
    assert most <= 11
    assert {tuple(r) for r in index.current().collect()} == {(b % 5, b) for b in range(19, 24)}
    reader = KeyedIndex(spark, index.root, ["k"], index.schema)
    reader.compact(23)  # it wrote none of the folders, so it removes none
    assert len(list_dirs(spark, index.root)) <= most


def test_carried_names_equal_the_join(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    want = sorted(tuple(r) for r in feeds.enriched_as_of.collect())
    for width, one_block in ((300, False), (1, True)):
        got = en.carry_names(feeds.quotes, feeds.symbols, width, one_block)
        assert sorted(tuple(r) for r in got.collect()) == want
