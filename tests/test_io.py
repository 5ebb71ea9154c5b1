"""Feed files, topic records, documents and the write-once tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import line_rows, lines_df
from tickflow.operators import documents as do
from tickflow.sources import tables
from tickflow.sources.storage import KeyedIndex, VersionedTable


def _write_files(root, layout):
    for name, lines in layout.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def _expected(layout, header_lines):
    return sorted(
        (name, i + 1, line)
        for name, lines in layout.items()
        for i, line in enumerate(lines)
        if i + 1 > header_lines
    )


def test_documents_round_trip(spark):
    # Made-up result rows, with names holding ';', quotes and non-ASCII letters.
    monthly = spark.createDataFrame(
        [("2020", "02", "AAA", 'Alpha; "A" Ünï', 61.5, 58.0, 62.0, 16777217.0)],
        "year STRING, month STRING, stock STRING, stock_name STRING, close_avg DOUBLE, "
        "low DOUBLE, high DOUBLE, volume_sum DOUBLE",
    )
    docs = do.monthly_documents(monthly)
    doc = docs.first()
    assert doc.doc_key == '2020-02;AAA;Alpha; "A" Ünï'
    assert list(json.loads(doc.value)) == do.MONTHLY_VALUE_FIELDS
    back = do.decode_monthly_documents(docs).first()
    assert (back.stock_name, back.close_avg, back.volume_sum) == ('Alpha; "A" Ünï', 61.5, 16777217.0)

    anomalies = spark.createDataFrame(
        [("AAA", "Alpha;X", "2020-01-30", "2020-02-02", 55.0, 100.0, 0.45)],
        "stock STRING, stock_name STRING, start_date STRING, end_date STRING, low DOUBLE, "
        "high DOUBLE, high_low_diff DOUBLE",
    ).select(
        "stock", "stock_name", F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"), "low", "high", "high_low_diff",
    )
    adoc = do.anomaly_documents(anomalies).first()
    assert adoc.doc_key == "AAA;Alpha;X;2020-01-30;2020-02-02"
    assert list(json.loads(adoc.value)) == do.ANOMALY_VALUE_FIELDS
    assert "AAA" not in adoc.value


def test_keyed_index_replay_and_newest_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="index-"), "idx")
    index = KeyedIndex(spark, root, ["k"], "k STRING, seq BIGINT, v DOUBLE")
    b0 = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 3, 3.0)], "k STRING, seq BIGINT, v DOUBLE")
    b1 = spark.createDataFrame([("a", 4, 4.0)], "k STRING, seq BIGINT, v DOUBLE")
    index.upsert(b0, 0, order="seq")
    index.upsert(b1, 1, order="seq")
    view = {r.k: r.v for r in index.current().collect()}
    assert view == {"a": 4.0, "b": 3.0}
    # A replayed batch leaves the view unchanged; earlier views stay readable.
    index.upsert(b0, 0, order="seq")
    assert {r.k: r.v for r in index.current().collect()} == view
    assert {r.k: r.v for r in index.current(before=1).collect()} == {"a": 2.0, "b": 3.0}


def test_versioned_table_rerun_replaces(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    table = VersionedTable(spark, root)
    df = lines_df(spark, line_rows(["a", "b"]))
    table.publish(df)
    table.publish(df)
    assert table.read().count() == 3
    assert table.versions() == [1, 2]


def test_document_index_from_update_log(spark, sf0001):
    from tickflow.operators import monthly as mo
    from tickflow.plans import indexes
    from tickflow.plans.batch import Feeds

    feeds = Feeds(spark, sf0001)
    log = mo.monthly_update_log(feeds.enriched_as_of, 1_000_000)
    cut = log.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0]
    index = indexes.monthly_index(spark, os.path.join(tempfile.mkdtemp(prefix="idx-"), "m"))
    indexes.upsert_monthly_versions(index, log.filter(F.col("seq") <= cut), 0)
    indexes.upsert_monthly_versions(index, log.filter(F.col("seq") > cut), 1)
    indexes.upsert_monthly_versions(index, log.filter(F.col("seq") <= cut), 0)
    view = indexes.index_view(index)
    want = mo.monthly_summary(feeds.enriched_as_of)
    got = {tuple(r)[1:5]: tuple(r)[5:] for r in view.collect()}
    exp = {tuple(r)[:4]: tuple(r)[4:] for r in want.collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(got[k], v)), k
    keys = {r.doc_key for r in view.collect()}
    assert all(k.count(";") >= 2 for k in keys)


def test_reads_open_no_folder_below_the_snapshot(spark, tmp_path, monkeypatch):
    from tickflow.sources import storage

    index = storage.KeyedIndex(spark, str(tmp_path), ["k"], "k INT, v INT")
    for batch in range(4):
        index.upsert(spark.createDataFrame([(1, batch), (batch, batch)], "k INT, v INT"), batch, order="v")
    index.compact(2)
    opened = []
    check = storage.complete_attempts
    monkeypatch.setattr(storage, "complete_attempts", lambda s, path: opened.append(path) or check(s, path))
    assert {tuple(r) for r in index.current().collect()} == {(0, 0), (1, 3), (2, 2), (3, 3)}
    assert not [p for p in opened if "batch_id=" in p and int(p[-12:]) <= 2]
