"""Any quote file can be withdrawn, and the results equal those without its lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickflow.operators import enrich as en
from tickflow.operators import monthly as mo
from tickflow.operators import quotes as qu
from tickflow.operators import windows as wi
from tickflow.plans.batch import Feeds
from tickflow.plans.withdrawal import WithdrawableResults


def same(got, want, key):
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns, key)


def test_results_without_files_and_repeated_withdrawals(spark, sf001, tmp_path):
    feeds = Feeds(spark, sf001)
    enriched = en.enrich_quotes(qu.valid_quotes(feeds.quote_lines, keep=["src_file"]), feeds.names)
    files = [r[0] for r in feeds.quote_lines.select("src_file").distinct().orderBy("src_file").collect()]
    results = WithdrawableResults(spark, str(tmp_path / "results"))
    results.store(enriched)
    same(results.monthly(), mo.monthly_summary(enriched), mo.MONTH_KEY)
    for file in (files[0], files[7], files[0], "no such file", files[8]):
        WithdrawableResults(spark, results.root).withdraw(file)  # each time as after a restart
    rest = enriched.filter(~F.col("src_file").isin(files[0], files[7], files[8]))
    same(results.monthly(), mo.monthly_summary(rest), mo.MONTH_KEY)
    same(results.anomalies(), wi.price_swing_anomalies(rest), wi.WINDOW_KEY)
    assert mo.monthly_summary(rest).count() < mo.monthly_summary(enriched).count()


def test_a_withdrawal_that_stopped_halfway_is_completed(spark, sf0001, tmp_path, monkeypatch):
    feeds = Feeds(spark, sf0001)
    enriched = en.enrich_quotes(qu.valid_quotes(feeds.quote_lines, keep=["src_file"]), feeds.names)
    file = feeds.quote_lines.first()["src_file"]
    results = WithdrawableResults(spark, str(tmp_path / "results"))
    results.store(enriched)
    upsert = results.windows.upsert
    monkeypatch.setattr(results.windows, "upsert", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    try:
        results.withdraw(file)
    except OSError:
        pass
    monkeypatch.setattr(results.windows, "upsert", upsert)
    results.withdraw(file)
    rest = enriched.filter(F.col("src_file") != file)
    same(results.monthly(), mo.monthly_summary(rest), mo.MONTH_KEY)
    same(results.anomalies(), wi.price_swing_anomalies(rest), wi.WINDOW_KEY)
