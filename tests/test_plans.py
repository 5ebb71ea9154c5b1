"""Physical plan checks: pushdown, pruning, broadcast joins, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from tickflow.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    ["monthly_summary", "hopping_range", "on_time_anomalies", "monthly_update_log",
     "anomaly_update_log", "anomaly_parameter_sweep", "enrich_as_of_arrival"],
)
def test_no_python_udf_in_plan(spark, sf001, job):
    plan = _plan(getattr(batch, job)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_enrichment_broadcasts_checked_symbol_table(spark, sf001):
    plan = _plan(batch.enrich_quotes(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(batch.monthly_summary(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,line_no:int,line:string>" in text
    assert "arrived_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(line_no), IsNotNull(line), GreaterThan(line_no,1)]" in text


def test_monthly_aggregation_is_partial_before_shuffle(spark, sf001):
    plan = _plan(batch.monthly_summary(spark, sf001))
    assert "partial_sum" in plan and "partial_min" in plan


def test_joins_fall_back_to_shuffle_above_the_limit(spark, sf001):
    from tickflow.operators import enrich as en
    from tickflow.plans.batch import Feeds

    feeds = Feeds(spark, sf001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (
            lambda limit: en.enrich_quotes(feeds.quotes, feeds.names, limit),
            lambda limit: en.enrich_as_of_arrival(feeds.quotes, feeds.symbols, limit),
        ):
            small, large = build(1_000_000), build(0)
            assert "BroadcastHashJoin" in _plan(small)
            assert "SortMergeJoin" in _plan(large) and "BroadcastHashJoin" not in _plan(large)
            assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_sweep_shuffles_days_not_windows(spark, sf001):
    assert "start_date" not in _plan(batch.anomaly_parameter_sweep(spark, sf001))
    exchanges = [line for line in _plan(batch.anomaly_parameter_sweep(spark, sf001)).splitlines() if "Exchange" in line]
    assert not any("days" in line and "stock_name" in line for line in exchanges)
