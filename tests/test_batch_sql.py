"""Each batch job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tickflow.plans import batch, batch_sql

# (job, reference SQL, key columns)
CASES = [
    ("valid_quote_lines", batch_sql.VALID_QUOTE_LINES_SQL, ["seq"]),
    ("parse_quotes", batch_sql.PARSE_QUOTES_SQL, ["seq"]),
    ("quote_event_time", batch_sql.QUOTE_EVENT_TIME_SQL, ["seq"]),
    ("quote_reject_summary", batch_sql.QUOTE_REJECT_SUMMARY_SQL, ["src_file", "reason"]),
    ("file_ingest_audit", batch_sql.FILE_INGEST_AUDIT_SQL, ["src_file"]),
    ("repeated_quote_lines", batch_sql.REPEATED_QUOTE_LINES_SQL, ["line"]),
    ("parse_symbol_lines", batch_sql.PARSE_SYMBOL_LINES_SQL, ["seq"]),
    ("parse_symbols_plain_split", batch_sql.PARSE_SYMBOLS_PLAIN_SPLIT_SQL, ["seq"]),
    ("symbol_rename_history", batch_sql.SYMBOL_RENAME_HISTORY_SQL, ["stock", "stock_name"]),
    ("symbol_line_audit", batch_sql.SYMBOL_LINE_AUDIT_SQL, ["seq"]),
    ("enrich_quotes", batch_sql.ENRICH_QUOTES_SQL, ["seq"]),
    ("enrich_as_of_arrival", batch_sql.ENRICH_AS_OF_ARRIVAL_SQL, ["seq"]),
    ("unknown_symbol_quotes", batch_sql.UNKNOWN_SYMBOL_QUOTES_SQL, ["stock"]),
    ("quotes_before_symbol", batch_sql.QUOTES_BEFORE_SYMBOL_SQL, ["stock"]),
    ("monthly_summary", batch_sql.MONTHLY_SUMMARY_SQL, ["year", "month", "stock", "stock_name"]),
    ("monthly_summary_as_of_arrival", batch_sql.MONTHLY_SUMMARY_AS_OF_ARRIVAL_SQL,
     ["year", "month", "stock", "stock_name"]),
    ("monthly_update_log", batch_sql.MONTHLY_UPDATE_LOG_SQL, ["seq"]),
    ("latest_months", batch_sql.LATEST_MONTHS_SQL, ["year", "month", "stock", "stock_name"]),
    ("monthly_close_change", batch_sql.MONTHLY_CLOSE_CHANGE_SQL, ["year", "month", "stock", "stock_name"]),
    ("hopping_range", batch_sql.HOPPING_RANGE_SQL, ["stock", "stock_name", "start_date"]),
    ("daily_range", batch_sql.DAILY_RANGE_SQL, ["stock", "stock_name", "date"]),
    ("price_swing_anomalies", batch_sql.PRICE_SWING_ANOMALIES_SQL, ["stock", "stock_name", "start_date"]),
    ("on_time_windows", batch_sql.ON_TIME_WINDOWS_SQL, ["seq", "start_date"]),
    ("on_time_anomalies", batch_sql.ON_TIME_ANOMALIES_SQL, ["stock", "stock_name", "start_date"]),
    ("late_quote_report", batch_sql.LATE_QUOTE_REPORT_SQL, ["seq"]),
    ("anomaly_update_log", batch_sql.ANOMALY_UPDATE_LOG_SQL, ["seq", "start_date"]),
    ("anomaly_first_alert", batch_sql.ANOMALY_FIRST_ALERT_SQL, ["stock", "stock_name", "start_date"]),
    ("quote_history_gaps", batch_sql.QUOTE_HISTORY_GAPS_SQL, ["stock", "first_missing"]),
    ("anomaly_alert_latency", batch_sql.ANOMALY_ALERT_LATENCY_SQL, ["stock", "stock_name", "start_date"]),
    ("adjusted_anomaly_check", batch_sql.ADJUSTED_ANOMALY_CHECK_SQL, ["stock", "stock_name", "start_date"]),
    ("live_anomaly_reconciliation", batch_sql.LIVE_ANOMALY_RECONCILIATION_SQL, ["stock", "stock_name", "start_date"]),
    ("latest_anomalies", batch_sql.LATEST_ANOMALIES_SQL, ["stock", "stock_name", "start_date"]),
    ("latest_anomaly_per_stock", batch_sql.LATEST_ANOMALY_PER_STOCK_SQL, ["stock"]),
    ("anomaly_episodes", batch_sql.ANOMALY_EPISODES_SQL, ["stock", "stock_name", "first_start"]),
    ("anomaly_counts_by_month", batch_sql.ANOMALY_COUNTS_BY_MONTH_SQL, ["year", "month", "stock"]),
    ("anomaly_parameter_sweep", batch_sql.ANOMALY_PARAMETER_SWEEP_SQL, ["days", "percent"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, key, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(batch, job)(spark, data_dir)
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert want_cols == columns, f"columns {columns} vs reference {want_cols}"
    assert_same_rows(got, want, columns, key)
