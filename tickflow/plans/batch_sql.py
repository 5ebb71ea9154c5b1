"""Reference SQL for the batch jobs, in DuckDB's dialect.

Each constant states, as plain SQL over the views ``quote_lines``,
``symbol_lines`` and ``feed_files``, what the job of the same name in
:mod:`tickflow.plans.batch` returns. The test suite runs them in DuckDB and
compares the results with the Spark jobs. They are written for clarity,
not speed (single-node windows, cross joins with small ranges).
"""

from __future__ import annotations

# Shared steps: typed quotes, parsed symbols, current names, both enrichments,
# the stream clock and the 3-day window rows.
FEED_STEPS_SQL = r"""
WITH
quote_data AS (
    SELECT seq, src_file, line_no, line, arrived_at,
           string_split(line, ',') AS f,
           CAST(try_strptime(substr(line, 1, 10), '%Y-%m-%d') AS DATE) AS d
    FROM quote_lines WHERE line_no > 1
),
quote_reasons AS (
    SELECT *,
        CASE
            WHEN NOT regexp_matches(line, '^\d{4}-\d{2}-\d{2}T.*,(\d+(\.\d+)?,){6}.+$') THEN 'bad_format'
            WHEN d IS NULL THEN 'bad_date'
            WHEN NOT (coalesce(regexp_matches(f[2], '^[0-9]+(\.[0-9]+)?$'), false)
                  AND coalesce(regexp_matches(f[3], '^[0-9]+(\.[0-9]+)?$'), false)
                  AND coalesce(regexp_matches(f[4], '^[0-9]+(\.[0-9]+)?$'), false)
                  AND coalesce(regexp_matches(f[5], '^[0-9]+(\.[0-9]+)?$'), false)
                  AND coalesce(regexp_matches(f[6], '^[0-9]+(\.[0-9]+)?$'), false)
                  AND coalesce(regexp_matches(f[7], '^[0-9]+(\.[0-9]+)?$'), false)) THEN 'bad_number'
            WHEN f[8] IS NULL OR f[8] = '' THEN 'no_symbol'
            WHEN d < DATE '1960-01-01' THEN 'before_origin'
        END AS reason
    FROM quote_data
),
parsed_quotes AS (
    SELECT seq, src_file, line_no, line, arrived_at, reason,
        CASE WHEN reason IS NULL THEN d END AS date,
        CASE WHEN reason IS NULL THEN CAST(f[2] AS DOUBLE) END AS open,
        CASE WHEN reason IS NULL THEN CAST(f[3] AS DOUBLE) END AS high,
        CASE WHEN reason IS NULL THEN CAST(f[4] AS DOUBLE) END AS low,
        CASE WHEN reason IS NULL THEN CAST(f[5] AS DOUBLE) END AS close,
        CASE WHEN reason IS NULL THEN CAST(f[6] AS DOUBLE) END AS adj_close,
        CASE WHEN reason IS NULL THEN CAST(f[7] AS DOUBLE) END AS volume,
        CASE WHEN reason IS NULL THEN f[8] END AS stock
    FROM quote_reasons
),
quotes AS (SELECT * FROM parsed_quotes WHERE reason IS NULL),
symbol_fields AS (
    SELECT seq, src_file, line_no, line,
        CASE WHEN regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,]*),((?:"(?:[^"]|"")*"|[^,]*))(?:,|$)')
             THEN regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),((?:"(?:[^"]|"")*"|[^,]*))(?:,|$)', 1) END AS raw_stock,
        CASE WHEN regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,]*),(?:"(?:[^"]|"")*"|[^,]*),((?:"(?:[^"]|"")*"|[^,]*))(?:,|$)')
             THEN regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),(?:"(?:[^"]|"")*"|[^,]*),((?:"(?:[^"]|"")*"|[^,]*))(?:,|$)', 1) END AS raw_name
    FROM symbol_lines WHERE line_no > 1
),
symbol_rows AS (
    SELECT seq, src_file, line_no, line,
        CASE WHEN regexp_matches(raw_stock, '^"(?:[^"]|"")*"$')
             THEN replace(substr(raw_stock, 2, length(raw_stock) - 2), '""', '"') ELSE raw_stock END AS stock,
        CASE WHEN regexp_matches(raw_name, '^"(?:[^"]|"")*"$')
             THEN replace(substr(raw_name, 2, length(raw_name) - 2), '""', '"') ELSE raw_name END AS stock_name
    FROM symbol_fields
),
symbols AS (SELECT seq, stock, stock_name FROM symbol_rows WHERE stock IS NOT NULL AND stock <> ''),
names AS (
    SELECT stock,
        CASE WHEN stock_name IS NULL OR stock_name = '' THEN 'Not Found' ELSE stock_name END AS stock_name,
        seq AS last_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY seq DESC) AS rn FROM symbols)
    WHERE rn = 1
),
enriched AS (
    SELECT q.seq, q.arrived_at, q.date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.stock, n.stock_name
    FROM quotes q JOIN names n ON q.stock = n.stock
),
enriched_as_of AS (
    SELECT q.seq, q.arrived_at, q.date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.stock,
        CASE WHEN s.stock_name IS NULL OR s.stock_name = '' THEN 'Not Found' ELSE s.stock_name END AS stock_name
    FROM quotes q ASOF JOIN symbols s ON q.stock = s.stock AND q.seq > s.seq
),
clocked AS (
    SELECT *, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_day
    FROM enriched_as_of
),
window_rows AS (
    SELECT c.seq, c.arrived_at, c.stock, c.stock_name, c.date, c.low, c.high, c.stream_day,
        CAST(c.date - CAST(k.range AS INTEGER) AS DATE) AS start_date,
        CAST(c.date - CAST(k.range AS INTEGER) + 3 AS DATE) AS end_date,
        CAST(c.date - CAST(k.range AS INTEGER) + 3 AS DATE) > c.stream_day AS on_time
    FROM clocked c, range(3) k
    WHERE c.date - CAST(k.range AS INTEGER) >= DATE '1960-01-01'
),
hopping AS (
    SELECT e.stock, e.stock_name, CAST(e.date - CAST(k.range AS INTEGER) AS DATE) AS start_date,
        CAST(e.date - CAST(k.range AS INTEGER) + 3 AS DATE) AS end_date,
        min(e.low) AS low, max(e.high) AS high,
        CASE WHEN max(e.high) = 0 THEN NULL ELSE (max(e.high) - min(e.low)) / max(e.high) END AS high_low_diff,
        count(*) AS quotes
    FROM enriched e, range(3) k
    WHERE e.date - CAST(k.range AS INTEGER) >= DATE '1960-01-01'
    GROUP BY ALL
),
anomalies AS (SELECT * EXCLUDE (quotes) FROM hopping WHERE high_low_diff > 0.4),
on_time_anomalies AS (
    SELECT stock, stock_name, start_date, end_date, min(low) AS low, max(high) AS high,
        CASE WHEN max(high) = 0 THEN NULL ELSE (max(high) - min(low)) / max(high) END AS high_low_diff
    FROM window_rows WHERE on_time
    GROUP BY ALL
    HAVING (max(high) - min(low)) / nullif(max(high), 0) > 0.4
),
update_log AS (
    SELECT * FROM (
        SELECT seq, arrived_at, stock, stock_name, start_date, end_date,
            min(low) OVER w AS low, max(high) OVER w AS high,
            (max(high) OVER w - min(low) OVER w) / nullif(max(high) OVER w, 0) AS high_low_diff
        FROM window_rows WHERE on_time
        WINDOW w AS (PARTITION BY stock, stock_name, start_date ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) WHERE high_low_diff > 0.4
)
"""

_MONTHLY = """
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, stock, stock_name,
    CAST(sum(CAST(close AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS close_avg,
    min(low) AS low, max(high) AS high,
    CAST(sum(CAST(volume AS DECIMAL(38,12))) AS DOUBLE) AS volume_sum
FROM {source} GROUP BY ALL
"""

VALID_QUOTE_LINES_SQL = r"""
SELECT seq, line FROM quote_lines
WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2}T.*,(\d+(\.\d+)?,){6}.+$')
"""

PARSE_QUOTES_SQL = FEED_STEPS_SQL + """
SELECT seq, date, open, high, low, close, adj_close, volume, stock, reason FROM parsed_quotes
"""

QUOTE_EVENT_TIME_SQL = FEED_STEPS_SQL + """
SELECT seq, stock, date, CAST(date - DATE '1960-01-01' AS BIGINT) AS event_day FROM quotes
"""

QUOTE_REJECT_SUMMARY_SQL = FEED_STEPS_SQL + """
SELECT src_file, reason, count(*) AS lines, min(seq) AS first_seq, max(seq) AS last_seq
FROM parsed_quotes WHERE reason IS NOT NULL GROUP BY ALL
"""

FILE_INGEST_AUDIT_SQL = FEED_STEPS_SQL + """
SELECT f.src_file, f.modified_at,
    count(p.seq) AS data_lines, count(p.date) AS valid_lines, count(p.seq) - count(p.date) AS rejected_lines,
    min(p.date) AS first_date, max(p.date) AS last_date
FROM feed_files f LEFT JOIN parsed_quotes p ON p.src_file = f.src_file
WHERE f.feed = 'quotes'
GROUP BY f.src_file, f.modified_at
"""

REPEATED_QUOTE_LINES_SQL = """
SELECT line, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT src_file) AS files
FROM quote_lines WHERE line_no > 1 GROUP BY line HAVING count(*) >= 2
"""

PARSE_SYMBOL_LINES_SQL = FEED_STEPS_SQL + "SELECT seq, stock, stock_name FROM symbols"

PARSE_SYMBOLS_PLAIN_SPLIT_SQL = FEED_STEPS_SQL + """
SELECT p.seq, p.stock, p.stock_name, p.stock_name IS DISTINCT FROM s.stock_name AS differs
FROM (SELECT seq, string_split(line, ',')[2] AS stock, string_split(line, ',')[3] AS stock_name
      FROM symbol_lines WHERE line_no > 1) p
LEFT JOIN symbols s ON s.seq = p.seq
WHERE p.stock IS NOT NULL AND p.stock <> ''
"""

SYMBOL_RENAME_HISTORY_SQL = FEED_STEPS_SQL + """
SELECT stock, stock_name, first_seq, last_seq, lines,
    count(*) OVER (PARTITION BY stock) AS names,
    last_seq = max(last_seq) OVER (PARTITION BY stock) AS is_current
FROM (
    SELECT stock, CASE WHEN stock_name IS NULL OR stock_name = '' THEN 'Not Found' ELSE stock_name END AS stock_name,
        min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS lines
    FROM symbols GROUP BY ALL
)
"""

SYMBOL_LINE_AUDIT_SQL = FEED_STEPS_SQL + """
SELECT seq, src_file, line_no, line, reason FROM (
    SELECT *, CASE WHEN stock IS NULL OR stock = '' THEN 'no_symbol'
                   WHEN stock_name IS NULL THEN 'no_name'
                   WHEN stock_name = '' THEN 'empty_name' END AS reason
    FROM symbol_rows
) WHERE reason IS NOT NULL
"""

LOAD_SYMBOL_NAMES_SQL = FEED_STEPS_SQL + "SELECT stock, stock_name, last_seq FROM names"

ENRICH_QUOTES_SQL = FEED_STEPS_SQL + """
SELECT seq, date, open, high, low, close, adj_close, volume, stock, stock_name FROM enriched
"""

ENRICH_AS_OF_ARRIVAL_SQL = FEED_STEPS_SQL + """
SELECT seq, date, open, high, low, close, adj_close, volume, stock, stock_name FROM enriched_as_of
"""

UNKNOWN_SYMBOL_QUOTES_SQL = FEED_STEPS_SQL + """
SELECT stock, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date
FROM quotes WHERE stock NOT IN (SELECT stock FROM symbols) GROUP BY stock
"""

QUOTES_BEFORE_SYMBOL_SQL = FEED_STEPS_SQL + """
SELECT q.stock, f.first_symbol_seq, count(*) AS dropped_quotes, min(q.date) AS first_date, max(q.date) AS last_date
FROM quotes q JOIN (SELECT stock, min(seq) AS first_symbol_seq FROM symbols GROUP BY stock) f
  ON q.stock = f.stock AND q.seq < f.first_symbol_seq
GROUP BY q.stock, f.first_symbol_seq
"""

MONTHLY_SUMMARY_SQL = FEED_STEPS_SQL + _MONTHLY.format(source="enriched")

# Over all quote files but the one that was changed last.
MONTHLY_SUMMARY_WITHOUT_LATEST_FILE_SQL = FEED_STEPS_SQL + """, latest_file AS (
    SELECT src_file FROM feed_files WHERE feed = 'quotes' ORDER BY modified_at DESC, src_file LIMIT 1
), remaining AS (
    SELECT e.* FROM enriched e JOIN quote_lines l USING (seq) WHERE l.src_file <> (SELECT src_file FROM latest_file)
)""" + _MONTHLY.format(source="remaining")

MONTHLY_SUMMARY_AS_OF_ARRIVAL_SQL = FEED_STEPS_SQL + _MONTHLY.format(source="enriched_as_of")

MONTHLY_UPDATE_LOG_SQL = FEED_STEPS_SQL + """
SELECT seq, year, month, stock, stock_name,
    CAST(sum(CAST(close AS DECIMAL(38,12))) OVER w AS DOUBLE) / count(*) OVER w AS close_avg,
    min(low) OVER w AS low, max(high) OVER w AS high,
    CAST(sum(CAST(volume AS DECIMAL(38,12))) OVER w AS DOUBLE) AS volume_sum
FROM (SELECT *, strftime(date, '%Y') AS year, strftime(date, '%m') AS month FROM enriched_as_of)
WINDOW w AS (PARTITION BY year, month, stock, stock_name ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_MONTHS_SQL = FEED_STEPS_SQL + _MONTHLY.format(source="enriched_as_of") + """
ORDER BY year DESC, month DESC, stock, stock_name LIMIT 5
"""

HOPPING_RANGE_SQL = FEED_STEPS_SQL + "SELECT * FROM hopping"

DAILY_RANGE_SQL = FEED_STEPS_SQL + """
SELECT stock, stock_name, date, min(low) AS low, max(high) AS high,
    CASE WHEN max(high) = 0 THEN NULL ELSE (max(high) - min(low)) / max(high) END AS high_low_diff,
    count(*) AS quotes
FROM enriched GROUP BY ALL
"""

PRICE_SWING_ANOMALIES_SQL = FEED_STEPS_SQL + "SELECT * FROM anomalies"

ON_TIME_WINDOWS_SQL = FEED_STEPS_SQL + """
SELECT seq, stock, stock_name, date, start_date, end_date, on_time FROM window_rows
"""

ON_TIME_ANOMALIES_SQL = FEED_STEPS_SQL + "SELECT * FROM on_time_anomalies"

LATE_QUOTE_REPORT_SQL = FEED_STEPS_SQL + """
SELECT seq, stock, stock_name, date, stream_day,
    CAST(stream_day - date AS INTEGER) AS lateness_days, CAST(count(*) AS INTEGER) AS windows_dropped
FROM window_rows WHERE NOT on_time
GROUP BY seq, stock, stock_name, date, stream_day
"""

ANOMALY_UPDATE_LOG_SQL = FEED_STEPS_SQL + """
SELECT seq, stock, stock_name, start_date, end_date, low, high, high_low_diff FROM update_log
"""

ANOMALY_FIRST_ALERT_SQL = FEED_STEPS_SQL + """
SELECT l.stock, l.stock_name, l.start_date,
    min(l.seq) AS first_seq, arg_min(l.arrived_at, l.seq) AS first_arrived_at,
    arg_min(l.high_low_diff, l.seq) AS first_diff, any_value(a.high_low_diff) AS final_diff
FROM update_log l JOIN on_time_anomalies a USING (stock, stock_name, start_date)
GROUP BY l.stock, l.stock_name, l.start_date
"""

LATEST_ANOMALIES_SQL = FEED_STEPS_SQL + """
SELECT * FROM on_time_anomalies ORDER BY end_date DESC, stock, stock_name LIMIT 5
"""

LATEST_ANOMALY_PER_STOCK_SQL = FEED_STEPS_SQL + """
SELECT stock, stock_name, start_date, end_date, low, high, high_low_diff, anomalies FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY end_date DESC, stock_name) AS rn,
        count(*) OVER (PARTITION BY stock) AS anomalies
    FROM on_time_anomalies
) WHERE rn = 1
"""

ANOMALY_EPISODES_SQL = FEED_STEPS_SQL + """
SELECT stock, stock_name, min(start_date) AS first_start, max(end_date) AS last_end, count(*) AS windows,
    min(low) AS low, max(high) AS high, max(high_low_diff) AS peak_diff
FROM (SELECT *, start_date - CAST(row_number() OVER (PARTITION BY stock, stock_name ORDER BY start_date) AS INTEGER) AS island
      FROM anomalies)
GROUP BY stock, stock_name, island
"""

ANOMALY_COUNTS_BY_MONTH_SQL = FEED_STEPS_SQL + """
SELECT strftime(start_date, '%Y') AS year, strftime(start_date, '%m') AS month, stock,
    count(*) AS anomalies, max(high_low_diff) AS peak_diff
FROM anomalies GROUP BY ALL
"""

ANOMALY_PARAMETER_SWEEP_SQL = FEED_STEPS_SQL + """,
grid_days AS (SELECT unnest([1, 2, 3, 5, 10, 20]) AS days),
grid_percent AS (SELECT unnest([20, 40, 60, 80]) AS percent),
all_windows AS (
    SELECT g.days, e.stock, e.stock_name, CAST(e.date - CAST(k.range AS INTEGER) AS DATE) AS start_date,
        (max(e.high) - min(e.low)) / nullif(max(e.high), 0) AS high_low_diff
    FROM enriched e, grid_days g, range(20) k
    WHERE k.range < g.days AND e.date - CAST(k.range AS INTEGER) >= DATE '1960-01-01'
    GROUP BY ALL
)
SELECT CAST(g.days AS INTEGER) AS days, CAST(p.percent AS INTEGER) AS percent,
    (SELECT count(*) FROM all_windows w WHERE w.days = g.days) AS windows,
    (SELECT count(*) FROM all_windows w WHERE w.days = g.days AND w.high_low_diff > p.percent / 100.0) AS anomalies,
    (SELECT count(DISTINCT stock) FROM all_windows w WHERE w.days = g.days AND w.high_low_diff > p.percent / 100.0) AS stocks
FROM grid_days g, grid_percent p
"""

INGEST_QUOTE_LINES_SQL = FEED_STEPS_SQL + """
SELECT seq, src_file, line_no, date, open, high, low, close, adj_close, volume, stock FROM quotes
"""

FEED_FILE_ORDER_SQL = """
SELECT src_file, feed, modified_at, path_rank, stream_rank, path_rank <> stream_rank AS out_of_order
FROM (
    SELECT src_file, feed, modified_at,
        row_number() OVER (PARTITION BY feed ORDER BY src_file) AS path_rank,
        row_number() OVER (PARTITION BY feed ORDER BY modified_at, src_file) AS stream_rank
    FROM feed_files
)
"""

PUBLISH_FEED_RECORDS_SQL = """
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY src_file, line_no) - 1 AS BIGINT) AS position,
    line AS value
FROM (
    SELECT 'stocks-results' AS topic, src_file, line_no, line FROM quote_lines WHERE line_no > 1
    UNION ALL
    SELECT 'symbols' AS topic, src_file, line_no, line FROM symbol_lines WHERE line_no > 1
)
"""

DECODE_MONTHLY_DOCUMENTS_SQL = FEED_STEPS_SQL + """
SELECT year || '-' || month || ';' || stock || ';' || stock_name AS doc_key,
    year, month, stock, stock_name, close_avg, low, high, volume_sum
FROM (""" + _MONTHLY.format(source="enriched_as_of") + """)
"""

DECODE_ANOMALY_DOCUMENTS_SQL = FEED_STEPS_SQL + """
SELECT stock || ';' || stock_name || ';' || CAST(start_date AS VARCHAR) || ';' || CAST(end_date AS VARCHAR) AS doc_key,
    CAST(start_date AS VARCHAR) AS start_date, CAST(end_date AS VARCHAR) AS end_date, stock_name,
    low, high, high_low_diff
FROM on_time_anomalies
"""

MONTHLY_CLOSE_CHANGE_SQL = FEED_STEPS_SQL + """
SELECT year, month, stock, stock_name, close_avg, prev_close_avg,
    CASE WHEN prev_close_avg = 0 THEN NULL ELSE close_avg / prev_close_avg - 1 END AS change
FROM (
    SELECT *, avg(close_avg) OVER (
        PARTITION BY stock ORDER BY CAST(year AS INT) * 12 + CAST(month AS INT)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS prev_close_avg
    FROM (""" + _MONTHLY.format(source="enriched_as_of") + """)
)
"""

QUOTE_HISTORY_GAPS_SQL = FEED_STEPS_SQL + """
, trading_days AS (SELECT DISTINCT date FROM enriched),
spans AS (
    SELECT stock, any_value(stock_name) AS stock_name, min(date) AS lo, max(date) AS hi FROM enriched GROUP BY stock
),
listed AS (
    SELECT s.stock, s.stock_name, t.date, q.date IS NULL AS missing
    FROM spans s JOIN trading_days t ON t.date BETWEEN s.lo AND s.hi
    LEFT JOIN (SELECT DISTINCT stock, date FROM enriched) q ON q.stock = s.stock AND q.date = t.date
),
runs AS (
    SELECT *, count(*) FILTER (NOT missing) OVER (PARTITION BY stock ORDER BY date) AS run FROM listed
)
SELECT stock, any_value(stock_name) AS stock_name, min(date) AS first_missing, max(date) AS last_missing,
    count(*) AS missing_days
FROM runs WHERE missing GROUP BY stock, run
"""

ANOMALY_ALERT_LATENCY_SQL = FEED_STEPS_SQL + """
, alerts AS (
    SELECT l.stock, l.stock_name, l.start_date, min(l.seq) AS first_seq, arg_min(l.arrived_at, l.seq) AS first_arrived_at
    FROM update_log l JOIN on_time_anomalies a USING (stock, stock_name, start_date) GROUP BY ALL
),
published AS (
    SELECT a.*, b.batch_id, b.published_at,
        row_number() OVER (PARTITION BY a.stock, a.stock_name, a.start_date ORDER BY b.published_at NULLS LAST, b.batch_id) AS n
    FROM alerts a LEFT JOIN live_batches b
        ON a.first_seq BETWEEN b.from_seq AND b.to_seq AND b.published_at IS NOT NULL
)
SELECT stock, stock_name, start_date, first_seq, first_arrived_at, batch_id, published_at,
    (epoch_us(published_at) - epoch_us(first_arrived_at)) / 1e6 AS latency_seconds
FROM published WHERE n = 1
"""

ADJUSTED_ANOMALY_CHECK_SQL = FEED_STEPS_SQL + """
SELECT a.stock, a.stock_name, a.start_date, a.high_low_diff,
    min(q.low * q.adj_close / q.close) AS adjusted_low, max(q.high * q.adj_close / q.close) AS adjusted_high,
    (max(q.high * q.adj_close / q.close) - min(q.low * q.adj_close / q.close))
        / nullif(max(q.high * q.adj_close / q.close), 0) AS adjusted_diff,
    coalesce((max(q.high * q.adj_close / q.close) - min(q.low * q.adj_close / q.close))
        / nullif(max(q.high * q.adj_close / q.close), 0) > 0.4, false) AS confirmed
FROM anomalies a
LEFT JOIN enriched q ON q.stock = a.stock AND q.date >= a.start_date AND q.date < a.end_date AND q.close > 0
GROUP BY a.stock, a.stock_name, a.start_date, a.high_low_diff
"""

LIVE_ANOMALY_RECONCILIATION_SQL = FEED_STEPS_SQL + """, causes AS (
    SELECT a.stock, a.start_date,
        count(w.seq) FILTER (NOT w.on_time) AS late_quotes,
        count(*) FILTER (w.seq IS NULL) AS unnamed_quotes,
        count(DISTINCT w.stock_name) FILTER (w.on_time) AS live_names
    FROM anomalies a
    JOIN enriched q ON q.stock = a.stock AND q.date >= a.start_date AND q.date < a.end_date
    LEFT JOIN window_rows w ON w.seq = q.seq AND w.start_date = a.start_date
    GROUP BY a.stock, a.start_date
), live AS (SELECT stock, start_date, max(high_low_diff) AS live_diff FROM on_time_anomalies GROUP BY ALL)
SELECT a.stock, a.stock_name, a.start_date, a.high_low_diff, l.live_diff,
    CASE WHEN l.live_diff IS NULL THEN 'missed'
         WHEN l.live_diff < a.high_low_diff - 1e-9 THEN 'understated' ELSE 'equal' END AS status,
    c.late_quotes, c.unnamed_quotes, c.live_names
FROM anomalies a JOIN causes c USING (stock, start_date) LEFT JOIN live l USING (stock, start_date)
"""

LIVE_RUN_COVERAGE_SQL = FEED_STEPS_SQL + """, counted AS (
    SELECT q.seq, q.src_file, q.reason, count(b.batch_id) AS times_published
    FROM parsed_quotes q
    LEFT JOIN live_batches b ON q.seq BETWEEN b.from_seq AND b.to_seq AND b.published_at IS NOT NULL
    GROUP BY ALL
), ranges AS (
    SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY seq)
        - row_number() OVER (PARTITION BY src_file, times_published ORDER BY seq) AS range
    FROM counted
)
SELECT src_file, min(seq) AS from_seq, max(seq) AS to_seq, times_published, count(*) AS lines,
    count(*) FILTER (reason IS NULL) AS quotes
FROM ranges WHERE times_published <> 1 GROUP BY src_file, times_published, range
"""
