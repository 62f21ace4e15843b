"""DuckDB SQL stating what the revenue jobs return, over views named after the
tables (``sms_usage``, ``pay_types``). The tests compare each job with it."""

# Accepted records with event time and exact toman revenue.
_ACCEPTED = r"""
accepted AS (
    SELECT *,
           try_strptime(RECORD_DATE, '%Y/%m/%d %H:%M:%S')::TIMESTAMP AS event_time,
           CAST(DEBIT_AMOUNT_42 AS DECIMAL(24,0)) * 0.0001 AS revenue_toman
    FROM sms_usage
    WHERE regexp_full_match(RECORD_DATE, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(RECORD_DATE, '%Y/%m/%d %H:%M:%S') IS NOT NULL
      AND (DEBIT_AMOUNT_42 IS NULL OR isfinite(DEBIT_AMOUNT_42))
)"""

_WINDOWS = _ACCEPTED + r""",
labelled AS (
    SELECT a.*, p.value AS pay_type_label,
           make_timestamp(CAST(floor(epoch_us(a.event_time) / 900000000) AS BIGINT) * 900000000) AS window_start
    FROM accepted a LEFT JOIN pay_types p ON a.PAYTYPE_515 = p.PayType
),
stats AS (
    SELECT window_start, pay_type_label AS Pay_type, count(*) AS Record_Count,
           sum(revenue_toman) AS revenue_sum, max(revenue_toman) AS max_rev, min(revenue_toman) AS min_rev
    FROM labelled GROUP BY ALL
)"""

WINDOW_COUNT_REVENUE_SQL = "WITH" + _WINDOWS + """
SELECT strftime(window_start, '%H:%M:%S %Y/%m/%d') AS RECORD_DATE, Pay_type,
       CAST(Record_Count AS BIGINT) AS Record_Count, CAST(round(revenue_sum, 2) AS DOUBLE) AS revenue
FROM stats"""

WINDOW_REVENUE_SQL = "WITH" + _WINDOWS + """
SELECT strftime(window_start, '%H:%M:%S %Y/%m/%d') AS RECORD_DATE, Pay_type,
       CAST(round(revenue_sum, 2) AS DOUBLE) AS revenue
FROM stats"""

WINDOW_MINMAX_SQL = "WITH" + _WINDOWS + """
SELECT strftime(window_start, '%H:%M:%S %Y/%m/%d') AS RECORD_DATE, Pay_type,
       CAST(round(max_rev, 2) AS DOUBLE) AS max_revenue, CAST(round(min_rev, 2) AS DOUBLE) AS min_revenue
FROM stats"""

DAILY_REVENUE_SQL = "WITH" + _ACCEPTED + """
SELECT strftime(CAST(event_time AS DATE), '%Y/%m/%d') AS Date,
       CAST(round(sum(revenue_toman), 2) AS DOUBLE) AS Daily_Revenue_Toman
FROM accepted GROUP BY 1"""

USAGE_ENRICHED_SQL = "WITH" + _ACCEPTED + """
SELECT a.CDR_ID_1, a.CDR_SUB_ID_2, a.event_time, a.PAYTYPE_515, p.value AS pay_type_label,
       a.DEBIT_AMOUNT_42, CAST(a.revenue_toman AS DECIMAL(24,4)) AS revenue_toman,
       a.CALLINGPARTYIMSI_494, a.ingest_ts
FROM accepted a LEFT JOIN pay_types p ON a.PAYTYPE_515 = p.PayType"""

USAGE_REJECTED_ROWS_SQL = r"""
SELECT CDR_ID_1, RECORD_DATE, PAYTYPE_515, DEBIT_AMOUNT_42, source_file,
       CASE WHEN NOT regexp_full_match(RECORD_DATE, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                 OR try_strptime(RECORD_DATE, '%Y/%m/%d %H:%M:%S') IS NULL THEN 'bad_time'
            ELSE 'bad_amount' END AS reason
FROM sms_usage
WHERE RECORD_DATE IS NOT NULL AND RECORD_DATE <> ''
  AND (NOT regexp_full_match(RECORD_DATE, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
       OR try_strptime(RECORD_DATE, '%Y/%m/%d %H:%M:%S') IS NULL
       OR (DEBIT_AMOUNT_42 IS NOT NULL AND NOT isfinite(DEBIT_AMOUNT_42)))"""

UNLABELLED_PAY_CODES_SQL = "WITH" + _ACCEPTED + """
SELECT PAYTYPE_515, count(*) AS rows, CAST(round(sum(revenue_toman), 2) AS DOUBLE) AS revenue,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM pay_types p WHERE p.PayType = a.PAYTYPE_515)
GROUP BY PAYTYPE_515"""

REDELIVERED_RECORDS_SQL = """
SELECT CDR_ID_1, CDR_SUB_ID_2, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM sms_usage WHERE CDR_ID_1 IS NOT NULL
GROUP BY CDR_ID_1, CDR_SUB_ID_2 HAVING count(*) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = "WITH" + _ACCEPTED + """,
arrivals AS (SELECT ingest_ts, max(event_time) AS newest FROM accepted GROUP BY ingest_ts),
marks AS (
    SELECT ingest_ts, max(newest) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM arrivals
),
late AS (
    SELECT a.event_time, greatest(coalesce(date_diff('second', a.event_time, k.m), 0), 0) AS lateness
    FROM accepted a JOIN marks k USING (ingest_ts)
)
SELECT CAST(event_time AS DATE) AS event_day, count(*) AS rows,
       count(*) FILTER (WHERE lateness > 3600) AS late_rows, max(lateness) AS max_lateness_seconds
FROM late GROUP BY 1"""

USAGE_REPORTS_SQL = "WITH" + _WINDOWS + """,
daily AS (
    SELECT strftime(CAST(window_start AS DATE), '%Y/%m/%d') AS period, CAST(round(sum(revenue_sum), 2) AS DOUBLE) AS revenue
    FROM stats GROUP BY 1
)
SELECT 'report1_daily' AS report, period, NULL::VARCHAR AS Pay_type, NULL::BIGINT AS Record_Count,
       revenue, NULL::DOUBLE AS max_revenue, NULL::DOUBLE AS min_revenue FROM daily
UNION ALL
SELECT 'report2_revenue', strftime(window_start, '%H:%M:%S %Y/%m/%d'), Pay_type, NULL,
       CAST(round(revenue_sum, 2) AS DOUBLE), NULL, NULL FROM stats
UNION ALL
SELECT 'report3_minmax', strftime(window_start, '%H:%M:%S %Y/%m/%d'), Pay_type, NULL, NULL,
       CAST(round(max_rev, 2) AS DOUBLE), CAST(round(min_rev, 2) AS DOUBLE) FROM stats
UNION ALL
SELECT 'report4_full', strftime(window_start, '%H:%M:%S %Y/%m/%d'), Pay_type, CAST(Record_Count AS BIGINT),
       CAST(round(revenue_sum, 2) AS DOUBLE), NULL, NULL FROM stats"""


LATE_DROP_COUNTS_SQL = "WITH" + _ACCEPTED + """,
arrivals AS (SELECT ingest_ts, max(event_time) AS newest FROM accepted GROUP BY ingest_ts),
marks AS (
    SELECT ingest_ts, max(newest) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM arrivals
)
SELECT date_trunc('hour', a.event_time) AS hour_start, l.limit_seconds, count(*) AS records,
       count(*) FILTER (WHERE time_bucket(INTERVAL 15 MINUTE, a.event_time) + INTERVAL 15 MINUTE
                              <= k.m - to_seconds(l.limit_seconds)) AS dropped
FROM accepted a JOIN marks k USING (ingest_ts), (VALUES (3600), (21600), (86400), (259200)) l(limit_seconds)
GROUP BY ALL"""

SUBSCRIBER_CHARGES_DAILY_SQL = "WITH" + _ACCEPTED + """
SELECT CAST(event_time AS DATE) AS event_day, CALLINGPARTYIMSI_494, count(*) AS records,
       CAST(round(sum(revenue_toman), 2) AS DOUBLE) AS revenue
FROM accepted GROUP BY ALL"""

DAILY_REVENUE_RECONCILIATION_SQL = "WITH" + _ACCEPTED + """,
once AS (
    SELECT CAST(event_time AS DATE) AS day, sum(revenue_toman) AS total
    FROM (SELECT DISTINCT * EXCLUDE (ingest_ts, source_file) FROM accepted) GROUP BY 1
),
every AS (
    SELECT CAST(event_time AS DATE) AS day, sum(revenue_toman) AS total,
           sum(revenue_toman) FILTER (WHERE ingest_ts < CAST(event_time AS DATE) + INTERVAL 1 DAY) AS at_close
    FROM accepted GROUP BY 1
)
SELECT strftime(day, '%Y/%m/%d') AS Date, CAST(round(every.total, 2) AS DOUBLE) AS revenue,
       CAST(round(at_close, 2) AS DOUBLE) AS revenue_at_close, CAST(round(once.total, 2) AS DOUBLE) AS revenue_once
FROM every JOIN once USING (day)"""


USAGE_ARCHIVE_SQL = "WITH" + _ACCEPTED + """
SELECT * EXCLUDE (ingest_ts, source_file, revenue_toman), CAST(event_time AS DATE) AS event_date,
       min(ingest_ts) AS first_ingest, count(*) AS deliveries
FROM accepted GROUP BY ALL"""

TRAFFIC_GAPS_SQL = "WITH" + _WINDOWS + """,
bounds AS (SELECT min(window_start)::DATE AS first_day, max(window_start) AS last_window FROM stats),
grid AS (
    SELECT w.window_start, l.Pay_type
    FROM (SELECT unnest(generate_series(first_day::TIMESTAMP, last_window, INTERVAL 15 MINUTE)) AS window_start FROM bounds) w,
         (SELECT DISTINCT Pay_type FROM stats) l
),
filled AS (
    SELECT g.window_start, g.Pay_type, coalesce(s.Record_Count, 0) AS n
    FROM grid g LEFT JOIN stats s ON g.window_start = s.window_start AND g.Pay_type IS NOT DISTINCT FROM s.Pay_type
)
SELECT f.window_start, f.Pay_type, CAST(f.n AS BIGINT) AS Record_Count, CAST(median(e.n) AS DOUBLE) AS usual_count
FROM filled f LEFT JOIN filled e
  ON f.Pay_type IS NOT DISTINCT FROM e.Pay_type AND e.window_start < f.window_start
 AND e.window_start >= f.window_start - INTERVAL 7 DAY AND e.window_start::TIME = f.window_start::TIME
GROUP BY f.window_start, f.Pay_type, f.n
HAVING f.n > 0 OR max(e.n) > 0"""

SENDER_PEAK_REACH_SQL = "WITH" + _ACCEPTED + """,
sent AS (
    SELECT CALLINGPARTYIMSI_494, CALLEDPARTYIMSI_495, event_time FROM accepted WHERE CALLINGPARTYIMSI_494 IS NOT NULL
),
spans AS (
    SELECT a.CALLINGPARTYIMSI_494, a.event_time, count(*) AS records, count(DISTINCT b.CALLEDPARTYIMSI_495) AS recipients
    FROM (SELECT DISTINCT CALLINGPARTYIMSI_494, event_time FROM sent) a JOIN sent b
      ON a.CALLINGPARTYIMSI_494 = b.CALLINGPARTYIMSI_494
     AND b.event_time <= a.event_time AND b.event_time > a.event_time - INTERVAL 3600 SECOND
    GROUP BY ALL
)
SELECT event_time::DATE AS event_day, CALLINGPARTYIMSI_494, max(records) AS peak_records, max(recipients) AS peak_recipients
FROM spans GROUP BY ALL"""
