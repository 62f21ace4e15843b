"""DuckDB SQL stating what the lookup and request-log jobs return, over views
named after the tables (``lookup_requests``, ``cities``, ``cache_entries``).

Cache labels are computed the direct way here: each repeat is joined to every
resolved request between it and its previous use, and distinct keys are
counted. That is quadratic in requests per TTL, fine for test-sized logs.
"""


def _pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half to even to 2 places, in integer arithmetic."""
    q = f"(10000 * ({part}) // ({whole}))"
    r = f"(10000 * ({part}) % ({whole}))"
    return (
        f"CASE WHEN ({whole}) > 0 THEN CAST(CASE WHEN 2 * {r} > ({whole}) THEN {q} + 1 "
        f"WHEN 2 * {r} = ({whole}) THEN {q} + ({q} % 2) ELSE {q} END AS DOUBLE) / 100 END"
    )


# Every request with its match count and winning row; patterns are matched
# after dropping redundant escapes, and a dangling escape matches nothing.
_RESOLVE = r"""
req AS (
    SELECT *, lower(city) AS lcity, regexp_matches(city, '[%_\\]') AS is_pat FROM lookup_requests
),
plain AS (
    SELECT r.seq, count(c.id) AS matches, min(c.id) AS id, arg_min(c.country_code, c.id) AS country_code
    FROM req r LEFT JOIN cities c ON lower(c.name) = r.lcity
    WHERE NOT r.is_pat GROUP BY r.seq
),
pats AS (
    SELECT DISTINCT lcity,
           CASE WHEN regexp_matches(lcity, '(^|[^\\])(\\\\)*\\$') THEN NULL
                ELSE regexp_replace(lcity, '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') END AS pat
    FROM req WHERE is_pat
),
pat_match AS (
    SELECT p.lcity, count(c.id) AS matches, min(c.id) AS id, arg_min(c.country_code, c.id) AS country_code
    FROM pats p LEFT JOIN cities c ON p.pat IS NOT NULL AND lower(c.name) LIKE p.pat ESCAPE '\'
    GROUP BY p.lcity
),
resolved_all AS (
    SELECT r.seq, r.ts, r.city, r.latency_ms, 'city:' || r.lcity AS cache_key,
           coalesce(pl.matches, pm.matches, 0) AS matches,
           coalesce(pl.id, pm.id) AS id, coalesce(pl.country_code, pm.country_code) AS country_code
    FROM req r LEFT JOIN plain pl ON pl.seq = r.seq LEFT JOIN pat_match pm ON r.is_pat AND pm.lcity = r.lcity
),
res AS (SELECT * FROM resolved_all WHERE matches > 0)"""


def _labels(ttl: int = 600, capacity: int = 10, tag: str = "") -> str:
    """CTEs prev{tag}, rep{tag}, dist{tag}, lab{tag} for one cache policy."""
    return f""",
prev{tag} AS (
    SELECT *, lag(seq) OVER (PARTITION BY cache_key ORDER BY seq) AS prev_seq,
           lag(ts) OVER (PARTITION BY cache_key ORDER BY seq) AS prev_ts
    FROM res
),
rep{tag} AS (
    SELECT seq, cache_key, prev_seq, date_diff('microsecond', prev_ts, ts) AS age_us FROM prev{tag}
    WHERE prev_seq IS NOT NULL AND date_diff('microsecond', prev_ts, ts) < {ttl * 1000000}
),
dist{tag} AS (
    SELECT r.seq, count(DISTINCT b.cache_key) FILTER (WHERE b.cache_key <> r.cache_key) AS d
    FROM rep{tag} r LEFT JOIN res b ON b.seq > r.prev_seq AND b.seq < r.seq GROUP BY r.seq
),
lab{tag} AS (
    SELECT p.seq, p.ts, p.city, p.cache_key, p.country_code, p.latency_ms,
           (length(p.country_code) > 0 AND d.d IS NOT NULL AND d.d < {capacity}) AS hit
    FROM prev{tag} p LEFT JOIN dist{tag} d USING (seq)
)"""


_LABELS = _RESOLVE + _labels()

LOOKUP_RESOLVE_SQL = "WITH" + _RESOLVE + """
SELECT seq, ts, city, cache_key, CAST(matches AS BIGINT) AS matches, id, country_code FROM resolved_all"""

LOOKUP_UNRESOLVED_SQL = "WITH" + _RESOLVE + "\nSELECT seq, ts, city FROM resolved_all WHERE matches = 0"

LOOKUP_EXACT_SQL = "WITH" + _RESOLVE + """
SELECT r.seq, r.city, r.id, c.name, r.country_code
FROM resolved_all r JOIN cities c ON c.id = r.id
WHERE r.matches > 0 AND NOT regexp_matches(r.city, '[%_\\\\]')"""

LOOKUP_PATTERN_SQL = "WITH" + _RESOLVE + """
SELECT r.seq, r.city, r.id, c.name, r.country_code
FROM resolved_all r JOIN cities c ON c.id = r.id
WHERE r.matches > 0 AND regexp_matches(r.city, '[%_\\\\]')"""

_CACHED = """,
cached AS (
    SELECT r.seq, r.city, r.cache_key, e.country_code AS cached_code, r.country_code AS directory_code, r.matches
    FROM resolved_all r LEFT JOIN cache_entries e
      ON e.cache_key = r.cache_key AND e.expires_at > r.ts AND length(e.country_code) > 0
)"""

LOOKUP_TIERED_SQL = "WITH" + _RESOLVE + _CACHED + """
SELECT seq, city, coalesce(cached_code, directory_code) AS country_code,
       CASE WHEN cached_code IS NOT NULL THEN 'Hit' ELSE 'Miss' END AS cache_status
FROM cached WHERE cached_code IS NOT NULL OR matches > 0"""

STALE_CACHE_ANSWERS_SQL = "WITH" + _RESOLVE + _CACHED + """
SELECT seq, city, cache_key, cached_code, directory_code
FROM cached WHERE cached_code IS NOT NULL AND cached_code IS DISTINCT FROM directory_code"""

CACHE_HIT_LABELS_SQL = "WITH" + _LABELS + """
SELECT seq, cache_key, country_code, CASE WHEN hit THEN 'Hit' ELSE 'Miss' END AS cache_status FROM lab"""

TTL_REPEATS_SQL = "WITH" + _LABELS + "\nSELECT seq, cache_key, prev_seq, age_us FROM rep"

REUSE_DISTANCE_SQL = "WITH" + _LABELS + """
SELECT r.seq, r.cache_key, r.prev_seq, d.d AS distinct_keys_between FROM rep r JOIN dist d USING (seq)"""

HIT_SUMMARY_SQL = "WITH" + _LABELS + f"""
SELECT count(*) AS total_requests, count(*) FILTER (WHERE hit) AS total_hits,
       {_pct("count(*) FILTER (WHERE hit)", "count(*)")} AS hit_percentage
FROM lab"""

_RUNNING = _LABELS + """,
run AS (
    SELECT *, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_requests,
           count(*) FILTER (WHERE hit) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_hits
    FROM lab
)"""

RUNNING_HIT_RATE_SQL = "WITH" + _RUNNING + f"""
SELECT seq, CASE WHEN hit THEN 'Hit' ELSE 'Miss' END AS cache_status, total_requests, total_hits,
       {_pct("total_hits", "total_requests")} AS cache_hit_percentage
FROM run"""

CITY_LOOKUP_LOG_SQL = "WITH" + _RUNNING + f"""
SELECT seq, ts, city, country_code, CASE WHEN hit THEN 'Hit' ELSE 'Miss' END AS cache_status,
       CAST(round_even(CAST(latency_ms AS DECIMAL(38,10)), 2) AS DOUBLE) AS response_time_ms,
       {_pct("total_hits", "total_requests")} AS cache_hit_percentage
FROM run"""

HIT_RATE_BY_WINDOW_SQL = "WITH" + _LABELS + f"""
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 900000000) AS BIGINT) * 900000000) AS window_start,
       count(*) AS requests, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses,
       {_pct("count(*) FILTER (WHERE hit)", "count(*)")} AS hit_percentage,
       avg(latency_ms) AS mean_latency_ms
FROM lab GROUP BY 1"""

KEY_HIT_RATES_SQL = "WITH" + _LABELS + f"""
SELECT cache_key, min(country_code) AS country_code, count(*) AS requests,
       count(*) FILTER (WHERE hit) AS hits, {_pct("count(*) FILTER (WHERE hit)", "count(*)")} AS hit_percentage
FROM lab GROUP BY cache_key"""

LOOKUP_DAILY_OUTCOMES_SQL = "WITH" + _LABELS + f""",
d AS (
    SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE matches > 0) AS resolved,
           count(*) FILTER (WHERE matches = 0) AS unresolved
    FROM resolved_all GROUP BY 1
),
h AS (SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE hit) AS hits FROM lab GROUP BY 1)
SELECT d.day, d.requests, d.resolved, d.unresolved, coalesce(h.hits, 0) AS hits,
       {_pct("coalesce(h.hits, 0)", "d.resolved")} AS hit_percentage
FROM d LEFT JOIN h USING (day)"""

_SWEEP_TTLS = (300, 600, 1800, 3600)
_SWEEP_CAPS = (5, 10, 50, 100)

CACHE_POLICY_SWEEP_SQL = (
    "WITH"
    + _RESOLVE
    + _labels(3600, 10, "_h")
    + """,
combos AS (
    SELECT t AS ttl_seconds, c AS capacity FROM (VALUES """
    + ", ".join(f"({t})" for t in _SWEEP_TTLS)
    + """) tt(t) CROSS JOIN (VALUES """
    + ", ".join(f"({c})" for c in _SWEEP_CAPS)
    + """) cc(c)
),
facts AS (
    SELECT p.seq, p.country_code, r.age_us, d.d FROM prev_h p LEFT JOIN rep_h r USING (seq) LEFT JOIN dist_h d USING (seq)
),
counted AS (
    SELECT k.ttl_seconds, k.capacity, count(*) AS requests,
           count(*) FILTER (WHERE length(f.country_code) > 0 AND f.age_us < CAST(k.ttl_seconds AS BIGINT) * 1000000 AND f.d < k.capacity) AS hits
    FROM combos k CROSS JOIN facts f GROUP BY ALL
)
SELECT CAST(ttl_seconds AS INTEGER) AS ttl_seconds, CAST(capacity AS INTEGER) AS capacity, requests, hits, """
    + _pct("hits", "requests")
    + " AS hit_percentage FROM counted"
)

TOP_REQUESTED_KEYS_SQL = "WITH" + _RESOLVE + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, cache_key) AS INTEGER) AS rank, cache_key, requests, resolved
FROM (
    SELECT cache_key, count(*) AS requests, count(*) FILTER (WHERE matches > 0) AS resolved
    FROM resolved_all GROUP BY cache_key
) ORDER BY requests DESC, cache_key LIMIT 20"""

DISTINCT_KEYS_DAILY_SQL = "WITH" + _RESOLVE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT cache_key) AS distinct_keys,
       count(DISTINCT cache_key) FILTER (WHERE matches > 0) AS distinct_resolved_keys
FROM resolved_all GROUP BY 1"""

_LAST_BY_KEY = """
    SELECT cache_key, max(seq) AS last_seq, arg_max(ts, seq) AS last_seen, arg_max(country_code, seq) AS country_code"""

HOT_KEYS_AT_TIME_SQL = "WITH" + _RESOLVE + """,
moment AS (SELECT max(ts) AS at_ts FROM lookup_requests),
last AS (""" + _LAST_BY_KEY + """
    FROM res, moment WHERE res.ts <= moment.at_ts AND res.ts > moment.at_ts - INTERVAL 600 SECOND GROUP BY cache_key
)
SELECT CAST(row_number() OVER (ORDER BY last_seq DESC) AS INTEGER) AS rank, cache_key, country_code, last_seq, last_seen
FROM last ORDER BY last_seq DESC LIMIT 10"""

HOT_KEYS_HOURLY_SQL = "WITH" + _RESOLVE + """,
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour_start
    FROM lookup_requests
),
last AS (
    SELECT h.hour_start, r.cache_key, max(r.seq) AS last_seq, arg_max(r.ts, r.seq) AS last_seen,
           arg_max(r.country_code, r.seq) AS country_code
    FROM hours h JOIN res r
      ON r.ts < h.hour_start + INTERVAL 1 HOUR AND r.ts > h.hour_start + INTERVAL 1 HOUR - INTERVAL 600 SECOND
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY last_seq DESC) AS INTEGER) AS rank FROM last
)
SELECT hour_start, rank, cache_key, country_code, last_seen FROM ranked WHERE rank <= 10"""

CACHE_EVICTIONS_SQL = "WITH" + _RESOLVE + """,
nx AS (
    SELECT seq, ts, cache_key,
           lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lag(seq) OVER w AS prev_seq
    FROM res WINDOW w AS (PARTITION BY cache_key ORDER BY seq)
),
firsts AS (
    SELECT r.seq AS r_seq, j.seq AS j_seq, j.ts AS j_ts,
           row_number() OVER (PARTITION BY r.seq ORDER BY j.seq) AS k
    FROM nx r JOIN nx j
      ON j.seq > r.seq AND j.ts < r.ts + INTERVAL 600 SECOND
     AND (j.prev_seq IS NULL OR j.prev_seq < r.seq) AND j.cache_key <> r.cache_key
),
fate AS (
    SELECT r.*, f.j_seq AS e_seq, f.j_ts AS e_ts FROM nx r LEFT JOIN firsts f ON f.r_seq = r.seq AND f.k = 10
),
removals AS (
    SELECT date_trunc('hour', e_ts) AS hour_start, 1 AS ev, 0 AS ex FROM fate
    WHERE e_seq IS NOT NULL AND (next_seq IS NULL OR e_seq < next_seq)
    UNION ALL
    SELECT date_trunc('hour', ts + INTERVAL 600 SECOND), 0, 1 FROM fate
    WHERE NOT (e_seq IS NOT NULL AND (next_seq IS NULL OR e_seq < next_seq))
      AND (next_seq IS NULL OR next_ts >= ts + INTERVAL 600 SECOND)
)
SELECT hour_start, CAST(sum(ev) AS BIGINT) AS evictions, CAST(sum(ex) AS BIGINT) AS expirations
FROM removals GROUP BY hour_start"""

HOT_KEYS_DAILY_PEAK_SQL = "WITH" + _RESOLVE + """,
live AS (
    SELECT r.seq, CAST(r.ts AS DATE) AS day, count(DISTINCT u.cache_key) AS n
    FROM lookup_requests r LEFT JOIN res u ON u.seq <= r.seq AND u.ts > r.ts - INTERVAL 600 SECOND
    GROUP BY r.seq, r.ts
)
SELECT day, max(n) AS peak_keys FROM live GROUP BY day"""
