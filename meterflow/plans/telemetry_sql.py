"""DuckDB SQL stating what the telemetry-topic jobs return (view ``cache_telemetry``)."""

_VALID = """
msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM cache_telemetry),
valid AS (
    SELECT topic, "partition", "offset", "timestamp",
           CAST(value ->> '$.response_time_ms' AS DOUBLE) AS response_time_ms,
           value ->> '$.cache_status' AS cache_status,
           CAST(value ->> '$.cache_hit_percentage' AS DOUBLE) AS cache_hit_percentage
    FROM msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.cache_status') = 'VARCHAR' AND value ->> '$.cache_status' IN ('Hit', 'Miss')
      AND json_type(value, '$.response_time_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(value, '$.cache_hit_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)"""

TELEMETRY_PARSE_SQL = "WITH" + _VALID + "\nSELECT * FROM valid"

TELEMETRY_STATUS_BY_WINDOW_SQL = "WITH" + _VALID + """
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 900000000) AS BIGINT) * 900000000) AS window_start,
       count(*) FILTER (WHERE cache_status = 'Hit') AS hits, count(*) FILTER (WHERE cache_status = 'Miss') AS misses,
       avg(response_time_ms) AS mean_response_ms, max(response_time_ms) AS max_response_ms
FROM valid GROUP BY 1"""
