"""DuckDB SQL stating what the directory jobs return, over views named after
the tables (``cities``, ``city_imports``, ``city_writes``)."""

# The 29 white-space characters stripped from import values (RE2 syntax).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_CLEAN = f"""
clean AS (
    SELECT line_no,
           regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS name,
           regexp_replace(countyCode, '^{_WS}+|{_WS}+$', '', 'g') AS country_code
    FROM city_imports
    WHERE city IS NOT NULL AND city <> '' AND countyCode IS NOT NULL AND countyCode <> ''
)"""

IMPORT_CLEAN_SQL = "WITH" + _CLEAN + "\nSELECT line_no, name, country_code FROM clean"

IMPORT_SKIPPED_SQL = """
SELECT line_no, city, countyCode,
       CASE WHEN city IS NULL OR city = '' THEN 'city' ELSE 'countyCode' END AS reason
FROM city_imports
WHERE city IS NULL OR city = '' OR countyCode IS NULL OR countyCode = ''"""

IMPORT_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE coalesce(city, '') <> '' AND coalesce(countyCode, '') <> '') AS success_count,
       count(*) FILTER (WHERE coalesce(city, '') = '' OR coalesce(countyCode, '') = '') AS skipped_count,
       CAST(0 AS BIGINT) AS error_count
FROM city_imports"""

IMPORT_CONFLICTS_SQL = "WITH" + _CLEAN + """
SELECT name, count(*) AS lines, count(DISTINCT country_code) AS codes,
       arg_max(country_code, line_no) AS winning_code, min(line_no) AS first_line, max(line_no) AS last_line
FROM clean GROUP BY name HAVING count(DISTINCT country_code) >= 2"""

_VALID = """
valid AS (
    SELECT DISTINCT seq, received_at, body ->> '$.name' AS name, body ->> '$.country_code' AS country_code
    FROM city_writes
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.name') = 'VARCHAR' AND json_type(body, '$.country_code') = 'VARCHAR'
)"""

WRITE_VALIDATION_SQL = "WITH" + _VALID + "\nSELECT seq, received_at, name, country_code FROM valid"

WRITE_REJECTS_SQL = "WITH" + _VALID + """
SELECT DISTINCT w.seq, w.received_at, w.body, 'invalid' AS reason
FROM city_writes w WHERE w.seq NOT IN (SELECT seq FROM valid)"""

_LATEST = _VALID + """,
latest AS (
    SELECT name, arg_max(country_code, seq) AS country_code, min(seq) AS first_seq, max(seq) AS last_seq,
           count(*) AS writes
    FROM valid GROUP BY name
),
new_ids AS (
    SELECT l.name, (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY l.first_seq) AS id
    FROM latest l WHERE l.name NOT IN (SELECT name FROM cities)
)"""

LATEST_WRITES_SQL = "WITH" + _LATEST + "\nSELECT name, country_code, first_seq, last_seq, writes FROM latest"

DIRECTORY_UPSERT_SQL = "WITH" + _LATEST + """
SELECT c.id, c.name, coalesce(l.country_code, c.country_code) AS country_code
FROM cities c LEFT JOIN latest l USING (name)
UNION ALL
SELECT n.id, n.name, l.country_code FROM new_ids n JOIN latest l USING (name)"""

UPSERT_RESPONSES_SQL = "WITH" + _LATEST + """,
ids AS (SELECT name, id FROM cities UNION ALL SELECT name, id FROM new_ids)
SELECT v.seq, i.id, v.name, v.country_code FROM valid v JOIN ids i USING (name)"""

DIRECTORY_CHANGES_SQL = "WITH" + _LATEST + """
SELECT l.name, coalesce(c.id, n.id) AS id, c.country_code AS old_country_code,
       l.country_code AS new_country_code,
       CASE WHEN c.id IS NULL THEN 'insert' WHEN c.country_code = l.country_code THEN 'same' ELSE 'update' END AS change
FROM latest l LEFT JOIN cities c USING (name) LEFT JOIN new_ids n USING (name)"""

CITY_IMPORT_LOAD_SQL = "WITH" + _CLEAN + """,
latest AS (
    SELECT name, arg_max(country_code, line_no) AS country_code, min(line_no) AS first_line
    FROM clean GROUP BY name
),
new_ids AS (
    SELECT l.name, (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY l.first_line) AS id
    FROM latest l WHERE l.name NOT IN (SELECT name FROM cities)
)
SELECT c.id, c.name, coalesce(l.country_code, c.country_code) AS country_code
FROM cities c LEFT JOIN latest l USING (name)
UNION ALL
SELECT n.id, n.name, l.country_code FROM new_ids n JOIN latest l USING (name)"""

DIRECTORY_CASE_COLLISIONS_SQL = """
WITH k AS (
    SELECT lower(name) AS name_key, id, name, country_code,
           count(*) OVER (PARTITION BY lower(name)) AS n, min(id) OVER (PARTITION BY lower(name)) AS min_id
    FROM cities
)
SELECT name_key, id, name, country_code, id = min_id AS wins FROM k WHERE n > 1"""


DIRECTORY_HISTORY_SQL = "WITH" + _LATEST + """,
ids AS (SELECT name, id FROM cities UNION ALL SELECT name, id FROM new_ids),
codes AS (
    SELECT name, country_code, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS from_seq FROM cities
    UNION ALL
    SELECT name, country_code, received_at, seq FROM valid
),
compared AS (
    SELECT *, lag(country_code) OVER (PARTITION BY name ORDER BY from_seq NULLS FIRST) AS before FROM codes
),
versions AS (
    SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to
    FROM compared WHERE before IS DISTINCT FROM country_code
    WINDOW w AS (PARTITION BY name ORDER BY from_seq NULLS FIRST)
)
SELECT name, CAST(version AS INTEGER) AS version, id, country_code, valid_from, valid_to, from_seq
FROM versions JOIN ids USING (name)"""
