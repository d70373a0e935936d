"""DuckDB SQL stating the expected results of the raw-topic jobs in :mod:`logtally.plans.traffic`.

Each constant is a complete query over views named after the input tables
(``raw_messages``). Tests run them on small tables and compare the Spark
jobs' results with them. DuckDB's ``\\s`` omits the vertical tab, so the
whitespace class is spelled out.
"""

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
LOG_LINE_REGEX = (
    rf'^({_NWS}+) ({_NWS}+) ({_NWS}+) \[([A-Za-z0-9_:/]+{_WS}[+\-][0-9]{{4}})\] '
    rf'"({_NWS}+) ({_NWS}+) ({_NWS}+)" ([0-9]{{3}}) ([0-9]+)'
)

# One row per subscribed message with its parsed fields; invalid rows have NULL fields.
PARSE_LOG_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value AS line
  FROM raw_messages
  WHERE regexp_full_match(topic, '(?i)weblogs\\..+')
),
m AS (
  SELECT *,
    coalesce(regexp_matches(line, '{LOG_LINE_REGEX}'), false)
      AND TRY_CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL AS ok
  FROM msgs
)
SELECT topic, "partition", "offset",
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 1) END AS host,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 2) END AS ident,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 3) END AS auth_user,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 4) END AS time_raw,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 5) END AS method,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 6) END AS resource,
  CASE WHEN ok THEN regexp_extract(line, '{LOG_LINE_REGEX}', 7) END AS protocol,
  CASE WHEN ok THEN CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 8) AS INTEGER) END AS status,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 9) AS BIGINT) END AS bytes,
  ok AS is_valid
FROM m
"""

_REQ = f"WITH p AS ({PARSE_LOG_SQL}), r AS (SELECT * FROM p WHERE is_valid) "

VALID_REQUESTS_SQL = _REQ + """
SELECT topic, "partition", "offset", host, ident, auth_user, time_raw, method, resource, protocol, status, bytes FROM r
"""

QUARANTINE_INVALID_LINES_SQL = f"""
WITH p AS ({PARSE_LOG_SQL})
SELECT DISTINCT r.topic, r."partition", r."offset", r.value AS line
FROM raw_messages r JOIN p USING (topic, "partition", "offset")
WHERE NOT p.is_valid
"""

PROJECT_KEYS_SQL = _REQ + """
SELECT topic, "partition", "offset", 'status' AS dim, CAST(status AS VARCHAR) AS key FROM r
UNION ALL SELECT topic, "partition", "offset", 'host', host FROM r
UNION ALL SELECT topic, "partition", "offset", 'resource', resource FROM r
"""

FLAG_ERRORS_SQL = _REQ + """
SELECT topic, "partition", "offset", resource, CAST(CASE WHEN status >= 400 THEN 1 ELSE 0 END AS INTEGER) AS weight FROM r
"""

ERROR_REQUESTS_SQL = _REQ + """
SELECT topic, "partition", "offset", resource, status FROM r WHERE status >= 400
"""

STATUS_COUNTS_SQL = _REQ + "SELECT status, count(*) AS cnt FROM r GROUP BY status"
STATUS_4XX_SQL = _REQ + "SELECT status, count(*) AS cnt FROM r WHERE status BETWEEN 400 AND 499 GROUP BY status"
STATUS_5XX_SQL = _REQ + "SELECT status, count(*) AS cnt FROM r WHERE status BETWEEN 500 AND 599 GROUP BY status"
STATUS_CLASS_COUNTS_SQL = _REQ + "SELECT CAST(status // 100 AS INTEGER) AS status_class, count(*) AS cnt FROM r GROUP BY 1"
HOST_COUNTS_SQL = _REQ + "SELECT host, count(*) AS cnt FROM r GROUP BY host"
RESOURCE_COUNTS_SQL = _REQ + "SELECT resource, count(*) AS cnt FROM r GROUP BY resource"
ERROR_RESOURCE_COUNTS_SQL = _REQ + "SELECT resource, count(*) AS cnt FROM r WHERE status >= 400 GROUP BY resource"

DIMENSION_COUNTS_SQL = _REQ + """
SELECT 'status' AS dim, CAST(status AS VARCHAR) AS key, count(*) AS cnt FROM r GROUP BY status
UNION ALL SELECT 'host', host, count(*) FROM r GROUP BY host
UNION ALL SELECT 'resource', resource, count(*) FROM r GROUP BY resource
UNION ALL SELECT 'error_resource', resource, count(*) FROM r WHERE status >= 400 GROUP BY resource
"""


def _top(col: str, where: str = "") -> str:
    return _REQ + f"""
SELECT CAST(rank AS INTEGER) AS rank, {col}, cnt FROM (
  SELECT {col}, cnt, row_number() OVER (ORDER BY cnt DESC, {col}) AS rank
  FROM (SELECT {col}, count(*) AS cnt FROM r {where} GROUP BY {col})
) WHERE rank <= 10
"""


TOP_HOSTS_SQL = _top("host")
TOP_RESOURCES_SQL = _top("resource")
TOP_ERROR_RESOURCES_SQL = _top("resource", "WHERE status >= 400")

# The six reports as (report, key, cnt, rank) over dimension counts named ``dc``.
SIX_REPORTS_FROM_COUNTS_SQL = """
SELECT 'ResCodesAll' AS report, key, cnt, CAST(NULL AS INTEGER) AS rank FROM dc WHERE dim = 'status'
UNION ALL SELECT 'ResCodes4xx', key, cnt, NULL FROM dc WHERE dim = 'status' AND CAST(key AS INTEGER) BETWEEN 400 AND 499
UNION ALL SELECT 'ResCodes5xx', key, cnt, NULL FROM dc WHERE dim = 'status' AND CAST(key AS INTEGER) BETWEEN 500 AND 599
UNION ALL SELECT report, key, cnt, CAST(rank AS INTEGER) FROM (
  SELECT CASE dim WHEN 'host' THEN 'IpAddress' WHEN 'resource' THEN 'Resources' ELSE 'ResourcesErrors' END AS report,
    key, cnt, row_number() OVER (PARTITION BY dim ORDER BY cnt DESC, key) AS rank
  FROM dc WHERE dim <> 'status'
) WHERE rank <= 10
"""

ALL_REPORTS_SQL = f"WITH dc AS ({DIMENSION_COUNTS_SQL}) {SIX_REPORTS_FROM_COUNTS_SQL}"

EXPORT_LOG_LINES_SQL = _REQ + """
SELECT topic, "partition", "offset",
  host || ' ' || ident || ' ' || auth_user || ' [' || time_raw || '] "' || method || ' ' || resource || ' '
  || protocol || '" ' || lpad(CAST(status AS VARCHAR), 3, '0') || ' ' || CAST(bytes AS VARCHAR) AS line
FROM r
"""

INTAKE_SUMMARY_SQL = f"""
WITH per_msg AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
    max(CASE WHEN coalesce(regexp_matches(value, '{LOG_LINE_REGEX}'), false)
         AND TRY_CAST(regexp_extract(value, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL THEN 1 ELSE 0 END) AS ok
  FROM raw_messages GROUP BY ALL
)
SELECT topic, regexp_full_match(topic, '(?i)weblogs\\..+') AS subscribed,
  CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_messages,
  CAST(sum(ok) AS BIGINT) AS n_valid, CAST(sum(1 - ok) AS BIGINT) AS n_invalid
FROM per_msg GROUP BY topic
"""

# Valid lines are read by the log format, invalid ones by what they still show.
UNCOUNTED_ERRORS_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value AS line
  FROM raw_messages WHERE regexp_full_match(topic, '(?i)weblogs\\..+')
),
m AS (
  SELECT line, coalesce(regexp_matches(line, '{LOG_LINE_REGEX}'), false)
    AND TRY_CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL AS ok FROM msgs
),
counted AS (
  SELECT regexp_extract(line, '{LOG_LINE_REGEX}', 6) AS resource, CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 8) AS INTEGER) AS status, count(*) AS n
  FROM m WHERE ok GROUP BY ALL
),
shown AS (
  SELECT regexp_extract(line, '\\] "([^"]*)" ([0-9]{{3}})({_WS}|$)', 1) AS request,
    TRY_CAST(regexp_extract(line, '\\] "([^"]*)" ([0-9]{{3}})({_WS}|$)', 2) AS INTEGER) AS status
  FROM m WHERE NOT ok
),
missed AS (
  SELECT regexp_extract(request, '^{_WS}*{_NWS}+{_WS}+({_NWS}+)', 1) AS resource, status, count(*) AS n
  FROM shown WHERE status >= 400 GROUP BY ALL
)
SELECT resource, status, missed.n AS n_missed, coalesce(counted.n, 0) AS n_counted
FROM missed LEFT JOIN counted USING (resource, status)
"""

# Brute force: for every hour with a valid message, the reports over all messages up to its end.
REPLAY_REPORTS_BY_HOUR_SQL = f"""
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", value, timestamp FROM raw_messages
  WHERE regexp_full_match(topic, '(?i)weblogs\\..+')
),
r AS (
  SELECT date_trunc('hour', timestamp) AS hour,
    regexp_extract(value, '{LOG_LINE_REGEX}', 1) AS host,
    regexp_extract(value, '{LOG_LINE_REGEX}', 6) AS resource,
    CAST(regexp_extract(value, '{LOG_LINE_REGEX}', 8) AS INTEGER) AS status
  FROM raw
  WHERE regexp_matches(value, '{LOG_LINE_REGEX}')
    AND TRY_CAST(regexp_extract(value, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL
),
k AS (
  SELECT hour, 'status' AS dim, CAST(status AS VARCHAR) AS key FROM r
  UNION ALL SELECT hour, 'host', host FROM r
  UNION ALL SELECT hour, 'resource', resource FROM r
  UNION ALL SELECT hour, 'error_resource', resource FROM r WHERE status >= 400
),
hk AS (SELECT hour, dim, key, count(*) AS n FROM k GROUP BY ALL),
hours AS (SELECT DISTINCT hour FROM r),
cum AS (
  SELECT h.hour, hk.dim, hk.key, CAST(sum(hk.n) AS BIGINT) AS cnt
  FROM hours h JOIN hk ON hk.hour <= h.hour GROUP BY ALL
)
SELECT hour, 'ResCodesAll' AS report, key, cnt, CAST(NULL AS INTEGER) AS rank FROM cum WHERE dim = 'status'
UNION ALL SELECT hour, 'ResCodes4xx', key, cnt, NULL FROM cum WHERE dim = 'status' AND CAST(key AS INTEGER) BETWEEN 400 AND 499
UNION ALL SELECT hour, 'ResCodes5xx', key, cnt, NULL FROM cum WHERE dim = 'status' AND CAST(key AS INTEGER) BETWEEN 500 AND 599
UNION ALL SELECT hour, report, key, cnt, CAST(rank AS INTEGER) FROM (
  SELECT hour, CASE dim WHEN 'host' THEN 'IpAddress' WHEN 'resource' THEN 'Resources' ELSE 'ResourcesErrors' END AS report,
    key, cnt, row_number() OVER (PARTITION BY hour, dim ORDER BY cnt DESC, key) AS rank
  FROM cum WHERE dim <> 'status'
) WHERE rank <= 10
"""

# One printed-list message per report; 4xx and 5xx go out as '[]' when empty.
PUBLISH_REPORTS_SQL = f"""
WITH rep AS ({ALL_REPORTS_SQL}),
sent AS (
  SELECT report,
    '[' || string_agg('(' || key || ',' || CAST(cnt AS VARCHAR) || ')', ', '
                      ORDER BY coalesce(CAST(rank AS BIGINT), CAST(key AS BIGINT))) || ']' AS value
  FROM rep GROUP BY report
)
SELECT report, value FROM sent
UNION ALL
SELECT c.report, '[]' FROM (VALUES ('ResCodes4xx'), ('ResCodes5xx')) c(report)
WHERE EXISTS (SELECT 1 FROM sent WHERE report = 'ResCodesAll') AND c.report NOT IN (SELECT report FROM sent)
"""
