"""DuckDB SQL stating the expected results of the jobs in :mod:`logtally.plans.history`."""

from logtally.plans.traffic_sql import PARSE_LOG_SQL

_TIME = r"^([0-9]{1,2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{1,2}):([0-9]{2}):([0-9]{2})[ \t\n\x0B\f\r]([+\-])([0-9]{2})([0-5][0-9])$"


def _part(i: int) -> str:
    return f"regexp_extract(time_raw, '{_TIME}', {i})"


# Every subscribed message with its log time; NULL where the line is invalid or names no real time.
_TIMED = f"""
WITH p AS ({PARSE_LOG_SQL}),
parts AS (
  SELECT *, CASE WHEN regexp_matches(time_raw, '{_TIME}') THEN
      {_part(3)} || '-' || lpad(CAST((strpos('JanFebMarAprMayJunJulAugSepOctNovDec', {_part(2)}) + 2) // 3 AS VARCHAR), 2, '0')
      || '-' || lpad({_part(1)}, 2, '0') || ' ' || lpad({_part(4)}, 2, '0') || ':' || {_part(5)} || ':' || {_part(6)} END AS local,
    TRY_CAST({_part(8)} AS INTEGER) * 60 + TRY_CAST({_part(9)} AS INTEGER) AS mins, {_part(7)} AS sign
  FROM p
),
t AS (
  SELECT *, CASE WHEN mins <= 1080 AND local NOT LIKE '0000%' AND local NOT LIKE '% 24:%' AND local NOT LIKE '%:60'
    THEN TRY_CAST(local AS TIMESTAMP) - to_minutes(CASE sign WHEN '-' THEN -mins ELSE mins END) END AS log_time
  FROM parts
),
r AS (SELECT * FROM t WHERE log_time IS NOT NULL)
"""

FEED_FRESHNESS_SQL = _TIMED + """
SELECT topic, "partition", max(m.timestamp) AS newest_message, max(log_time) AS newest_line
FROM t JOIN raw_messages m USING (topic, "partition", "offset") GROUP BY ALL
"""

LOAD_REQUEST_HISTORY_SQL = _TIMED + """
SELECT topic, date_trunc('hour', log_time) AS hour, count(*) AS n_requests, count(*) FILTER (status >= 400) AS n_errors,
  count(DISTINCT host) AS n_hosts, CAST(sum(CAST(bytes AS HUGEINT)) AS DECIMAL(38,0)) AS bytes
FROM r GROUP BY ALL
"""

BROKEN_RESOURCES_SQL = _TIMED + """,
ok AS (SELECT resource, max(log_time) AS last_ok FROM r WHERE status < 400 GROUP BY ALL)
SELECT resource, last_ok, min(log_time) AS broken_since, count(*) AS n_failures, count(DISTINCT host) AS n_hosts
FROM r LEFT JOIN ok USING (resource) WHERE status >= 400 AND (last_ok IS NULL OR log_time > last_ok) GROUP BY ALL
"""

CLIENT_SESSIONS_SQL = _TIMED + """,
marked AS (
  SELECT host, log_time, status,
    CASE WHEN log_time - lag(log_time) OVER (PARTITION BY host ORDER BY log_time) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM r
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY host ORDER BY log_time) AS visit FROM marked)
SELECT host, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS n_requests,
  count(*) FILTER (status >= 400) AS n_errors, min(log_time) FILTER (status >= 400) AS first_error
FROM numbered GROUP BY host, visit
"""

COUNT_WITHOUT_RESENDS_SQL = f"""
WITH p AS ({PARSE_LOG_SQL}),
m AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM raw_messages),
marked AS (
  SELECT p.*, m.key IS NOT NULL AND row_number() OVER (PARTITION BY topic, "partition", m.key, m.value ORDER BY "offset") > 1 AS again
  FROM p JOIN m USING (topic, "partition", "offset") WHERE is_valid
),
keys AS (
  SELECT 'status' AS dim, CAST(status AS VARCHAR) AS key, again FROM marked
  UNION ALL SELECT 'host', host, again FROM marked
  UNION ALL SELECT 'resource', resource, again FROM marked
  UNION ALL SELECT 'error_resource', resource, again FROM marked WHERE status >= 400
)
SELECT dim, key, count(*) FILTER (NOT again) AS cnt, count(*) FILTER (again) AS n_resent FROM keys GROUP BY ALL
"""
