"""DuckDB SQL stating the expected results of the streaming jobs in :mod:`logtally.plans.streams`.

A stream's final result must equal the batch answer however the input is cut
into micro-batches, so most of these are the batch queries.
"""

from logtally.plans.logfiles_sql import LOG_FEED_SQL
from logtally.plans.store_sql import MERGE_REPORTS_SQL
from logtally.plans.traffic_sql import (
    ALL_REPORTS_SQL,
    DIMENSION_COUNTS_SQL,
    LOG_LINE_REGEX,
    SIX_REPORTS_FROM_COUNTS_SQL,
    STATUS_COUNTS_SQL,
)

READ_LOG_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", value AS line
FROM raw_messages WHERE regexp_full_match(topic, '(?i)weblogs\\..+')
"""

READ_REPORT_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", key AS report, value FROM report_messages
"""

STREAM_STATUS_COUNTS_SQL = STATUS_COUNTS_SQL

STREAM_COUNT_UPDATES_SQL = DIMENSION_COUNTS_SQL

STREAM_KEY_COUNTS_SQL = f"SELECT * FROM ({DIMENSION_COUNTS_SQL}) WHERE dim <> 'status'"

_PAST_COUNTS_SQL = DIMENSION_COUNTS_SQL.replace("raw_messages", "(SELECT * FROM raw_messages WHERE timestamp < TIMESTAMP '2026-03-09 00:00:00')")

START_FROM_PAST_COUNTS_SQL = f"""
SELECT dim, key, coalesce(past.cnt, 0) AS n_past, a.cnt
FROM ({DIMENSION_COUNTS_SQL}) AS a LEFT JOIN ({_PAST_COUNTS_SQL}) AS past USING (dim, key)
"""

STREAM_TOP_K_SQL = f"""
SELECT report, rank, key, cnt FROM ({ALL_REPORTS_SQL})
WHERE report IN ('IpAddress', 'Resources', 'ResourcesErrors')
"""

ANALYSE_LOG_STREAM_SQL = ALL_REPORTS_SQL

CONSUME_REPORT_STREAM_SQL = MERGE_REPORTS_SQL

REFRESH_DASHBOARD_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, report ORDER BY cnt DESC, key) AS rank,
    sum(cnt) OVER (PARTITION BY feed, report) AS total
  FROM ({MERGE_REPORTS_SQL})
),
pages(page, report, is_pie) AS (
  VALUES ('ResCodesAll', 'ResCodesAll', false), ('ResCodes4xx', 'ResCodes4xx', false), ('ResCodes5xx', 'ResCodes5xx', false),
    ('IpAddress', 'IpAddress', false), ('Resources', 'Resources', false), ('ResourcesErrors', 'ResourcesErrors', false),
    ('ResCodesAllPie', 'ResCodesAll', true), ('ResCodes4xxPie', 'ResCodes4xx', true), ('ResCodes5xxPie', 'ResCodes5xx', true),
    ('ResCodesAllBar', 'ResCodesAll', false)
)
SELECT feed, page, CAST(rank AS INTEGER) AS rank, key AS label, cnt,
  CASE WHEN is_pie AND total > 0 THEN CAST((2000 * cnt + total) // (2 * total) AS DOUBLE) / 10 END AS pct
FROM ranked JOIN pages USING (report)
WHERE report LIKE 'ResCodes%' OR rank <= 10
"""

# The six reports over every line of the shipped log files, identical lines counted each time.
LOG_FILE_REPORTS_SQL = f"""
WITH f AS ({LOG_FEED_SQL}),
r AS (
  SELECT regexp_extract(value, '{LOG_LINE_REGEX}', 1) AS host,
    regexp_extract(value, '{LOG_LINE_REGEX}', 6) AS resource,
    CAST(regexp_extract(value, '{LOG_LINE_REGEX}', 8) AS INTEGER) AS status
  FROM f
  WHERE regexp_matches(value, '{LOG_LINE_REGEX}')
    AND TRY_CAST(regexp_extract(value, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL
),
dc AS (
  SELECT 'status' AS dim, CAST(status AS VARCHAR) AS key, count(*) AS cnt FROM r GROUP BY status
  UNION ALL SELECT 'host', host, count(*) FROM r GROUP BY host
  UNION ALL SELECT 'resource', resource, count(*) FROM r GROUP BY resource
  UNION ALL SELECT 'error_resource', resource, count(*) FROM r WHERE status >= 400 GROUP BY resource
)
{SIX_REPORTS_FROM_COUNTS_SQL}
"""

MONITOR_LOG_FILES_SQL = LOG_FILE_REPORTS_SQL
