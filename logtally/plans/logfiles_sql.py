"""DuckDB SQL stating the expected results of the log-file jobs in :mod:`logtally.plans.logfiles`.

Queries run over a view ``log_file_lines``. Numbering uses one window per
file, which is fine for the small tables the tests use.
"""

from logtally.plans.traffic_sql import LOG_LINE_REGEX

_NUMBERED = """
WITH l AS (
  SELECT file_name, byte_offset, regexp_replace(line, '\\r$', '') AS line FROM log_file_lines
),
n AS (
  SELECT file_name, byte_offset, line,
    row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no
  FROM l
)
"""

READ_LOG_FILES_SQL = _NUMBERED + "SELECT file_name, byte_offset, line FROM l"

NUMBER_LINES_SQL = _NUMBERED + "SELECT file_name, line_no, line FROM n"

FIRST_LINES_SQL = _NUMBERED + "SELECT file_name, line_no, line FROM n WHERE line_no <= 5000"

_HITS = _NUMBERED + f""",
h AS (
  SELECT *, CASE WHEN regexp_matches(line, '{LOG_LINE_REGEX}')
                  AND TRY_CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 9) AS BIGINT) IS NOT NULL
                  AND CAST(regexp_extract(line, '{LOG_LINE_REGEX}', 8) AS INTEGER) = 200 THEN 1 ELSE 0 END AS hit
  FROM n
),
c AS (
  SELECT *, sum(hit) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hit_no FROM h
)
"""

_RELABELED = """
SELECT file_name, line_no,
  CASE WHEN hit = 1 AND hit_no % 10 = 0
       THEN regexp_extract(line, '^(.*?" )[0-9]{3} ', 1) || '404' || substr(line, length(regexp_extract(line, '^(.*?" )[0-9]{3} ', 1)) + 4)
       ELSE line END AS line,
  hit = 1 AND hit_no % 10 = 0 AS relabeled
FROM c
"""

RELABEL_EVERY_NTH_SQL = _HITS + _RELABELED

PREPARE_DEMO_LOG_SQL = _HITS + _RELABELED + " WHERE line_no <= 5000"

LOG_FEED_SQL = _NUMBERED + "SELECT file_name, CAST(line_no AS INTEGER) AS key, line AS value FROM n"
PUBLISH_LINES_SQL = LOG_FEED_SQL
PRODUCE_LOG_FEED_SQL = LOG_FEED_SQL
