"""DuckDB SQL stating the expected results of the report-store jobs in :mod:`logtally.plans.store`.

Queries run over views ``report_messages`` and ``report_store``. The merged
store is written the direct way, a full outer join of the newest message
value and the stored value per key.
"""

_LIST_RE = r"\[\([^ \t\n\x0B\f\r]+,[0-9]+\)(, \([^ \t\n\x0B\f\r]+,[0-9]+\))*\]"

_MSGS = """
msgs AS (SELECT DISTINCT topic, "partition", "offset", key AS report, value FROM report_messages)
"""

_ENTRIES = f"""
{_MSGS},
good AS (
  SELECT *, string_split(substr(value, 3, length(value) - 4), '), (') AS l
  FROM msgs WHERE report IS NOT NULL AND value IS NOT NULL AND regexp_full_match(value, '{_LIST_RE}')
),
pieces AS (SELECT topic, "partition", "offset", report, unnest(l) AS piece, generate_subscripts(l, 1) AS pos FROM good),
entries AS (
  SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, report,
    regexp_extract(piece, '^(.*),([0-9]+)$', 1) AS key,
    CAST(regexp_extract(piece, '^(.*),([0-9]+)$', 2) AS BIGINT) AS cnt
  FROM pieces
)
"""

_DOCS = r"""
docs AS (SELECT doc_id, topic, key_type AS report, regexp_replace(key_val, '^\{|\}$', '', 'g') AS body FROM report_store),
dpieces AS (
  SELECT doc_id, topic, report, unnest(l) AS piece, generate_subscripts(l, 1) AS pos
  FROM (SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, ', ') END AS l FROM docs)
),
dvalid AS (
  SELECT doc_id, topic, report, pos,
    regexp_extract(piece, '^(.*)=([0-9]+)$', 1) AS key,
    CAST(regexp_extract(piece, '^(.*)=([0-9]+)$', 2) AS BIGINT) AS cnt
  FROM dpieces WHERE regexp_matches(piece, '^(.*)=([0-9]+)$')
),
unpacked AS (
  SELECT doc_id, topic, report, key, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, key ORDER BY pos DESC) AS rn FROM dvalid
  ) WHERE rn = 1
)
"""

_LATEST = """
latest AS (
  SELECT feed, report, key, cnt, "offset" FROM (
    SELECT topic AS feed, report, key, cnt, "offset",
      row_number() OVER (PARTITION BY topic, report, key ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM entries
  ) WHERE rn = 1
)
"""

_MERGED = f"""
WITH {_ENTRIES}, {_DOCS}, {_LATEST},
old AS (SELECT topic AS feed, report, key, max(cnt) AS cnt FROM unpacked GROUP BY ALL),
merged AS (
  SELECT feed, report, key, coalesce(n.cnt, o.cnt) AS cnt
  FROM latest n FULL OUTER JOIN old o USING (feed, report, key)
)
"""

UNPACK_REPORTS_SQL = f"WITH {_ENTRIES} SELECT topic, \"partition\", \"offset\", pos, report, key, cnt FROM entries"

DROP_EMPTY_REPORTS_SQL = f"""
WITH {_MSGS}
SELECT topic, "partition", "offset", report, value FROM msgs WHERE value IS NOT NULL AND value <> '[]'
"""

QUARANTINE_BAD_REPORTS_SQL = f"""
WITH {_MSGS}
SELECT * FROM (
  SELECT topic, "partition", "offset", report, value,
    CASE WHEN report IS NULL THEN 'null_key'
         WHEN value IS NULL THEN 'null_value'
         WHEN value <> '[]' AND NOT regexp_full_match(value, '{_LIST_RE}') THEN 'malformed' END AS reason
  FROM msgs
) WHERE reason IS NOT NULL
"""

UNPACK_STORE_DOCUMENTS_SQL = f"WITH {_DOCS} SELECT doc_id, topic, report, key, cnt FROM unpacked"

DUPLICATE_STORE_DOCUMENTS_SQL = """
SELECT unique_key, CAST(count(*) AS INTEGER) AS n_docs, list_sort(list(doc_id)) AS doc_ids
FROM report_store GROUP BY unique_key HAVING count(*) >= 2
"""

LATEST_REPORT_VALUES_SQL = f"WITH {_ENTRIES}, {_LATEST} SELECT feed, report, key, cnt, \"offset\" FROM latest"

MERGE_REPORTS_SQL = _MERGED + "SELECT feed, report, key, cnt FROM merged"

COUNT_REGRESSIONS_SQL = f"""
WITH {_ENTRIES}
SELECT feed, report, key, "offset", pos, prev_cnt, cnt FROM (
  SELECT topic AS feed, report, key, "offset", pos, cnt,
    lag(cnt) OVER (PARTITION BY topic, report, key ORDER BY "partition", "offset", pos) AS prev_cnt
  FROM entries
) WHERE cnt < prev_cnt
"""

LIST_STORED_REPORTS_SQL = _MERGED + """
SELECT feed, report, count(*) AS n_keys, CAST(sum(cnt) AS BIGINT) AS total FROM merged GROUP BY feed, report
"""

_RANKED = """
ranked AS (
  SELECT feed, report, CAST(row_number() OVER (PARTITION BY feed, report ORDER BY cnt DESC, key) AS INTEGER) AS rank,
    key, cnt
  FROM merged
)
"""

RANK_REPORTS_SQL = _MERGED + f""", {_RANKED}
SELECT * FROM ranked
WHERE report NOT IN ('IpAddress', 'Resources', 'ResourcesErrors') OR rank <= 10
"""

_SHARES = """
shares AS (
  SELECT feed, report, key, cnt,
    CAST((2000 * cnt + total) // (2 * total) AS DOUBLE) / 10 AS pct
  FROM (
    SELECT *, sum(cnt) OVER (PARTITION BY feed, report) AS total FROM merged
    WHERE report IN ('ResCodesAll', 'ResCodes4xx', 'ResCodes5xx') AND regexp_full_match(key, '[0-9]+')
  )
)
"""

STATUS_SHARE_SQL = _MERGED + f", {_SHARES} SELECT feed, report, CAST(key AS INTEGER) AS status, cnt, pct FROM shares"

STATUS_SERIES_SQL = _MERGED + "SELECT feed, key AS label, cnt FROM merged WHERE report = 'ResCodesAll'"

READ_REPORT_SQL = _MERGED + "SELECT feed, key, cnt FROM merged WHERE report = 'ResourcesErrors'"

SERVE_REPORTS_SQL = _MERGED + f""", {_RANKED}, {_SHARES}
SELECT r.feed, r.report, r.rank, r.key, r.cnt, s.pct
FROM ranked r LEFT JOIN shares s USING (feed, report, key)
WHERE r.report NOT IN ('IpAddress', 'Resources', 'ResourcesErrors') OR r.rank <= 10
"""

WRITE_REPORT_TABLE_SQL = _MERGED + """
SELECT feed || '_' || report AS unique_key, feed AS topic, report AS key_type,
  '{' || string_agg(key || '=' || CAST(cnt AS VARCHAR), ', ' ORDER BY key) || '}' AS key_val,
  CAST(count(*) AS INTEGER) AS n_keys
FROM merged GROUP BY feed, report
"""

STORE_VERSIONS_SQL = f"""
WITH {_ENTRIES}, {_DOCS},
batches AS (
  SELECT topic, "partition", "offset", (row_number() OVER (PARTITION BY topic ORDER BY "partition", "offset") - 1) // 6 AS batch
  FROM msgs
),
sent AS (
  SELECT topic AS feed, report, key, batch, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, report, key, batch ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM entries JOIN batches USING (topic, "partition", "offset")
  ) WHERE rn = 1
),
stored AS (SELECT topic AS feed, report, key, -1 AS batch, max(cnt) AS cnt FROM unpacked GROUP BY topic, report, key),
steps AS (
  SELECT *, lag(cnt) OVER (PARTITION BY feed, report, key ORDER BY batch) AS before
  FROM (SELECT * FROM sent UNION ALL SELECT * FROM stored)
),
written AS (
  SELECT feed, report, batch, count(*) FILTER (before IS NULL) AS new_keys, sum(cnt - coalesce(before, 0)) AS added,
    count(*) FILTER (before IS NULL OR cnt <> before) AS n_changed, count(*) FILTER (cnt < before) AS n_lowered
  FROM steps GROUP BY feed, report, batch
)
SELECT feed, report,
  CAST(row_number() OVER w - CAST(min(batch) OVER (PARTITION BY feed, report) = -1 AS INTEGER) AS INTEGER) AS version,
  nullif(batch, -1) AS batch, CAST(sum(new_keys) OVER w AS BIGINT) AS n_keys, CAST(sum(added) OVER w AS BIGINT) AS total, n_changed, n_lowered
FROM written WINDOW w AS (PARTITION BY feed, report ORDER BY batch)
"""
