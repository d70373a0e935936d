"""Every job with expected-result SQL gives the same rows as DuckDB on the same tables.

Batch jobs run on the small odd tables (NULL lines, copied messages, repeated
keys) and on the smallest scale; streaming jobs on the smallest scale.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, tables_dir
from logtally.plans import history, history_sql, logfiles, logfiles_sql, store, store_sql, streams, streams_sql, traffic, traffic_sql

BATCH = [
    (traffic, traffic_sql, name)
    for name in (
        "parse_log", "valid_requests", "quarantine_invalid_lines", "project_keys", "flag_errors",
        "error_requests", "export_log_lines", "status_counts", "status_4xx", "status_5xx",
        "status_class_counts", "host_counts", "resource_counts", "error_resource_counts",
        "dimension_counts", "top_hosts", "top_resources", "top_error_resources", "all_reports",
        "publish_reports", "intake_summary", "uncounted_errors", "replay_reports_by_hour",
    )
] + [
    (history, history_sql, name)
    for name in (
        "load_request_history", "feed_freshness", "broken_resources", "client_sessions", "count_without_resends",
    )
] + [
    (logfiles, logfiles_sql, name)
    for name in (
        "read_log_files", "number_lines", "first_lines", "relabel_every_nth", "prepare_demo_log",
        "publish_lines", "produce_log_feed",
    )
] + [
    (store, store_sql, name)
    for name in (
        "unpack_reports", "drop_empty_reports", "quarantine_bad_reports", "unpack_store_documents",
        "duplicate_store_documents", "latest_report_values", "merge_reports", "count_regressions",
        "list_stored_reports", "rank_reports", "status_share", "status_series", "read_report",
        "serve_reports", "write_report_table", "store_versions",
    )
]

STREAMS = [
    (streams, streams_sql, name)
    for name in (
        "read_log_stream", "read_report_stream", "stream_status_counts", "stream_key_counts",
        "stream_count_updates", "stream_top_k", "analyse_log_stream", "consume_report_stream", "refresh_dashboard", "start_from_past_counts",
        "monitor_log_files",
    )
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("jobs,sqls,name", BATCH, ids=[b[2] for b in BATCH])
def test_batch_job_matches_sql(spark, jobs, sqls, name, folder):
    where = tables_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, where), getattr(sqls, name.upper() + "_SQL"), where)


@pytest.mark.parametrize("jobs,sqls,name", STREAMS, ids=[s[2] for s in STREAMS])
def test_stream_job_matches_batch_sql(spark, jobs, sqls, name):
    where = tables_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, where), getattr(sqls, name.upper() + "_SQL"), where)
