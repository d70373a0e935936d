"""Log times, visits and reloads on small topics made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from logtally.functions.logtime import with_log_time
from logtally.operators.history import broken_resources, client_sessions, count_without_resends
from logtally.plans.history import load_request_history

SCHEMA = "topic string, partition int, offset bigint, key int, value string, timestamp timestamp_ntz"


def _line(host: str, time: str, status: int = 200, resource: str = "/") -> str:
    return f'{host} - - [01/Mar/2026:{time} +0000] "GET {resource} HTTP/1.1" {status} 10'


def _topic(spark, lines, keys=None):
    keys = keys or range(1, len(lines) + 1)
    rows = [("weblogs.a", 0, i, k, line, datetime(2026, 3, 2)) for i, (line, k) in enumerate(zip(lines, keys, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/Mar/2026:9:05:00 +0530", datetime(2026, 3, 1, 3, 35)),
        ("1/Jan/2026:00:00:59 -1800", datetime(2026, 1, 1, 18, 0, 59)),
        ("31/Dec/2025:23:30:00 -0045", datetime(2026, 1, 1, 0, 15)),
        ("29/Feb/2024:12:00:00\t+0000", datetime(2024, 2, 29, 12)),
        ("30/Feb/2026:12:00:00 +0000", None),
        ("00/Mar/2026:12:00:00 +0000", None),
        ("01/mar/2026:12:00:00 +0000", None),
        ("01/Mar/0000:12:00:00 +0000", None),
        ("01/Mar/2026:24:00:00 +0000", None),
        ("01/Mar/2026:12:00:60 +0000", None),
        ("01/Mar/2026:12:00:00 +1801", None),
        ("01/Mar/2026:12:00:00 +0060", None),
        ("", None),
        (None, None),
    ],
)
def test_log_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "time_raw string")
    assert with_log_time(df).first().log_time == expected


def test_a_visit_goes_on_over_midnight_and_ends_after_more_than_the_gap(spark):
    before = _line("h", "23:50:00").replace("01/Mar", "28/Feb")
    raw = _topic(spark, [_line("h", "00:20:00", 500), before, _line("h", "00:50:01"), _line("h", "00:50:01", 404)])
    got = sorted(tuple(r) for r in client_sessions(raw).collect())
    error = datetime(2026, 3, 1, 0, 50, 1)
    assert got == [
        ("h", datetime(2026, 2, 28, 23, 50), datetime(2026, 3, 1, 0, 20), 2, 1, datetime(2026, 3, 1, 0, 20)),
        ("h", error, error, 2, 1, error),
    ]


def test_failures_count_from_the_second_after_the_last_success(spark):
    raw = _topic(spark, [
        _line("a", "10:00:00"), _line("a", "10:00:00", 500), _line("b", "10:00:01", 500), _line("c", "10:00:02", 404),
        _line("a", "09:00:00", 404, "/never"), _line("a", "11:00:00", 200, "/fine"), _line("a", "10:00:00", 500, "/fine"),
    ])
    got = sorted(tuple(r) for r in broken_resources(raw).collect())
    at = datetime(2026, 3, 1, 10)
    assert got == [("/", at, at.replace(second=1), 2, 2), ("/never", None, at.replace(hour=9), 1, 1)]


def test_successes_are_merged_with_failures_and_not_sent_to_every_task(spark):
    lines = [_line("a", "10:00:00", 200, f"/{i}") for i in range(20)] + [_line("b", "10:00:01", 404, "/3")]
    found = broken_resources(_topic(spark, lines))
    assert [(r.resource, r.n_failures) for r in found.collect()] == [("/3", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "Generate explode" not in plan


def test_a_line_is_sent_again_only_under_the_same_key(spark):
    line = _line("a", "10:00:00")
    raw = _topic(spark, [line] * 5, keys=[1, 1, 2, None, None])
    got = {(r.dim, r.cnt, r.n_resent) for r in count_without_resends(raw.union(raw)).collect()}
    assert got == {("status", 4, 1), ("host", 4, 1), ("resource", 4, 1)}


def test_loading_again_adds_only_new_messages(spark, tmp_path):
    first = _topic(spark, [_line("a", "10:00:00"), "broken"])
    more = _topic(spark, [_line("a", "10:00:00"), "broken", _line("b", "10:30:00", 500)])
    for i, (raw, expected) in enumerate([(first, (1, 0, 1, 10)), (first, (1, 0, 1, 10)), (more, (2, 1, 2, 20))]):
        raw.write.parquet(f"{tmp_path}/{i}/raw_messages.parquet")
        got = load_request_history(spark, f"{tmp_path}/{i}", f"{tmp_path}/out").collect()
        assert [tuple(r)[2:] for r in got] == [expected]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 1
