"""Errors whose lines fail the log format. All lines are made up for the test."""

from __future__ import annotations

from logtally.operators.requests import uncounted_errors

START = "h - - [01/Jul/1995:00:00:01 -0400]"


def test_missed_errors_stand_beside_counted_ones(spark):
    lines = [
        f'{START} "GET /a"b HTTP/1.0" 404 7',  # valid: a quote inside the resource
        f'{START} "GET /a HTTP/1.0" 404 7',
        f'{START} "GET /a HTTP/1.0" 404 -',
        f'{START} "GET /a HTTP/1.0" 404',
        f'{START} "GET" 500 -',
        f'{START} "GET /a HTTP/1.0" 200 -',  # no error
        f'{START} "GET /a HTTP/1.0" 4045 -',  # no status
        f'x {START} "x /a"b y z" 404 -',  # a quote inside the request text
        "",
        None,
    ]
    rows = [("weblogs.a", 0, i, line) for i, line in enumerate(lines)]
    raw = spark.createDataFrame([*rows, rows[2], ("other", 0, 1, lines[2])], "topic string, partition int, offset long, value string")
    assert {tuple(r) for r in uncounted_errors(raw).collect()} == {("/a", 404, 2, 1), ("", 500, 1, 0)}
