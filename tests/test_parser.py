"""Parser cases: validity, anchoring, sizes and whitespace rules of the log format."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions.logformat import parse_lines, render_line, valid_line

H = "h - - [01/Jan/2024:10:00:00 +0000]"

# (line, valid, status, bytes)
CASES = [
    (f'{H} "GET /a HTTP/1.0" 200 10', True, 200, 10),
    (f'{H} "GET /a HTTP/1.1" 200 10 "-" "ua"', True, 200, 10),
    (f'{H} "GET /a HTTP/1.0" 404 -', False, None, None),
    (f'{H} "GET /a" 200 10', False, None, None),
    (f'{H} "GET /a b HTTP/1.0" 200 10', False, None, None),
    (f'{H} "GET /a HTTP/1.0" 200 12abc', True, 200, 12),
    (f'{H} "GET /a HTTP/1.0" 999 0', True, 999, 0),
    (f'{H} "GET /a HTTP/1.0" 099 0', True, 99, 0),
    (f'{H} "GET /a HTTP/1.0" 2000 1', False, None, None),
    (f' {H} "GET /a HTTP/1.0" 200 10', False, None, None),
    ('h - - [junk +0000] "GET /a HTTP/1.0" 200 1', True, 200, 1),
    ('h - - [01/Jan/2024:9:05:07 -0800] "GET /a HTTP/1.0" 200 1', True, 200, 1),
    ('h - - [01/Jan/2024:10:00:00] "GET /a HTTP/1.0" 200 1', False, None, None),
    (f'{H} "GET /m?x=1,2(3) HTTP/1.0" 500 1', True, 500, 1),
    (f'{H} "GET /a HTTP/1.0" 200 99999999999999999999', False, None, None),
    (f'{H} "GET /a HTTP/1.0" 200 9223372036854775807', True, 200, 9223372036854775807),
    (f'{H} "GET /a HTTP/1.0" 200 00000000000000000000042', True, 200, 42),
    ("", False, None, None),
    (None, False, None, None),
    # The one whitespace character inside the time may be any of space, tab, LF, VT, FF or CR.
    ('h - - [01/Jan/2024:10:00:00\t+0000] "GET /a HTTP/1.0" 200 1', True, 200, 1),
    ('h - - [01/Jan/2024:10:00:00\n+0000] "GET /a HTTP/1.0" 200 1', True, 200, 1),
    ('h - - [01/Jan/2024:10:00:00\x0b+0000] "GET /a HTTP/1.0" 200 1', True, 200, 1),
    # Tabs for spaces between fields do not match; a vertical tab is whitespace, not part of a host.
    (f'h\t-\t- [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 1', False, None, None),
    ('h\x0b - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 1', False, None, None),
    # A newline after the size is ignored like any suffix.
    (f'{H} "GET /a HTTP/1.0" 200 7\nmore', True, 200, 7),
    # Non-ASCII text is kept exactly.
    (f'{H} "GET /wiki/café_日本 HTTP/1.1" 304 5', True, 304, 5),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    rows = parse_lines(df, keep=("i",)).orderBy("i").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(parsed, i):
    line, valid, status, size = CASES[i]
    row = parsed[i]
    assert row.is_valid is valid, line
    assert row.status == status
    assert row.bytes == size
    if not valid:
        assert all(getattr(row, f) is None for f in ("host", "ident", "auth_user", "time_raw", "method", "resource", "protocol"))


def test_fields_of_a_combined_line(spark):
    df = spark.createDataFrame([('1.2.3.4 id u7 [02/Mar/2026:00:02:38 +0530] "POST /x?a=(1),b HTTP/2.0" 201 905 "-" "curl"',)], "line string")
    row = parse_lines(df).first()
    assert (row.host, row.ident, row.auth_user, row.time_raw) == ("1.2.3.4", "id", "u7", "02/Mar/2026:00:02:38 +0530")
    assert (row.method, row.resource, row.protocol, row.status, row.bytes) == ("POST", "/x?a=(1),b", "HTTP/2.0", 201, 905)


def test_valid_line_agrees_with_parse(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    rows = parse_lines(df, keep=("line",)).select("is_valid", valid_line(F.col("line")).alias("v")).collect()
    assert all(r.is_valid == r.v for r in rows)


def test_render_then_parse_round_trip(spark):
    valid = [c[0] for c in CASES if c[1]]
    df = parse_lines(spark.createDataFrame([(v,) for v in valid], "line string"))
    fields = ["host", "ident", "auth_user", "time_raw", "method", "resource", "protocol", "status", "bytes"]
    rendered = df.select(*fields, render_line(*[F.col(f) for f in fields]).alias("again"))
    reparsed = parse_lines(rendered, line_col="again")
    first = sorted(tuple(r) for r in df.select(*fields).collect())
    second = sorted(tuple(r) for r in reparsed.select(*fields).collect())
    assert first == second
    assert rendered.where(F.col("again").contains("099")).count() == 1


@pytest.mark.parametrize("code", [200, 99, 404, 500, 999])
def test_has_status_agrees_with_the_parse(spark, code):
    from logtally.functions.logformat import has_status

    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    rows = parse_lines(df, keep=("line",)).select(
        (F.col("is_valid") & (F.col("status") == code)).alias("want"), has_status(F.col("line"), code).alias("got")
    ).collect()
    assert all((r.want is True) == r.got for r in rows)
