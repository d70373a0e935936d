"""Properties that hold whatever the data: chunking, merging order, batch cuts, sketch bounds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables_dir
from logtally.functions.printed import is_printed_list, list_entries, print_list
from logtally.operators import lines as line_ops
from logtally.operators import store as store_ops
from logtally.operators.topk import approx_top_k, top_k
from logtally.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_line_numbers_do_not_depend_on_chunk_size(spark):
    lines = read_table(spark, tables_dir("odd"), "log_file_lines")
    brute = line_ops.read_log_files(lines).select(
        "file_name",
        F.row_number().over(Window.partitionBy("file_name").orderBy("byte_offset")).cast("bigint").alias("line_no"),
        "line",
    )
    expected = _sorted(brute)
    for chunk in (1 << 10, 1 << 14, 1 << 26):
        numbered = line_ops.number_lines(line_ops.read_log_files(lines), chunk_bytes=chunk)
        assert _sorted(numbered.select("file_name", "line_no", "line")) == expected


def test_relabel_and_demo_cut_do_not_depend_on_chunk_size(spark):
    lines = read_table(spark, tables_dir("odd"), "log_file_lines")
    whole = _sorted(line_ops.relabel_every_nth(lines))
    demo = _sorted(line_ops.prepare_demo_log(lines, n_lines=700))
    assert _sorted(line_ops.relabel_every_nth(lines, chunk_bytes=1 << 12)) == whole
    assert _sorted(line_ops.prepare_demo_log(lines, n_lines=700, chunk_bytes=1 << 12)) == demo
    assert len(demo) == 700 * lines.select("file_name").distinct().count()
    # Per file, the rewritten count is floor(valid 200s among kept lines / 10).
    per_file = {}
    for file_name, line_no, line, relabeled in demo:
        per_file.setdefault(file_name, 0)
        per_file[file_name] += int(relabeled)
    kept = spark.createDataFrame([(r[0], r[2].replace(" 404 ", " 200 ", 1) if r[3] else r[2]) for r in demo], "file_name string, line string")
    from logtally.functions.logformat import parse_lines

    hits = parse_lines(kept, keep=("file_name",)).where("is_valid AND status = 200").groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] // 10 for r in hits} == per_file


def test_relabel_changes_only_status_digits(spark):
    # Made-up lines for the test.
    rows = [
        ("f", 0, 'h - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 200'),
        ("f", 80, 'h - - [01/Jan/2024:10:00:00 +0000] "GET /200 HTTP/1.0" 200 5\r'),
        ("f", 160, 'h - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 404 200'),
        ("f", 240, "junk 200"),
    ]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    out = line_ops.relabel_every_nth(df, every=1).orderBy("line_no").collect()
    assert [r.relabeled for r in out] == [True, True, False, False]
    assert out[0].line == 'h - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 404 200'
    assert out[1].line == 'h - - [01/Jan/2024:10:00:00 +0000] "GET /200 HTTP/1.0" 404 5'


def test_printed_lists_round_trip(spark):
    msgs = read_table(spark, tables_dir("odd"), "report_messages").where(is_printed_list(F.col("value")))
    again = msgs.select("value", print_list(F.transform(list_entries(F.col("value")), lambda e: F.struct(e["key"], e["cnt"]))).alias("again"))
    assert again.where(F.col("value") != F.col("again")).count() == 0
    assert msgs.count() > 0


def _messages(spark, rows):
    return spark.createDataFrame(
        [("t", 0, off, key, value, None) for off, key, value in rows],
        "topic string, partition int, offset bigint, key string, value string, timestamp timestamp_ntz",
    )


def test_top_lists_served_from_sent_lists_are_exact(spark):
    # Hand-worked: k = 2, hosts a..f over four batches (batch 2 had only invalid lines).
    sent = _messages(spark, [
        (0, "IpAddress", "[(a,3), (b,2)]"),
        (1, "IpAddress", "[(c,4), (d,1)]"),
        (3, "IpAddress", "[(f,6), (e,5)]"),
    ])
    merged = store_ops.merged_store(read_table(spark, tables_dir("sf0.001"), "report_store").limit(0), sent)
    assert _sorted(merged.select("key", "cnt")) == [("a", 3), ("b", 2), ("c", 4), ("d", 1), ("e", 5), ("f", 6)]
    served = store_ops.rank_reports(merged, k=2).orderBy("rank")
    assert [(r.key, r.cnt) for r in served.collect()] == [("f", 6), ("e", 5)]


def test_merge_is_order_free_and_replay_safe(spark):
    msgs = read_table(spark, tables_dir("odd"), "report_messages")
    docs = read_table(spark, tables_dir("odd"), "report_store")
    once = _sorted(store_ops.merged_store(docs, msgs))
    replayed = msgs.unionByName(msgs.where(F.col("offset") % 3 == 0))
    assert _sorted(store_ops.merged_store(docs, replayed)) == once
    # Merging in two steps, as micro-batches do, gives the same store.
    first = store_ops.merge_store_rows(store_ops.store_rows(docs, msgs.where("offset % 2 = 0")))
    rest = store_ops.store_rows(None, msgs.where("offset % 2 = 1"))
    two_step = store_ops.merge_store_rows(first.unionByName(rest)).select(*store_ops.STORE_KEY, "cnt")
    assert _sorted(two_step) == once


def test_count_regressions_do_not_depend_on_chunk_size(spark):
    msgs = read_table(spark, tables_dir("odd"), "report_messages")
    base = _sorted(store_ops.count_regressions(msgs))
    assert base
    assert _sorted(store_ops.count_regressions(msgs, offset_chunk=3)) == base


def test_later_lower_count_wins(spark):
    msgs = _messages(spark, [(5, "Resources", "[(/a,9), (/b,1)]"), (7, "Resources", "[(/a,2)]")])
    latest = store_ops.latest_report_values(msgs)
    assert _sorted(latest.select("key", "cnt", "offset")) == [("/a", 2, 7), ("/b", 1, 5)]
    reg = store_ops.count_regressions(msgs).collect()
    assert [(r.key, r.prev_cnt, r.cnt) for r in reg] == [("/a", 9, 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_approx_top_k_bounds(spark, seed):
    rng = random.Random(seed)
    # Skewed keys: one key a third of the rows, a long tail of rare keys.
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 40)}" for _ in range(4000)] + [f"rare{i}" for i in range(2000)]
    # Odd keys: a case variant of the hot key, non-ASCII text and punctuation are distinct keys.
    keys += ["HOT"] * 150 + ["hôte-日本"] * 140 + ["[::1]"] * 130 + ["a,b=(c)"] * 120
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "host string").repartition(6)
    n = len(keys)
    tracked = 512
    approx = approx_top_k(df, "host", k=10, tracked=tracked).collect()
    exact = {r.host: r.cnt for r in df.groupBy("host").agg(F.count("*").alias("cnt")).collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    eps = 4 * n / tracked
    assert len(approx) == 10
    for r in approx:
        assert abs(r.cnt - exact[r.host]) <= eps
    names = {r.host for r in approx}
    assert all(h in names for h, c in exact.items() if c > c10 + 2 * eps)
    assert not any(h in names for h, c in exact.items() if c < c10 - 2 * eps)
    assert [r.rank for r in approx] == list(range(1, 11))
    exact_top = top_k(df.groupBy("host").agg(F.count("*").alias("cnt")), "host").first()
    assert approx[0].host == exact_top.host == "hot"


def test_repeated_key_in_one_message_takes_its_last_entry(spark):
    msgs = _messages(spark, [
        (1, "Resources", "[(/a,5), (/b,1), (/a,2)]"),
        (1, "Resources", "[(/a,5), (/b,1), (/a,2)]"),  # a copy of the same message
        (2, "IpAddress", "[(h,3)]"),
    ])
    latest = store_ops.latest_report_values(msgs)
    assert _sorted(latest.select("report", "key", "cnt", "offset")) == [
        ("IpAddress", "h", 3, 2), ("Resources", "/a", 2, 1), ("Resources", "/b", 1, 1),
    ]


def test_demo_log_is_one_ordered_text_file_per_input(spark, tmp_path):
    import glob
    import os

    from logtally.plans import logfiles

    rows = logfiles.prepare_demo_log(spark, tables_dir("sf0.001"), out_dir=str(tmp_path / "demo"))
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.file_name.replace("/", "%2F"), []).append((r.line_no, r.line))
    folders = glob.glob(str(tmp_path / "demo" / "text" / "file_name=*"))
    assert len(folders) == len(expected)
    for folder in folders:
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
            text = fh.read().split("\n")[:-1]
        assert text == [line for _, line in sorted(expected[folder.split("file_name=")[1]])]


def test_quarantine_reasons_follow_their_order(spark):
    # Made-up report messages for the test, one per rule.
    msgs = _messages(spark, [
        (1, None, None),
        (2, None, "[(a,1)]"),
        (3, "Resources", None),
        (4, "Resources", "MapPartitionsRDD[22] at mapWithState"),
        (5, "Resources", "[(a b,1)]"),
        (6, "Resources", "[]"),
        (7, "Resources", "[(a,(1),2), (b=c,3)]"),
    ])
    got = {r.offset: r.reason for r in store_ops.quarantine_bad_reports(msgs).collect()}
    assert got == {1: "null_key", 2: "null_key", 3: "null_value", 4: "malformed", 5: "malformed"}
    entries = _sorted(store_ops.unpack_reports(msgs).select("offset", "pos", "key", "cnt"))
    assert entries == [(7, 1, "a,(1)", 2), (7, 2, "b=c", 3)]


def test_intake_summary_subscription_and_copies(spark, tmp_path):
    from logtally.plans import traffic

    ok = 'h - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 1'
    # Made-up raw-topic rows for the test.
    rows = [
        ("WebLogs.CDN", 0, 1, ok), ("WebLogs.CDN", 0, 1, ok), ("WebLogs.CDN", 0, 2, None),
        ("weblogs.", 0, 1, ok), ("xweblogs.edge", 0, 1, ok), ("healthcheck.pings", 0, 1, "ping"),
        ("WEBLOGS.api", 1, 1, "junk"),
    ]
    df = spark.createDataFrame(
        [(t, p, o, o, v, None) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, key int, value string, timestamp timestamp_ntz",
    )
    df.coalesce(1).write.parquet(str(tmp_path / "raw_messages.parquet"))
    got = {r.topic: tuple(r)[1:] for r in traffic.intake_summary(spark, str(tmp_path)).collect()}
    assert got == {
        "WebLogs.CDN": (True, 3, 2, 1, 1),
        "weblogs.": (False, 1, 1, 1, 0),
        "xweblogs.edge": (False, 1, 1, 1, 0),
        "healthcheck.pings": (False, 1, 1, 0, 1),
        "WEBLOGS.api": (True, 1, 1, 0, 1),
    }


def test_status_shares_round_half_up_within_their_own_report(spark):
    msgs = _messages(spark, [
        (1, "ResCodesAll", "[(200,15), (404,1)]"),
        (2, "ResCodes4xx", "[(404,1), (403,7)]"),
        (3, "ResCodesAll", "[(200,15), (404,1), (xyz,5)]"),
    ])
    merged = store_ops.merged_store(read_table(spark, tables_dir("sf0.001"), "report_store").limit(0), msgs)
    got = {(r.report, r.status): r.pct for r in store_ops.status_share(merged).collect()}
    # 1/16 = 6.25% rounds half up to 6.3; 15/16 = 93.75% to 93.8; the 4xx report uses its own total of 8.
    assert got == {("ResCodesAll", 200): 93.8, ("ResCodesAll", 404): 6.3, ("ResCodes4xx", 404): 12.5, ("ResCodes4xx", 403): 87.5}


def test_status_reports_are_never_cut_and_missing_reports_give_no_rows(spark):
    codes = ", ".join(f"({c},{i + 1})" for i, c in enumerate([200, 201, 204, 206, 301, 302, 304, 400, 401, 403, 404, 500, 503, 999]))
    hosts = ", ".join(f"(h{i},{20 - i})" for i in range(12))
    msgs = spark.createDataFrame(
        [("feed-a", 0, 1, "ResCodesAll", f"[{codes}]", None), ("feed-a", 0, 2, "IpAddress", f"[{hosts}]", None),
         ("feed-b", 0, 1, "ResourcesErrors", "[(/x,4)]", None)],
        "topic string, partition int, offset bigint, key string, value string, timestamp timestamp_ntz",
    )
    merged = store_ops.merged_store(read_table(spark, tables_dir("sf0.001"), "report_store").limit(0), msgs)
    ranked = store_ops.rank_reports(merged)
    counts = {(r.feed, r.report): r["count"] for r in ranked.groupBy("feed", "report").count().collect()}
    assert counts == {("feed-a", "ResCodesAll"): 14, ("feed-a", "IpAddress"): 10, ("feed-b", "ResourcesErrors"): 1}
    assert _sorted(store_ops.read_report(merged, "ResourcesErrors")) == [("feed-b", "/x", 4)]
