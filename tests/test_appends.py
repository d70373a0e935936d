"""Topics keep every message when jobs publish again; long and empty reports are read and served."""

from __future__ import annotations

from conftest import tables_dir
from pyspark.sql import functions as F

from logtally.functions.printed import list_entries
from logtally.operators import store
from logtally.plans import logfiles, traffic


def test_publishing_twice_adds_messages_in_line_order(spark, tmp_path):
    topic = str(tmp_path / "topic")
    sent = [logfiles.publish_lines(spark, tables_dir("sf0.001"), topic, records_per_file=100).count() for _ in range(2)]
    landed = spark.read.parquet(topic)
    assert landed.count() == sum(sent)
    assert landed.select("topic", "partition", "offset").distinct().count() == sum(sent)
    jumps = landed.groupBy(F.input_file_name(), "partition").agg((F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("gap"))
    assert jumps.where("gap <> 0").count() == 0


def test_publishing_reports_twice_keeps_both_batches(spark, tmp_path):
    topic = str(tmp_path / "reports")
    sent = [traffic.publish_reports(spark, tables_dir("sf0.001"), topic).count() for _ in range(2)]
    landed = spark.read.parquet(topic)
    assert landed.count() == landed.select("partition", "offset").distinct().count() == sum(sent)


def test_long_printed_lists_are_unpacked(spark):
    value = "[" + ", ".join(f"(k{i},{i})" for i in range(50_000)) + "]"
    rows = spark.createDataFrame([(value,)], "value string").select(F.inline(list_entries(F.col("value"))))
    assert rows.agg(F.count("*"), F.sum("cnt")).first()[:] == (50_000, 50_000 * 49_999 // 2)


def test_served_shares_use_the_whole_report_and_allow_a_zero_total(spark):
    merged = spark.createDataFrame(
        [("f", "ResCodesAll", "200", 3), ("f", "ResCodesAll", "odd", 1), ("g", "ResCodesAll", "404", 0), ("f", "IpAddress", "h", 9)],
        "feed string, report string, key string, cnt bigint",
    )
    served = {(r.feed, r.key): r.pct for r in store.serve_reports(merged).collect()}
    assert served == {("f", "200"): 75.0, ("f", "odd"): 25.0, ("g", "404"): None, ("f", "h"): None}
    assert {(r.feed, r.status): r.pct for r in store.status_share(merged).collect()} == {("f", 200): 100.0, ("g", 404): None}
