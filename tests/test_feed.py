"""The log feed goes on after a stop without losing or repeating lines, and text files are numbered by many tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables_dir
from logtally.operators import lines as ops
from logtally.plans import logfiles, logfiles_sql
from logtally.sources import topics


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feed_resumes_inside_files(spark, tmp_path, folder):
    where, topic = tables_dir(folder), str(tmp_path / "topic")
    numbered = logfiles.number_lines(spark, where)
    for stop in (3, 3, 40):
        logfiles.feed_new_lines(numbered.where(F.col("line_no") <= stop * (1 + F.pmod(F.hash("file_name"), F.lit(2)))), topic)
    found = logfiles.feed_new_lines(numbered, topic).cache()
    assert_same_rows(found.select("file_name", "key", "value"), logfiles_sql.LOG_FEED_SQL, where)
    assert found.select("partition", "offset").distinct().count() == found.count()
    previous = F.lag("key").over(Window.partitionBy("file_name", "partition").orderBy("offset"))
    assert found.withColumn("previous", previous).where("previous >= key").count() == 0
    assert logfiles.feed_new_lines(numbered, topic).count() == found.count()


def test_lines_missing_between_sent_ones_are_sent(spark):
    messages = spark.createDataFrame([(f, k, "line") for f in "abc" for k in range(1, 7)], "file_name string, key int, value string")
    sent = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 4), ("b", 4), ("b", 1)], "file_name string, key int")
    rest = Counter((r.file_name, r.key) for r in ops.unsent_messages(messages, sent).collect())
    assert rest == Counter([("a", k) for k in range(3, 7)] + [("b", k) for k in (2, 3, 5, 6)] + [("c", k) for k in range(1, 7)])


def test_kafka_records_tell_which_lines_were_sent(spark):
    messages = spark.createDataFrame([("é.log", k, f"line {k}") for k in range(1, 300)] + [("b.log", 1, "")], "file_name string, key int, value string")
    records = topics.kafka_feed_records(messages, 5)
    rows = records.collect()
    assert all(len(r.key) == 4 and 0 <= r.partition < 5 for r in rows)
    assert len({r.partition for r in rows if r.value}) == 1
    assert ops.unsent_messages(messages, topics.kafka_feed_lines(records)).count() == 0
    assert ops.unsent_messages(messages, topics.kafka_feed_lines(records).where("key < 200")).count() == 100
    report = spark.createDataFrame([("t", 0, 1, b"IpAddress", b"[(h,1)]")], "topic string, partition int, offset long, key binary, value binary")
    assert topics.kafka_report_columns(report.withColumn("timestamp", F.current_timestamp())).first()[:5] == ("t", 0, 1, "IpAddress", "[(h,1)]")


def test_text_files_are_numbered_across_splits(spark, tmp_path):
    expected = Counter()
    for name, ending in (("a", "\n"), ("b", "\r\n"), ("c", "\n")):
        lines = [f"{name} {i} " + "x" * (i * 7 % 50) for i in range(900 if name == "a" else 60)] + ["", "last"]
        (tmp_path / f"{name}.log").write_bytes(ending.join(lines).encode() + (b"" if name == "c" else ending.encode()))
        expected.update((f"{name}.log", i, line) for i, line in enumerate(lines, 1))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        found = logfiles.read_text_logs(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in found) == expected
