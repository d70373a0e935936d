"""Topic adapters: Kafka key encoding and idempotent batch appends."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.sources.topics import (
    append_report_messages,
    int_key_bytes,
    kafka_raw_columns,
    kafka_reader_options,
    kafka_records,
)


def test_int_key_round_trips_through_kafka_bytes(spark):
    keys = [1, 2, 255, 256, 70000, 2**31 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "key int").select(int_key_bytes("key").alias("key"))
    assert all(len(r.key) == 4 for r in df.collect())
    kafka_rows = df.select(
        F.lit("WebLogs.CDN").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        "key",
        F.encode(F.lit("line"), "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
    back = sorted(r.key for r in kafka_raw_columns(kafka_rows).collect())
    assert back == keys


def test_reader_options_subscribe_case_insensitively():
    opts = kafka_reader_options("broker:9092", r"weblogs\..+")
    assert opts["subscribePattern"] == r"(?i)weblogs\..+"
    assert opts["startingOffsets"] == "earliest"


def test_replayed_report_batch_rewrites_the_same_messages(spark, tmp_path):
    msgs = spark.createDataFrame(
        [("ResCodesAll", "[(200,5), (404,1)]"), ("ResCodes4xx", "[(404,1)]"), ("IpAddress", "[(h,6)]")],
        "report string, value string",
    )
    folder = str(tmp_path / "topic")
    append_report_messages(msgs, folder, "reports", batch_id=3)
    append_report_messages(msgs, folder, "reports", batch_id=3)
    rows = spark.read.parquet(folder).select("offset", "key", "value").orderBy("offset").collect()
    assert [(r.offset, r.key) for r in rows] == [(24, "ResCodesAll"), (25, "ResCodes4xx"), (27, "IpAddress")]


def test_kafka_records_encode_keys_and_values(spark):
    df = spark.createDataFrame([("f", 7, "GET /é"), ("f", 8, "")], "file_name string, key int, value string")
    rows = kafka_records(df, "key", "value", int_key=True).collect()
    assert [bytes(r.key) for r in rows] == [b"\x00\x00\x00\x07", b"\x00\x00\x00\x08"]
    assert [bytes(r.value).decode() for r in rows] == ["GET /é", ""]
    named = kafka_records(spark.createDataFrame([("IpAddress", "[(h,1)]")], "report string, value string"), "report", "value")
    assert bytes(named.first().key) == b"IpAddress"
