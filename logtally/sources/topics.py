"""Topics as folders of Parquet files, and the Kafka options for the real thing.

A topic here is a folder of message rows with the columns a Kafka record has:
``topic, partition, offset, key, value, timestamp``. Writers add one
subfolder per batch (``batch_id=N``) and overwrite it when a batch is replayed,
so a retried batch never duplicates messages. The same jobs run on Kafka by
swapping the reader and writer for :func:`kafka_reader_options` and
:func:`kafka_writer_options`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.reports import report_ordinal
from logtally.session import make_folder

RAW_TOPIC_SCHEMA = "topic string, partition int, offset bigint, key int, value string, timestamp timestamp_ntz"
# A raw topic that log files are fed to also names the file of each line.
FEED_TOPIC_SCHEMA = f"file_name string, {RAW_TOPIC_SCHEMA}"
REPORT_TOPIC_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp_ntz"

# Offsets per batch on a report topic: room for the six reports of one batch.
REPORT_OFFSET_STRIDE = 8


def read_topic(spark: SparkSession, topic_dir: str, schema: str) -> DataFrame:
    """All messages of a topic folder; none if nothing was published."""
    make_folder(spark, topic_dir)
    return spark.read.schema(schema).parquet(topic_dir)


def append_report_messages(messages: DataFrame, topic_dir: str, topic: str, batch_id: int) -> None:
    """Append ``(report, value)`` messages as one batch of the report topic.

    Offsets are ``batch_id * 8 + position in the send order``, so a replayed
    batch rewrites the same messages at the same offsets.
    """
    rows = messages.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.lit(batch_id * REPORT_OFFSET_STRIDE) + report_ordinal(F.col("report"))).cast("bigint").alias("offset"),
        F.col("report").alias("key"),
        F.col("value"),
        F.localtimestamp().alias("timestamp"),
    )
    rows.write.mode("overwrite").parquet(f"{topic_dir}/batch_id={batch_id}")


def kafka_reader_options(
    bootstrap_servers: str, subscribe_pattern: str, max_offsets_per_trigger: int | None = None
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` on a case-insensitive topic pattern.

    Kafka topic patterns are Java regular expressions matched against the
    whole name; ``(?i)`` makes the match ignore case. ``max_offsets_per_trigger``
    caps the intake per micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": f"(?i){subscribe_pattern}",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_raw_columns(df: DataFrame) -> DataFrame:
    """Kafka source rows as raw-topic rows; the 4-byte big-endian key becomes an int."""
    key = F.conv(F.hex(F.col("key")), 16, 10).cast("bigint")
    return df.select(
        "topic",
        "partition",
        "offset",
        F.when(key >= 2**31, key - 2**32).otherwise(key).cast("int").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


def kafka_report_columns(df: DataFrame) -> DataFrame:
    """Kafka source rows as report-topic rows; keys and values are UTF-8 text."""
    text = [F.col(c).cast("string").alias(c) for c in ("key", "value")]
    return df.select("topic", "partition", "offset", *text, F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for writing ``key``/``value`` rows to one Kafka topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def int_key_bytes(key: str) -> F.Column:
    """A 32-bit int as the 4-byte big-endian binary Kafka expects for an integer key."""
    return F.unhex(F.lpad(F.hex(F.col(key).cast("int")), 8, "0"))


def kafka_records(messages: DataFrame, key: str, value: str, int_key: bool = False) -> DataFrame:
    """``key``/``value`` binary columns for the Kafka sink.

    Raw-log messages carry the line number as a 4-byte int key; report
    messages carry the report name as a UTF-8 string key.
    """
    key_bytes = int_key_bytes(key) if int_key else F.encode(F.col(key), "UTF-8")
    return messages.select(key_bytes.alias("key"), F.encode(F.col(value), "UTF-8").alias("value"))


def kafka_feed_reader_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for reading a fed topic as a table, with the headers that name the files."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest", "includeHeaders": "true"}


def kafka_feed_records(messages: DataFrame, partitions: int) -> DataFrame:
    """Feed messages ``(file_name, key, value)`` as Kafka records, each file in one task, one partition and line order."""
    in_order = messages.repartition("file_name").sortWithinPartitions("file_name", "key")
    header = F.struct(F.lit("file_name").alias("key"), F.encode("file_name", "UTF-8").alias("value"))
    return in_order.select(
        int_key_bytes("key").alias("key"), F.encode("value", "UTF-8").alias("value"), F.array(header).alias("headers"),
        F.pmod(F.hash("file_name"), F.lit(partitions)).cast("int").alias("partition"),
    )


def kafka_feed_lines(df: DataFrame) -> DataFrame:
    """The ``(file_name, key)`` of the lines on a fed Kafka topic."""
    header = F.element_at(F.filter("headers", lambda h: h["key"] == "file_name"), 1)["value"]
    return df.select(header.cast("string").alias("file_name"), F.conv(F.hex("key"), 16, 10).cast("int").alias("key"))


def kafka_report_sender(bootstrap_servers: str, topic: str):
    """A ``send_messages`` function that writes ``(report, value)`` messages to a Kafka topic."""

    def send(messages: DataFrame, batch_id: int) -> None:
        records = kafka_records(messages, "report", "value")
        records.write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic)).save()

    return send
