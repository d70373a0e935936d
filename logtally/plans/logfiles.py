"""Batch jobs over shipped server log files (``log_file_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import lines as ops
from logtally.session import materialize, run_folder
from logtally.sources.tables import LOG_FILE_LINES, read_table, read_text_lines
from logtally.sources.topics import (
    FEED_TOPIC_SCHEMA,
    kafka_feed_lines,
    kafka_feed_reader_options,
    kafka_feed_records,
    kafka_writer_options,
    read_topic,
)

FEED_TOPIC = "weblogs.files"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_FILE_LINES)


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file, carriage returns of CRLF files removed."""
    return ops.read_log_files(_lines(spark, tables_dir))


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its 1-based position in its file."""
    return ops.numbered_lines(_lines(spark, tables_dir))


def first_lines(spark: SparkSession, tables_dir: str, n: int = ops.DEMO_LINES) -> DataFrame:
    """The first ``n`` lines of each file."""
    return ops.first_lines(_lines(spark, tables_dir), n)


def relabel_every_nth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10th valid status-200 line of each file rewritten as 404."""
    return ops.relabel_every_nth(_lines(spark, tables_dir))


def prepare_demo_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut files to 5,000 lines, relabel every 10th 200 as 404, and write one text file per input file."""
    out = out_dir or run_folder(spark, "demo_log")
    demo = ops.prepare_demo_log(_lines(spark, tables_dir))
    demo.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    ops.write_text_per_file(written, f"{out}/text")
    return written


def publish_lines(
    spark: SparkSession,
    tables_dir: str,
    topic_dir: str | None = None,
    topic: str = FEED_TOPIC,
    records_per_file: int | None = None,
) -> DataFrame:
    """Turn numbered lines into raw-topic messages and append them to the raw topic, in line order.

    Offsets go on from the topic's newest, so publishing again adds messages.

    Returns ``(file_name, key, value)``, one row per message sent. With
    ``records_per_file`` the topic is appended in files of at most that many
    messages, so a stream reading it with ``maxFilesPerTrigger`` takes a
    bounded number of messages per micro-batch.
    """
    out = topic_dir or run_folder(spark, "raw_topic")
    return _append(ops.log_feed_messages(_lines(spark, tables_dir)), out, topic, records_per_file).select("file_name", "key", "value")


def _append(messages: DataFrame, topic_dir: str, topic: str, records_per_file: int | None) -> DataFrame:
    """Append feed messages to a raw topic in line order; returns their rows on the topic."""
    placed = materialize(ops.raw_topic_rows(messages, topic, ops.next_offsets(messages.sparkSession, topic_dir, topic)), "log_feed")
    in_order = placed.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    writer = in_order.write.mode("append")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", str(records_per_file))
    writer.parquet(topic_dir)
    return placed


def feed_new_lines(numbered: DataFrame, topic_dir: str, topic: str = FEED_TOPIC, records_per_file: int | None = 10000) -> DataFrame:
    """Send the lines that a raw topic does not have yet, each file from its last sent line on.

    ``numbered`` has ``(file_name, line_no, line)``, from :func:`number_lines` or
    :func:`read_text_logs`. The topic itself tells what was sent, so a feed
    that stopped anywhere goes on without losing or repeating a line. Returns
    the whole topic: ``(file_name, key, value, partition, offset)``.
    """
    spark = numbered.sparkSession
    messages = numbered.select("file_name", F.col("line_no").cast("int").alias("key"), F.col("line").alias("value"))
    landed = read_topic(spark, topic_dir, FEED_TOPIC_SCHEMA).where(F.col("topic") == topic)
    _append(ops.unsent_messages(messages, landed.select("file_name", "key")), topic_dir, topic, records_per_file)
    landed = read_topic(spark, topic_dir, FEED_TOPIC_SCHEMA).where(F.col("topic") == topic)
    return landed.select("file_name", "key", "value", "partition", "offset")


def feed_new_lines_to_kafka(numbered: DataFrame, bootstrap_servers: str, topic: str, partitions: int) -> None:
    """Send the lines that a Kafka topic of ``partitions`` partitions does not have yet, in line order.

    Keys are four-byte line numbers; a header names the file, from which a
    later run learns where each file stopped.
    """
    spark = numbered.sparkSession
    messages = numbered.select("file_name", F.col("line_no").cast("int").alias("key"), F.col("line").alias("value"))
    landed = spark.read.format("kafka").options(**kafka_feed_reader_options(bootstrap_servers, topic)).load()
    records = kafka_feed_records(ops.unsent_messages(messages, kafka_feed_lines(landed)), partitions)
    records.write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic)).save()


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """The lines of log files under ``path`` with their numbers: ``(file_name, line_no, line)``."""
    return ops.number_text_lines(read_text_lines(spark, path))


def produce_log_feed(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, records_per_file: int = 10000
) -> DataFrame:
    """Read the log files, number their lines and publish every line to the raw topic.

    ``records_per_file`` is the intake rate: messages per landed file, and so
    per micro-batch for a reader taking one file per trigger.
    """
    return publish_lines(spark, tables_dir, topic_dir, records_per_file=records_per_file)
