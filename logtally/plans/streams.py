"""Streaming jobs: the live analyser, its parts, and the report consumer.

Each job reads its input tables as streams (a landed topic is a folder of
Parquet files), runs to the end of the available input (``availableNow``),
and returns the final result. Checkpoints and outputs go to a fresh folder
under the session's checkpoint folder, or to ``work_dir`` when given; run a job
again on the same ``work_dir`` and it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import store as store_ops
from logtally.operators.counts import ERROR_RESOURCE, HOST, RESOURCE, STATUS, dimension_counts
from logtally.operators.reports import TOP_LIST_DIMS
from logtally.operators.requests import requests
from logtally.operators.topk import DEFAULT_K
from logtally.session import make_folder, materialize, run_folder
from logtally.sources.tables import (
    DEFAULT_TOPIC_PATTERN,
    MESSAGE_ID,
    RAW_MESSAGES,
    REPORT_MESSAGES,
    REPORT_STORE,
    read_table,
    table_path,
    topic_matches,
)
from logtally.sources.topics import (
    REPORT_TOPIC_SCHEMA,
    kafka_raw_columns,
    kafka_reader_options,
    kafka_report_columns,
    kafka_report_sender,
    read_topic,
)
from logtally.streaming import analyser, consumer
from logtally.streaming.copies import without_copies
from logtally.streaming.snapshots import latest_version, write_version
from logtally.streaming.sources import log_file_stream, raw_topic_stream, report_topic_stream

REPORT_TOPIC = "weblogs-reports"

# Files that one micro-batch reads at most: enough for every core of a large cluster.
FILES_PER_BATCH = 1000


def _glob(name: str) -> str:
    return table_path("", name).lstrip("/")


def _raw_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return raw_topic_stream(spark, tables_dir, _glob(RAW_MESSAGES), max_files_per_trigger)


def _drain(stream: DataFrame, work: str) -> DataFrame:
    """Write a stream's rows to the end of the available input, and return all rows written so far."""
    writer = stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work}/out")


def read_log_stream(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TOPIC_PATTERN, work_dir: str | None = None) -> DataFrame:
    """Stream the subscribed raw topics from the earliest offset, one row per message, key dropped."""
    raw = _raw_stream(spark, tables_dir)
    lines = raw.where(topic_matches(F.col("topic"), pattern)).select(*MESSAGE_ID, F.col("value").alias("line"))
    return _drain(without_copies(lines), work_dir or run_folder(spark, "read_log_stream"))


def read_report_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the report topic from the earliest offset as ``(topic, partition, offset, report, value)``."""
    msgs = report_topic_stream(spark, tables_dir, _glob(REPORT_MESSAGES)).select(*MESSAGE_ID, F.col("key").alias("report"), "value")
    return _drain(without_copies(msgs), work_dir or run_folder(spark, "read_report_stream"))


def run_counts(raw: DataFrame, work: str, dims=None, publisher: analyser.BatchPublisher | None = None) -> None:
    """Run the running-count query over a raw-topic stream until the input is drained."""
    counts = analyser.running_counts(analyser.request_stream(raw), dims)
    query = analyser.start_counts(counts, publisher or analyser.BatchPublisher(updates_dir=f"{work}/updates"), f"{work}/checkpoint")
    query.awaitTermination()


def stream_count_updates(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per micro-batch the touched keys with cumulative counts; returns each key's last emitted count."""
    work = work_dir or run_folder(spark, "stream_count_updates")
    run_counts(_raw_stream(spark, tables_dir), work)
    return analyser.read_final_counts(spark, f"{work}/updates")


def stream_status_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count per status, checkpointed and never expired."""
    work = work_dir or run_folder(spark, "stream_status_counts")
    run_counts(_raw_stream(spark, tables_dir), work, dims=[STATUS])
    final = analyser.read_final_counts(spark, f"{work}/updates")
    return final.select(F.col("key").cast("int").alias("status"), "cnt")


def stream_key_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running counts per host, resource and failing resource, checkpointed and never expired."""
    work = work_dir or run_folder(spark, "stream_key_counts")
    run_counts(_raw_stream(spark, tables_dir), work, dims=[HOST, RESOURCE, ERROR_RESOURCE])
    return analyser.read_final_counts(spark, f"{work}/updates")


def start_from_past_counts(
    spark: SparkSession, tables_dir: str, cut: str = "2026-03-09 00:00:00", work_dir: str | None = None
) -> DataFrame:
    """Count the messages that arrived before ``cut`` in a batch job, and go on from there as a stream.

    Publishes the six reports of all messages after each micro-batch. Returns
    each key's count and how much of it came from the past: ``(dim, key, n_past, cnt)``.
    """
    work = work_dir or run_folder(spark, "start_from_past_counts")
    is_past = F.col("timestamp") < F.lit(cut).cast("timestamp_ntz")
    if latest_version(spark, f"{work}/past") is None:
        reqs = requests(read_table(spark, tables_dir, RAW_MESSAGES).where(is_past), ("status", "host", "resource"))
        write_version(dimension_counts(reqs), f"{work}/past", 0)
    past = f"{work}/past/batch_id=0"
    stream = analyser.request_stream(_raw_stream(spark, tables_dir).where(~is_past))
    counts = analyser.running_counts(stream, past_counts=spark.readStream.schema(analyser.UPDATES_SCHEMA).parquet(past))
    publisher = analyser.BatchPublisher(f"{work}/report_topic", f"{work}/report_table", f"{work}/updates", REPORT_TOPIC)
    analyser.start_counts(counts, publisher, f"{work}/checkpoint").awaitTermination()
    final = analyser.read_final_counts(spark, f"{work}/updates")
    before = spark.read.schema(analyser.UPDATES_SCHEMA).parquet(past).withColumnRenamed("cnt", "n_past")
    return final.join(before, ["dim", "key"], "left").select("dim", "key", F.coalesce("n_past", F.lit(0)).alias("n_past"), "cnt")


def served_top_lists(report_topic: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Merge published top lists (newest value per key) and re-rank: ``(report, rank, key, cnt)``."""
    latest = store_ops.latest_report_values(report_topic).where(F.col("report").isin(*TOP_LIST_DIMS))
    ranked = store_ops.rank_reports(latest.select("feed", "report", "key", "cnt"), k)
    return ranked.select("report", "rank", "key", "cnt")


def stream_top_k(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish each micro-batch's top 10 touched keys; merged and re-ranked they give the true top 10."""
    work = work_dir or run_folder(spark, "stream_top_k")
    publisher = analyser.BatchPublisher(report_topic_dir=f"{work}/report_topic", report_topic=REPORT_TOPIC)
    run_counts(_raw_stream(spark, tables_dir), work, publisher=publisher)
    return served_top_lists(read_topic(spark, f"{work}/report_topic", REPORT_TOPIC_SCHEMA))


def analyse_topic(spark: SparkSession, raw: DataFrame, work: str, report_topic: str = REPORT_TOPIC) -> DataFrame:
    """Run the analyser over a raw-topic stream: publish per-batch reports and keep the report table.

    Returns the newest report table ``(report, key, cnt, rank)``.
    """
    publisher = analyser.BatchPublisher(
        report_topic_dir=f"{work}/report_topic", report_table_dir=f"{work}/report_table", report_topic=report_topic
    )
    run_counts(raw, work, publisher=publisher)
    return analyser.read_report_table(spark, f"{work}/report_table")


def analyse_kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    work_dir: str,
    pattern: str = DEFAULT_TOPIC_PATTERN,
    report_topic: str = REPORT_TOPIC,
    max_offsets_per_trigger: int | None = None,
    processing_time: str = "300 milliseconds",
):
    """Start the live analyser on Kafka: subscribe by pattern from the earliest offset,
    send each micro-batch's reports to ``report_topic`` and keep the report table
    under ``work_dir``. Returns the running query.

    Kafka delivers each offset once per checkpoint, so no per-message state is kept.
    """
    source = spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, pattern, max_offsets_per_trigger))
    raw = kafka_raw_columns(source.load())
    counts = analyser.running_counts(analyser.request_stream(raw, pattern, dedupe=False))
    publisher = analyser.BatchPublisher(
        report_table_dir=f"{work_dir}/report_table", send_messages=kafka_report_sender(bootstrap_servers, report_topic)
    )
    return analyser.start_counts(counts, publisher, f"{work_dir}/checkpoint", processing_time=processing_time)


def analyse_log_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The live analyser over the raw topic; returns the six reports after the whole stream."""
    work = work_dir or run_folder(spark, "analyse_log_stream")
    return analyse_topic(spark, _raw_stream(spark, tables_dir), work)


def consume_topic(
    spark: SparkSession,
    messages: DataFrame,
    documents: DataFrame | None,
    work: str,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Apply a stream of report messages to the store seeded with ``documents``; returns the store.

    Without ``idle_seconds`` the stream drains what has landed and stops;
    with it, the consumer keeps polling every second and stops once no new
    message has arrived for that long.
    """
    merger = consumer.StoreMerger(f"{work}/store", documents)
    if idle_seconds is None:
        query = consumer.start_consumer(messages, merger, f"{work}/checkpoint")
        query.awaitTermination()
    else:
        query = consumer.start_consumer(messages, merger, f"{work}/checkpoint", available_now=False, processing_time="1 second")
        consumer.run_until_idle(query, idle_seconds)
    return consumer.read_store(spark, f"{work}/store", documents)


def consume_report_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, idle_seconds: float | None = None
) -> DataFrame:
    """Merge every report message into the report store; returns ``(feed, report, key, cnt)``."""
    work = work_dir or run_folder(spark, "consume_report_stream")
    messages = report_topic_stream(spark, tables_dir, _glob(REPORT_MESSAGES))
    return consume_topic(spark, messages, read_table(spark, tables_dir, REPORT_STORE), work, idle_seconds)


def refresh_dashboard(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the report consumer, and serve all dashboard pages from its store.

    The pages only read the store, in one complete state, so they can be
    served at any time while a consumer runs (see :func:`serve_dashboard`).
    """
    work = work_dir or run_folder(spark, "refresh_dashboard")
    documents = read_table(spark, tables_dir, REPORT_STORE)
    consume_topic(spark, report_topic_stream(spark, tables_dir, _glob(REPORT_MESSAGES)), documents, work)
    return serve_dashboard(spark, work, documents)


def serve_dashboard(spark: SparkSession, work_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """All dashboard pages from the live store of the consumer that runs in ``work_dir``.

    ``documents`` are shown until the first messages have been applied.
    """
    return store_ops.dashboard_pages(materialize(consumer.read_store(spark, f"{work_dir}/store", documents), "dashboard"))


def consume_kafka_reports(
    spark: SparkSession,
    bootstrap_servers: str,
    work_dir: str,
    pattern: str = REPORT_TOPIC,
    documents: DataFrame | None = None,
    max_offsets_per_trigger: int | None = None,
    processing_time: str = "1 second",
):
    """Start the report consumer on Kafka topics from the earliest offset; returns the running query.

    Its store is in ``work_dir``, where :func:`serve_dashboard` reads it.
    """
    source = spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, pattern, max_offsets_per_trigger))
    merger = consumer.StoreMerger(f"{work_dir}/store", documents)
    messages = kafka_report_columns(source.load())
    return consumer.start_consumer(messages, merger, f"{work_dir}/checkpoint", available_now=False, processing_time=processing_time)


def stream_log_files(spark: SparkSession, landing: str, work_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream log files as they land under ``landing``; returns the six cumulative reports.

    Each file is read whole and once; ``max_files_per_trigger`` sets how many
    files one micro-batch takes. Restarting on the same ``work_dir`` resumes
    without recounting.
    """
    reqs = analyser.line_request_stream(log_file_stream(spark, landing, max_files_per_trigger))
    publisher = analyser.BatchPublisher(report_table_dir=f"{work_dir}/report_table")
    query = analyser.start_counts(analyser.running_counts(reqs), publisher, f"{work_dir}/checkpoint")
    query.awaitTermination()
    return analyser.read_report_table(spark, f"{work_dir}/report_table")


def monitor_log_files(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    records_per_file: int = 20000,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The whole monitor over shipped log files.

    Publish numbered lines to a raw topic in files of ``records_per_file``
    messages, analyse that topic as a stream, ``files_per_batch`` files at a time
    (publishing report messages), merge the report messages into a store as a
    second stream, and serve the six reports from the store.
    """
    from logtally.plans.logfiles import FEED_TOPIC, publish_lines
    from logtally.operators.reports import STATUS_REPORTS

    work = work_dir or run_folder(spark, "monitor_log_files")
    publish_lines(spark, tables_dir, f"{work}/raw_topic", FEED_TOPIC, records_per_file=records_per_file)
    analyse_topic(spark, raw_topic_stream(spark, f"{work}/raw_topic", max_files_per_trigger=files_per_batch), f"{work}/analyser")
    make_folder(spark, f"{work}/analyser/report_topic")  # nothing is published without a valid line
    messages = report_topic_stream(spark, f"{work}/analyser/report_topic")
    stored = consume_topic(spark, messages, None, f"{work}/consumer")
    served = store_ops.rank_reports(stored)
    return served.select(
        "report", "key", "cnt", F.when(~F.col("report").isin(*STATUS_REPORTS), F.col("rank")).alias("rank")
    )
