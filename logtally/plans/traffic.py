"""Batch jobs over the raw log topic: parsed requests, counts and reports.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame. Jobs that must also write a table (quarantine, export) write it
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.logformat import valid_line
from logtally.operators import counts, reports, requests, topk
from logtally.operators.replay import replay_reports_by_hour as replay
from logtally.session import materialize, run_folder
from logtally.sources.tables import DEFAULT_TOPIC_PATTERN, RAW_MESSAGES, read_table, topic_matches
from logtally.sources.topics import append_report_messages
from logtally.streaming.snapshots import latest_version


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_MESSAGES)


def parse_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscribed message parsed into nine typed fields, with ``is_valid``."""
    return requests.parse_log(_raw(spark, tables_dir))


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the messages whose line parsed."""
    return requests.valid_requests(_raw(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines that fail the format, with their message ids, to a quarantine table."""
    out = out_dir or run_folder(spark, "quarantine_invalid_lines")
    requests.invalid_lines(_raw(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def project_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request as three count keys: status, host and resource."""
    return requests.project_keys(_raw(spark, tables_dir))


def flag_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's resource with weight 1 when it failed, else 0."""
    return requests.flag_errors(_raw(spark, tables_dir))


def error_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with status 400 or above."""
    return requests.error_requests(_raw(spark, tables_dir))


def export_log_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render valid requests back to log lines and write them as text files.

    The text files hold the lines only; the returned rows keep the message id
    beside each line.
    """
    out = out_dir or run_folder(spark, "export_log_lines")
    lines = requests.export_log_lines(_raw(spark, tables_dir))
    lines.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    written.select("line").write.mode("overwrite").text(f"{out}/text")
    return written


def _reqs(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return requests.requests(_raw(spark, tables_dir), fields)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per status code."""
    return counts.status_counts(_reqs(spark, tables_dir, "status"))


def status_4xx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per status code in 400-499."""
    return counts.status_range_counts(_reqs(spark, tables_dir, "status"), *reports.STATUS_CLASS_RANGES[reports.CODES_4XX])


def status_5xx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per status code in 500-599."""
    return counts.status_range_counts(_reqs(spark, tables_dir, "status"), *reports.STATUS_CLASS_RANGES[reports.CODES_5XX])


def status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per status class (hundreds digit)."""
    return counts.status_class_counts(_reqs(spark, tables_dir, "status"))


def host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per exact client host text."""
    return counts.key_counts(_reqs(spark, tables_dir, "host"), "host")


def resource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per exact resource text."""
    return counts.key_counts(_reqs(spark, tables_dir, "resource"), "resource")


def error_resource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per resource."""
    reqs = requests.error_requests(_raw(spark, tables_dir))
    return counts.key_counts(reqs, "resource")


def dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count table over status, host, resource and failing resource."""
    return counts.dimension_counts(_reqs(spark, tables_dir, "status", "host", "resource"))


def top_hosts(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """The ``k`` hosts with the most valid requests."""
    return topk.top_k(counts.key_counts(_reqs(spark, tables_dir, "host"), "host"), "host", k)


def top_resources(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """The ``k`` most requested resources."""
    return topk.top_k(counts.key_counts(_reqs(spark, tables_dir, "resource"), "resource"), "resource", k)


def top_error_resources(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """The ``k`` resources with the most failed requests."""
    return topk.top_k(error_resource_counts(spark, tables_dir), "resource", k)


def all_reports(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """All six reports from one pass over the raw topic."""
    return reports.six_reports(dimension_counts(spark, tables_dir), k)


def publish_reports(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Render the six reports as report-topic messages and append them to the report topic.

    Returns ``(report, value)``, one row per message sent.
    """
    messages = materialize(reports.report_messages(all_reports(spark, tables_dir)), "report_messages")
    out = topic_dir or run_folder(spark, "report_topic")
    newest = latest_version(spark, out)
    append_report_messages(messages, out, topic="weblogs-reports", batch_id=0 if newest is None else newest + 1)
    return messages


def approx_top_hosts(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """Approximate top hosts from one mergeable sketch per task (count error below 0.05% of requests)."""
    return topk.approx_top_k(_reqs(spark, tables_dir, "host"), "host", k)


def approx_top_resources(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """Approximate top resources from one mergeable sketch per task."""
    return topk.approx_top_k(_reqs(spark, tables_dir, "resource"), "resource", k)


def replay_reports_by_hour(spark: SparkSession, tables_dir: str, k: int = topk.DEFAULT_K) -> DataFrame:
    """The six cumulative reports as they stood after each UTC hour of message time."""
    reqs = requests.requests(_raw(spark, tables_dir), ("status", "host", "resource"), keep=("timestamp",))
    return replay(reqs, k)


def uncounted_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that all reports miss because their lines fail the format."""
    return requests.uncounted_errors(_raw(spark, tables_dir))


def intake_summary(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Per raw topic: rows, distinct messages, valid and invalid lines, and whether it is subscribed."""
    raw = _raw(spark, tables_dir)
    per_message = raw.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("copies"), F.max(valid_line(F.col("value")).cast("int")).alias("valid")
    )
    return per_message.groupBy("topic").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.sum("valid").cast("bigint").alias("n_valid"),
        F.sum(1 - F.col("valid")).cast("bigint").alias("n_invalid"),
    ).select(
        "topic", topic_matches(F.col("topic"), pattern).alias("subscribed"), "n_rows", "n_messages", "n_valid", "n_invalid"
    )
