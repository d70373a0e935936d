"""What the log tells about the past, by the time inside its lines.

A line that arrives late counts when it happened. Every function takes the raw
topic DataFrame and counts each message id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logformat import parse_lines
from logtally.functions.logtime import with_log_time
from logtally.operators.requests import ERROR_STATUS, dimension_keys, error_flag
from logtally.sources.tables import DEFAULT_TOPIC_PATTERN, MESSAGE_ID, distinct_messages, topic_matches

SESSION_GAP_MINUTES = 30


def timed_lines(raw: DataFrame, keep: tuple[str, ...], fields: tuple[str, ...] = (), pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Subscribed rows, copies kept: raw columns ``keep``, parsed ``fields``, and ``log_time``, NULL for lines without one."""
    subscribed = raw.where(topic_matches(F.col("topic"), pattern))
    return with_log_time(parse_lines(subscribed, "value", keep=keep).select(*keep, *fields, "time_raw"))


def timed_requests(raw: DataFrame, *fields: str) -> DataFrame:
    """Valid requests that have a log time, one per message id."""
    return distinct_messages(timed_lines(raw, MESSAGE_ID, fields).where("log_time is not null"))


def feed_freshness(raw: DataFrame) -> DataFrame:
    """Per topic and partition: the newest message timestamp and the newest log time.

    Copies of a message don't change a maximum, so none are removed.
    """
    lines = timed_lines(raw, ("topic", "partition", "timestamp"))
    return lines.groupBy("topic", "partition").agg(F.max("timestamp").alias("newest_message"), F.max("log_time").alias("newest_line"))


def hourly_requests(reqs: DataFrame) -> DataFrame:
    """Requests, errors, distinct hosts and bytes per topic and hour of the log time."""
    per_host = reqs.groupBy("topic", F.date_trunc("hour", "log_time").cast("timestamp_ntz").alias("hour"), "host").agg(
        F.count("*").alias("n"), F.sum(error_flag(F.col("status"))).alias("errors"), F.sum(F.col("bytes").cast("decimal(28,0)")).alias("bytes")
    )
    return per_host.groupBy("topic", "hour").agg(
        F.sum("n").alias("n_requests"), F.sum("errors").alias("n_errors"), F.count("*").alias("n_hosts"), F.sum("bytes").cast("decimal(38,0)").alias("bytes")
    )


def broken_resources(raw: DataFrame) -> DataFrame:
    """Resources that have failed since their last success: since when, how often and for how many hosts.

    A failure in the same second as the last success does not count. The last
    successes are a maximum, taken inside each task first. They are merged with
    the failures, never broadcast, as a log may name millions of resources.
    Failures that are still open are dealt by host then, so a resource that a
    third of them hit is counted in many tasks, and Spark may split its join.
    """
    ok = timed_lines(raw, (), ("resource", "status")).where(F.col("status") < ERROR_STATUS)
    ok = ok.groupBy("resource").agg(F.max("log_time").alias("last_ok"))
    failed = timed_lines(raw, MESSAGE_ID, ("resource", "host", "status")).where((F.col("status") >= ERROR_STATUS) & F.col("log_time").isNotNull())
    failed = distinct_messages(failed).select("resource", "host", "log_time")
    still = failed.join(ok.hint("merge"), "resource", "left").where("last_ok is null or log_time > last_ok").repartition("resource", "host")
    per_host = still.groupBy("resource", "host").agg(F.max("last_ok").alias("last_ok"), F.min("log_time").alias("since"), F.count("*").alias("n"))
    return per_host.groupBy("resource").agg(
        F.max("last_ok").alias("last_ok"), F.min("since").alias("broken_since"), F.sum("n").alias("n_failures"), F.count("*").alias("n_hosts")
    )


def client_sessions(raw: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each host's visits: requests that follow each other by no more than the gap.

    Requests are first counted per host and second, then joined to visits
    within each day, then across days. So a host with a third of all requests
    is sorted a day at a time, and its last step sees a few rows for each day.
    """
    failed = F.col("status") >= ERROR_STATUS
    seconds = timed_requests(raw, "host", "status").groupBy("host", F.col("log_time").alias("session_start")).agg(
        F.count("*").alias("n_requests"), F.count_if(failed).alias("n_errors"), F.min(F.when(failed, F.col("log_time"))).alias("first_error")
    )
    seconds = seconds.withColumn("session_end", F.col("session_start")).withColumn("day", F.to_date("session_start"))
    return _join_visits(_join_visits(seconds, ["host", "day"], gap_minutes), ["host"], gap_minutes).select(
        "host", "session_start", "session_end", "n_requests", "n_errors", "first_error"
    )


def _join_visits(visits: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Merge visits of equal ``keys`` that start within the gap after the one before."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    new = F.col("session_start") > F.lag("session_end").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = visits.withColumn("new", new.cast("int")).withColumn("visit", F.sum(F.coalesce("new", F.lit(0))).over(order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"), F.min("first_error").alias("first_error"),
    )


def count_without_resends(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Per report key, the requests sent for the first time and those that a restarted producer sent again.

    A producer that sends a line again gives it the same key in the same
    partition. Messages without a key are all first ones.
    """
    lines = raw.where(topic_matches(F.col("topic"), pattern) & F.col("value").isNotNull())
    alone = F.when(F.col("key").isNull(), F.col("offset")).alias("alone")
    sent = lines.groupBy("topic", "partition", "key", "value", alone).agg(F.count_distinct("offset").alias("times"))
    reqs = parse_lines(sent, "value", keep=("times",)).where("is_valid").select("times", "status", "host", "resource")
    return dimension_keys(reqs).groupBy("dim", "key").agg(F.count("*").alias("cnt"), F.sum(F.col("times") - 1).alias("n_resent"))
