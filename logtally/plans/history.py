"""Batch jobs over the raw log topic that go by the time inside the lines.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import history
from logtally.session import run_folder
from logtally.sources.tables import MESSAGE_ID, RAW_MESSAGES, read_table
from logtally.streaming.snapshots import path_exists


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each topic partition has come: its newest message and the newest time inside its lines."""
    return history.feed_freshness(read_table(spark, tables_dir, RAW_MESSAGES))


def broken_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources that have only failed since their last success."""
    return history.broken_resources(read_table(spark, tables_dir, RAW_MESSAGES))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client, parted by more than 30 minutes, with their failures."""
    return history.client_sessions(read_table(spark, tables_dir, RAW_MESSAGES))


def count_without_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report counts without lines that a restarted producer sent again, and how many those are."""
    return history.count_without_resends(read_table(spark, tables_dir, RAW_MESSAGES))


def load_request_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw topic into a request table by UTC day, and sum it up per topic and hour.

    Only messages that ``out_dir`` does not hold yet are added, so loading the
    same messages again, also after a load that failed half-way, adds nothing.
    ``out_dir/requests`` has the requests, ``out_dir/rejected`` the messages
    that are invalid or name no time.
    """
    out = out_dir or run_folder(spark, "load_request_history")
    lines = history.timed_lines(read_table(spark, tables_dir, RAW_MESSAGES), (*MESSAGE_ID, "value"), ("host", "resource", "status", "bytes"))
    good = lines.where("log_time is not null").drop("value").withColumn("day", F.to_date("log_time"))
    bad = lines.where("log_time is null").select(*MESSAGE_ID, "value")
    _add_new(good, f"{out}/requests", "day")
    _add_new(bad, f"{out}/rejected")
    return history.hourly_requests(spark.read.schema(good.schema).parquet(f"{out}/requests"))


def _add_new(rows: DataFrame, path: str, *by: str) -> None:
    spark = rows.sparkSession
    rows = rows.distinct()
    if path_exists(spark, path):
        # Copies of a message name the same day, so only days that are loaded again are read.
        key = [*by, *MESSAGE_ID]
        held = spark.read.schema(rows.schema).parquet(path).select(*key)
        if by:
            held = held.join(F.broadcast(rows.select(*by).distinct()), [*by], "left_semi")
        rows = rows.join(held, key, "left_anti").select(*rows.columns)
    rows.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)
