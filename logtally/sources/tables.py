"""Batch readers for the monitor's landed inputs.

The monitor works on four inputs, each a Parquet table in one folder:

* ``raw_messages``: the raw log topic ``(topic, partition, offset, key, value, timestamp)``;
* ``log_file_lines``: shipped server log files ``(file_name, byte_offset, line)``;
* ``report_messages``: the report topic ``(topic, partition, offset, key, value, timestamp)``;
* ``report_store``: stored report documents ``(doc_id, unique_key, key_type, topic, key_val)``.

Topics land at least once, so a message id ``(topic, partition, offset)`` can
occur on several identical rows; :func:`distinct_messages` keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_MESSAGES = "raw_messages"
LOG_FILE_LINES = "log_file_lines"
REPORT_MESSAGES = "report_messages"
REPORT_STORE = "report_store"

# Topics the log analyser subscribes to, matched against the whole name, ignoring case.
DEFAULT_TOPIC_PATTERN = r"weblogs\..+"

MESSAGE_ID = ("topic", "partition", "offset")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files under ``path`` (a folder or glob) as ``(file_name, split, place, line)``.

    ``split`` is where the part of the file that a task read begins, ``place``
    rises along it. Lines end at line feeds only.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )


def topic_matches(topic: Column, pattern: str = DEFAULT_TOPIC_PATTERN) -> Column:
    """True when the whole topic name matches ``pattern``, ignoring case; false for NULL."""
    return F.coalesce(topic.rlike(f"(?i)^(?:{pattern})\\z"), F.lit(False))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message id; copies of a message are identical rows.

    ``df`` holds the message id plus columns derived from the message alone,
    so copies stay identical and a plain ``distinct`` keeps one row per
    message. Unlike ``dropDuplicates`` on the id, which keeps ``first()`` of
    the other columns and falls back to a sort-based aggregate for strings,
    ``distinct`` is a keys-only hash aggregate that also drops copies inside
    each task before the shuffle. The shuffle is keyed by the whole row, which
    begins with the message id, so it is never skewed. Callers narrow the rows
    first (parse, then project) so the shuffle carries only what is used.
    """
    return df.distinct()


def subscribed_lines(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Raw messages of the subscribed topics as ``(topic, partition, offset, line)``; copies kept."""
    return raw.where(topic_matches(F.col("topic"), pattern)).select(*MESSAGE_ID, F.col("value").alias("line"))
