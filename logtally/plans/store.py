"""Batch jobs over the report topic and the report store.

``merged store`` below means the store after every report message has been
applied to the stored documents (see :func:`logtally.operators.store.merged_store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import store as ops
from logtally.operators import versions
from logtally.operators.reports import TOP_ERROR_RESOURCES
from logtally.session import materialize, run_folder
from logtally.sources.tables import REPORT_MESSAGES, REPORT_STORE, read_table
from logtally.streaming import snapshots


def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_MESSAGES)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_STORE)


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merged_store(_store(spark, tables_dir), _msgs(spark, tables_dir))


def unpack_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report message's printed list as one row per entry."""
    return ops.unpack_reports(_msgs(spark, tables_dir))


def drop_empty_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report messages that carry entries (or are malformed); NULL and ``[]`` values dropped."""
    return ops.drop_empty_reports(_msgs(spark, tables_dir))


def quarantine_bad_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report messages that cannot be applied, with the reason, to a quarantine table."""
    out = out_dir or run_folder(spark, "quarantine_bad_reports")
    ops.quarantine_bad_reports(_msgs(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unpack_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents decoded into one row per key and count."""
    return ops.unpack_store_documents(_store(spark, tables_dir))


def duplicate_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique keys written by more than one document."""
    return ops.duplicate_store_documents(_store(spark, tables_dir))


def latest_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last value sent on the report topic for every feed, report and key."""
    return ops.latest_report_values(_msgs(spark, tables_dir))


def merge_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports with every report message applied."""
    return ops.merge_reports(_store(spark, tables_dir), _msgs(spark, tables_dir))


def count_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report values that fell below the previous value for their key (analyser restarts)."""
    return ops.count_regressions(_msgs(spark, tables_dir))


def list_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the merged store: keys and total count per feed and report."""
    return ops.list_stored_reports(_merged(spark, tables_dir))


def rank_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged report ranked; top lists cut to ten.

    Top lists and the other reports are ranked in two branches, so the merged
    store is computed once and written as a table rather than rebuilt per branch.
    """
    return ops.rank_reports(materialize(_merged(spark, tables_dir)))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent share of every status within its own status report."""
    return ops.status_share(_merged(spark, tables_dir))


def status_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-chart series of the ResCodesAll report of every feed."""
    return ops.status_series(_merged(spark, tables_dir))


def store_versions(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Every version of each stored report, with the micro-batch of ``n`` messages that wrote it."""
    return versions.store_versions(_store(spark, tables_dir), _msgs(spark, tables_dir), n)


def read_report(spark: SparkSession, tables_dir: str, report: str = TOP_ERROR_RESOURCES) -> DataFrame:
    """One merged report of every feed, as typed rows."""
    return ops.read_report(_merged(spark, tables_dir), report)


def serve_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged report as a served table; the merged store is computed once."""
    return ops.serve_reports(materialize(_merged(spark, tables_dir)))


def write_report_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged store as one document per feed and report, as a new version in ``out_dir``.

    Earlier versions stay, and readers take the newest complete one, so a
    failed job loses nothing.
    """
    out = out_dir or run_folder(spark, "report_table")
    version = snapshots.next_version(spark, out)
    snapshots.write_version(ops.store_documents(_merged(spark, tables_dir)), out, version)
    return snapshots.read_version(spark, out, version)
