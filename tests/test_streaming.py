"""Streams equal the batch answer however the input is cut and across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, tables_dir
from logtally.plans import streams, streams_sql
from logtally.sources.tables import read_table


def _land(df, folder, parts, which):
    tagged = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    for part in which:
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_log_files_streamed_one_file_per_batch(spark, tmp_path):
    where = tables_dir("sf0.001")
    lines = read_table(spark, where, "log_file_lines")
    landing = str(tmp_path / "landing")
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", "byte_offset")
        .select("file_name", "line").write.partitionBy("file_name").text(landing)
    )
    out = streams.stream_log_files(spark, f"{landing}/*/", str(tmp_path / "job"), max_files_per_trigger=1)
    assert_same_rows(out, streams_sql.LOG_FILE_REPORTS_SQL, where)


def test_log_file_stream_resumes_without_recounting(spark, tmp_path):
    where = tables_dir("sf0.001")
    lines = read_table(spark, where, "log_file_lines").cache()
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, work = str(tmp_path / "landing"), str(tmp_path / "job")

    def land(chosen):
        (
            lines.where(F.col("file_name").isin(chosen)).repartition("file_name")
            .sortWithinPartitions("file_name", "byte_offset").select("file_name", "line")
            .write.mode("append").partitionBy("file_name").text(landing)
        )

    land(names[:2])
    streams.stream_log_files(spark, f"{landing}/*/", work, max_files_per_trigger=1)
    land(names[2:])
    out = streams.stream_log_files(spark, f"{landing}/*/", work, max_files_per_trigger=1)
    assert_same_rows(out, streams_sql.LOG_FILE_REPORTS_SQL, where)
    lines.unpersist()


def test_monitor_gives_the_same_reports_from_one_or_many_micro_batches(spark, tmp_path):
    where = tables_dir("sf0.001")
    many = streams.monitor_log_files(spark, where, str(tmp_path / "many"), records_per_file=100, files_per_batch=1)
    one = streams.monitor_log_files(spark, where, str(tmp_path / "one"))
    assert sorted(many.collect(), key=str) == sorted(one.collect(), key=str)


def test_past_counts_are_added_once_across_a_restart(spark, tmp_path):
    where, work = tables_dir("sf0.001"), str(tmp_path / "job")
    for _ in range(2):
        found = streams.start_from_past_counts(spark, where, work_dir=work)
        assert_same_rows(found, streams_sql.START_FROM_PAST_COUNTS_SQL, where)
    assert found.where("n_past > 0 and cnt > n_past").count() > 0
