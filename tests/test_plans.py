"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import re

import pytest

from conftest import tables_dir
from logtally.plans import logfiles, store, traffic

EXACT_JOBS = [
    (traffic, "all_reports"),
    (traffic, "status_counts"),
    (traffic, "top_error_resources"),
    (traffic, "intake_summary"),
    (traffic, "replay_reports_by_hour"),
    (logfiles, "relabel_every_nth"),
    (store, "serve_reports"),
    (store, "count_regressions"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("jobs,name", EXACT_JOBS, ids=[n for _, n in EXACT_JOBS])
def test_no_python_in_exact_jobs(spark, jobs, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_raw_scan_reads_only_needed_columns(spark):
    plan = plan_of(traffic.status_counts(spark, tables_dir("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<topic:string,partition:int,offset:bigint,value:string>"


def test_copies_removed_by_hash_aggregate(spark):
    plan = plan_of(traffic.all_reports(spark, tables_dir("sf0.001")))
    assert "SortAggregate" not in plan


def test_all_reports_is_one_aggregate_and_a_partial_window_limit(spark):
    plan = plan_of(traffic.all_reports(spark, tables_dir("sf0.001")))
    # Parse once: one scan of the raw topic feeds all six reports.
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Union" not in plan


def test_counts_are_combined_before_the_shuffle(spark):
    plan = plan_of(traffic.all_reports(spark, tables_dir("sf0.001")))
    # A key holding most requests still costs one row per task in the shuffle.
    assert "partial_count(1)" in plan


def test_top_k_is_distributed(spark):
    plan = plan_of(traffic.top_hosts(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_no_unpartitioned_window_over_lines(spark):
    plan = plan_of(logfiles.number_lines(spark, tables_dir("sf0.001")))
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), "a window without partition keys would put every line in one task"
    assert "SinglePartition" not in plan
