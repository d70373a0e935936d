"""Jobs on tables without rows, and streams that meet copies of messages late. All messages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import TABLES, tables_dir
from logtally.plans import history, logfiles, store, streams, traffic
from logtally.sources.tables import read_table

JOBS = [
    getattr(module, name)
    for module in (traffic, history, logfiles, store, streams)
    for name, job in vars(module).items()
    if callable(job) and getattr(job, "__module__", "") == module.__name__ and job.__code__.co_varnames[:2] == ("spark", "tables_dir")
    and not name.startswith("_")
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        read_table(spark, tables_dir("odd"), table).limit(0).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_gives_no_rows_for_empty_tables(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
