"""Versions of stored reports, also when every run of batches and offsets is tiny."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, tables_dir
from logtally.operators import versions
from logtally.plans import store, store_sql


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_versions_do_not_depend_on_how_they_are_cut(spark, monkeypatch, folder):
    monkeypatch.setattr(versions, "BATCH_CHUNK", 3)
    monkeypatch.setattr(versions, "OFFSET_CHUNK", 7)
    where = tables_dir(folder)
    found = store.store_versions(spark, where)
    assert_same_rows(found, store_sql.STORE_VERSIONS_SQL, where)
    last = found.groupBy("feed", "report").agg({"version": "max"}).withColumnRenamed("max(version)", "version")
    ends = found.join(last, ["feed", "report", "version"]).select("feed", "report", "n_keys", "total")
    assert_same_rows(ends, store_sql.LIST_STORED_REPORTS_SQL, where)
