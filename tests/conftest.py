from __future__ import annotations

import os
import sys
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

TABLES = ("raw_messages", "log_file_lines", "report_messages", "report_store")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A table folder under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), os.environ.get("PYTHONPATH")) if p)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(pdf) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(sdf, sql: str, folder: str) -> None:
    """The Spark result and the DuckDB query agree on columns and rows, ignoring order."""
    got = sdf.toPandas()
    exp = duck(folder).execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    assert rows_of(got) == rows_of(exp)
