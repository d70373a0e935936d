"""Replay and streaming top lists against brute force on generated topics with few keys and many ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows
from logtally.plans import traffic, traffic_sql


def _topic(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    # Made-up access-log lines for the test: a handful of hosts and resources so
    # counts tie often, hours with fewer than ten touched keys, and one hot host.
    hosts = [f"h{i}" for i in range(rng.randint(3, 14))]
    resources = [f"/r{i}" for i in range(rng.randint(3, 14))]
    start = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for offset in range(rng.randint(80, 200)):
        hour = rng.choice([0, 0, 1, 2, 2, 3, 5, 8, 9])
        ts = start + dt.timedelta(hours=hour, minutes=rng.randint(0, 59))
        host = "hot" if rng.random() < 0.3 else rng.choice(hosts)
        status = rng.choice([200, 200, 304, 404, 500, 503, 999])
        line = f'{host} - - [02/Mar/2026:00:00:00 +0000] "GET {rng.choice(resources)} HTTP/1.1" {status} {rng.randint(0, 999)}'
        if rng.random() < 0.05:
            line = "junk " + line
        rows.append(("weblogs.test", rng.randint(0, 1), offset, offset, line, ts))
    rows += rows[: rng.randint(0, 5)]  # copies of some messages
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_matches_brute_force(spark, tmp_path, seed):
    folder = str(tmp_path)
    df = spark.createDataFrame(
        _topic(seed), "topic string, partition int, offset bigint, key int, value string, timestamp timestamp_ntz"
    )
    df.coalesce(1).write.parquet(f"{folder}/raw_messages.parquet")
    assert_same_rows(traffic.replay_reports_by_hour(spark, folder), traffic_sql.REPLAY_REPORTS_BY_HOUR_SQL, folder)


def test_replay_skips_hours_without_messages(spark, tmp_path):
    """One message dated centuries ahead adds one hour, not millions."""
    rows = _topic(5)
    late = ("weblogs.test", 0, 9999, 0, rows[0][4].removeprefix("junk "), dt.datetime(2226, 1, 1, 5))
    schema = "topic string, partition int, offset bigint, key int, value string, timestamp timestamp_ntz"
    spark.createDataFrame([*rows, late], schema).coalesce(1).write.parquet(f"{tmp_path}/raw_messages.parquet")
    replayed = traffic.replay_reports_by_hour(spark, str(tmp_path))
    assert_same_rows(replayed, traffic_sql.REPLAY_REPORTS_BY_HOUR_SQL, str(tmp_path))
