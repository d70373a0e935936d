"""Ranges of files, for tasks that each read a part of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_TASKS = 100_000


def file_ranges(files: DataFrame, size: str, split: int) -> DataFrame:
    """Cut each file into ranges from ``start`` to before ``end``, of ``split`` units of the column ``size`` at most.

    The rows are few and tiny, so Spark would read them all in one task. The
    number of tasks is set here: one for each range, up to ``MOST_TASKS``.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(size) - 1, F.lit(0)), F.lit(split).cast("long")))
    ranges = files.withColumn("start", start).withColumn("end", F.least(F.col("start") + split, size))
    tasks = files.agg(F.sum(F.ceil(F.col(size) / split))).first()[0] or 1
    return ranges.repartition(min(int(tasks), MOST_TASKS))
