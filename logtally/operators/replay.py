"""Replay the raw topic hour by hour: the six cumulative reports after every hour.

Writing out every key's cumulative count at every hour would cost
``hours x keys`` rows. Counts only grow, which keeps this small:

* A key's cumulative count changes only in hours that touch it, so one row
  per ``(hour, dim, key)`` touch carries the running total (a window over a
  key's touched hours; a hot key has one row per hour, not per request).
* Status reports list every status: each status's latest total is valid from
  the hour it was touched until its next touch, and statuses are few.
* A key can only be in an hour's top 10 if it was among the top 10 *touched*
  keys of the hour it was last touched; from then on it stays a candidate
  until it is touched again or ten other keys have passed it for good. That
  second bound comes from the 10th count of each hour's touched top 10,
  which is a lower bound on the true 10th count from that hour on.

Each hour's top 10 is then the top 10 of its live candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.counts import STATUS
from logtally.operators.reports import TOP_LIST_DIMS, report_of_dim, status_reports
from logtally.operators.requests import dimension_keys
from logtally.operators.topk import DEFAULT_K, top_k_per_group
from logtally.session import materialize


def _hour_of(ts):
    """The hour a ``timestamp_ntz`` falls in, built from its fields so no session time zone applies."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _live_rows(entries: DataFrame, hours: DataFrame, last: int) -> DataFrame:
    """Expand ``(dim, key, cnt, hour, until)`` over the hours in ``[hour, until)`` that have messages.

    ``hours`` numbers the hours with messages from 1 to ``last``, so hours
    without any cost nothing, however many there are. ``until`` is one of
    them, or NULL for an entry that stays.
    """
    begins = hours.select("hour", F.col("number").alias("_from"))
    ends = hours.select(F.col("hour").alias("until"), F.col("number").alias("_end"))
    numbered = entries.join(begins, "hour").join(ends, "until", "left").withColumn("_end", F.coalesce("_end", F.lit(last + 1)))
    spans = numbered.where("_end > _from").select("dim", "key", "cnt", F.explode(F.sequence("_from", F.col("_end") - 1)).alias("number"))
    return spans.join(hours.select("number", F.col("hour").alias("at")), "number")


def replay_reports_by_hour(reqs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(hour, report, key, cnt, rank)`` after every UTC hour that has a valid message.

    ``reqs`` holds valid requests, one per message, with ``timestamp``,
    ``status``, ``host`` and ``resource``.
    """
    hourly = reqs.select(_hour_of(F.col("timestamp")).alias("hour"), "status", "host", "resource")
    touches = dimension_keys(hourly).groupBy("hour", "dim", "key").agg(F.count("*").alias("n"))
    by_key = Window.partitionBy("dim", "key").orderBy("hour")
    # One row per key per touched hour: far smaller than the requests, and
    # read by every branch below, so it is computed once.
    totals = materialize(
        touches.select(
            "hour", "dim", "key",
            F.sum("n").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
            F.lead("hour").over(by_key).alias("next_touch"),
        )
    )
    # Every valid request has a status, so the status touches name every hour with one.
    hours = totals.where(F.col("dim") == STATUS).select("hour").distinct()
    hours = materialize(hours.withColumn("number", F.row_number().over(Window.orderBy("hour"))), "hours")
    last = hours.count()

    # Status reports: every status, its total valid until its next touch.
    statuses = totals.where(F.col("dim") == STATUS).withColumn("until", F.col("next_touch"))
    status_rows = _live_rows(statuses, hours, last)
    status_out = status_reports(status_rows.select("at", "dim", "key", "cnt"), by=["at"])

    # Top lists: candidates are each hour's top-k touched keys.
    tops = totals.where(F.col("dim").isin(*TOP_LIST_DIMS.values()))
    sent = top_k_per_group(tops, ["dim", "hour"], "key", k)
    tenth = sent.where(F.col("rank") == k).select("dim", "hour", F.col("cnt").alias("_tenth"))
    by_dim = Window.partitionBy("dim").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = tenth.select("dim", F.col("hour").alias("_step_hour"), F.max("_tenth").over(by_dim).alias("_v"), F.lit(1).alias("_is_step"))
    cands = sent.select("dim", "key", "cnt", "hour", "next_touch", F.col("cnt").alias("_v"), F.lit(0).alias("_is_step"))
    # For each candidate, the first hour whose running 10th count exceeds its count.
    stacked = cands.unionByName(steps, allowMissingColumns=True)
    desc_v = Window.partitionBy("dim").orderBy(F.desc("_v"), F.asc("_is_step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = stacked.withColumn("_passed_at", F.min("_step_hour").over(desc_v)).where(F.col("_is_step") == 0)
    # ``greatest`` skips NULLs, so a candidate never passed keeps a NULL bound.
    drop = F.when(F.col("_passed_at").isNotNull(), F.greatest(F.col("hour"), F.col("_passed_at")))
    live = passed.withColumn("until", F.least(F.col("next_touch"), drop)).select("dim", "key", "cnt", "hour", "until")
    top_rows = _live_rows(live, hours, last)
    ranked = top_k_per_group(top_rows, ["dim", "at"], "key", k)
    top_out = ranked.select("at", report_of_dim(F.col("dim")).alias("report"), "key", "cnt", F.col("rank").cast("int"))

    return status_out.unionByName(top_out).select(F.col("at").alias("hour"), "report", "key", "cnt", "rank")
