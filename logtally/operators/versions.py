"""The versions that each stored report went through, micro-batch by micro-batch.

A version is described by running totals over what each batch changed, so no
copy of a report is kept for each version. A feed can hold a third of all
messages and a key can be in every one of them, so nothing is put in order by
one window over a whole feed, report or key: runs of messages or batches are
summed up first, and a second window goes over the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.store import OFFSET_CHUNK, STORE_KEY, merge_store_rows, store_rows
from logtally.session import materialize
from logtally.sources.tables import distinct_messages

BATCH_CHUNK = 1 << 14
REPORT = ("feed", "report")


def running(rows: DataFrame, by: list[str], chunk: Column, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running totals of number columns, ``{new column: column}``, over the rows of ``by`` in the order of ``chunk`` and ``order``.

    ``chunk`` cuts that order into runs; a window goes over each run, and one over the runs' sums.
    """
    rows = rows.withColumn("_run", chunk)
    totals = rows.groupBy(*by, "_run").agg(*(F.sum(c).alias(f"_{new}") for new, c in sums.items()))
    runs = Window.partitionBy(*by).orderBy("_run")
    earlier = totals.select(*by, "_run", *((F.sum(f"_{new}").over(runs) - F.col(f"_{new}")).alias(f"_{new}") for new in sums))
    within = Window.partitionBy(*by, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(earlier, [*by, "_run"])
    return joined.select(*(c for c in rows.columns if c != "_run"), *((F.col(f"_{new}") + F.sum(c).over(within)).alias(new) for new, c in sums.items()))


def numbered_batches(messages: DataFrame, n: int) -> DataFrame:
    """Add ``batch``: of each topic, the first ``n`` messages are batch 0, the next ``n`` batch 1, and so on."""
    messages = distinct_messages(messages.select("topic", "partition", "offset", "key", "value")).withColumn("_one", F.lit(1))
    chunk = F.struct("partition", F.expr(f"offset div {OFFSET_CHUNK}"))
    placed = running(messages, ["topic"], chunk, ["partition", "offset"], {"_place": "_one"})
    return placed.withColumn("batch", F.expr(f"(_place - 1) div {n}")).drop("_one", "_place")


def _key_changes(values: DataFrame) -> DataFrame:
    """Each value of a key beside the one before it; ``values`` has one row for each batch that sent the key, -1 for the store.

    The value before is looked up within runs of batches; only the first of a
    run asks the run before.
    """
    values = values.withColumn("_run", F.expr(f"batch div {BATCH_CHUNK}"))
    within = Window.partitionBy(*STORE_KEY, "_run").orderBy("batch")
    last = values.groupBy(*STORE_KEY, "_run").agg(F.max_by("cnt", "batch").alias("_last"))
    runs = last.select(*STORE_KEY, "_run", F.lag("_last").over(Window.partitionBy(*STORE_KEY).orderBy("_run")).alias("_earlier"))
    beside = values.withColumn("_before", F.lag("cnt").over(within)).join(runs, [*STORE_KEY, "_run"])
    return beside.select(*REPORT, "batch", "cnt", F.coalesce("_before", "_earlier").alias("before"))


def store_versions(store: DataFrame, report_msgs: DataFrame, n: int = 6) -> DataFrame:
    """Every version of each stored report: ``(feed, report, version, batch, n_keys, total, n_changed, n_lowered)``.

    Micro-batches take ``n`` messages of a topic, and write a version of each
    report that they have an entry for, also if no count changes. Version 0 is
    the report as ``store`` has it, with a null batch.
    """
    messages = materialize(numbered_batches(report_msgs, n), "numbered_reports")
    # A feed named after topic and batch lets the usual merge settle what each batch leaves.
    tagged = messages.withColumn("topic", F.struct("topic", "batch"))
    sent = merge_store_rows(store_rows(None, tagged)).select(F.col("feed.topic").alias("feed"), "report", "key", F.col("feed.batch").alias("batch"), "cnt")
    stored = merge_store_rows(store_rows(store, None)).select(*STORE_KEY, F.lit(-1).cast("long").alias("batch"), "cnt")
    changes = _key_changes(materialize(sent.unionByName(stored), "batch_values"))
    is_new = F.col("before").isNull()
    per_batch = changes.groupBy(*REPORT, "batch").agg(
        F.count_if(is_new).alias("_keys"),
        F.sum(F.col("cnt") - F.coalesce("before", F.lit(0))).alias("_added"),
        F.count_if(is_new | (F.col("cnt") != F.col("before"))).alias("n_changed"),
        F.count_if(F.col("cnt") < F.col("before")).alias("n_lowered"),
        F.lit(1).alias("_one"),
    )
    chunk = F.expr(f"batch div {BATCH_CHUNK}")
    versions = running(per_batch, list(REPORT), chunk, ["batch"], {"_version": "_one", "n_keys": "_keys", "total": "_added"})
    has_stored = stored.select(*REPORT).distinct().withColumn("_shift", F.lit(1))
    versions = versions.join(has_stored, list(REPORT), "left")
    return versions.select(
        *REPORT, (F.col("_version") - F.coalesce("_shift", F.lit(0))).cast("int").alias("version"),
        F.when(F.col("batch") >= 0, F.col("batch")).alias("batch"), "n_keys", "total", "n_changed", "n_lowered",
    )
