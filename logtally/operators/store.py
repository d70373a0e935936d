"""The report store: unpack report messages and stored documents, merge them,
and serve the stored reports.

The store is kept as typed rows ``(feed, report, key, cnt)``, one per key,
never as printed maps. Merging is one associative rule: each candidate value
carries ``(src, partition, offset)``, and the store keeps the value with the
largest one per key. Stored documents (``src`` 0) rank below every message
(among duplicate documents the larger count wins); messages rank by their
position on the topic, and within one message a repeated key's last entry
wins. Because the rule is a max over a total order, applying a message twice,
replaying the topic from the start, or merging in any grouping gives the same
store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.printed import EMPTY_LIST, is_printed_list, list_entries, map_entries, print_map
from logtally.functions.shares import half_up_pct
from logtally.operators.reports import ALL_CODES, REPORT_ORDER, STATUS_REPORTS, TOP_LIST_DIMS
from logtally.operators.topk import DEFAULT_K
from logtally.session import materialize
from logtally.sources.tables import MESSAGE_ID, distinct_messages

STORE_KEY = ("feed", "report", "key")

# Offsets per numbering chunk when ordering a key's values along its topic.
OFFSET_CHUNK = 1 << 16


def _messages(report_msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    msgs = report_msgs.select(*MESSAGE_ID, F.col("key").alias("report"), "value")
    return distinct_messages(msgs) if dedupe else msgs


def unpack_reports(report_msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per entry of every well-formed report message.

    Messages with a NULL key or value, ``[]``, or a value that is not a printed
    list give no rows. ``pos`` is the entry's 1-based position. Copies of a
    message are removed unless ``dedupe`` is false, for callers whose merge
    ignores repeats anyway.
    """
    msgs = _messages(report_msgs, dedupe).where(F.col("report").isNotNull() & is_printed_list(F.col("value")))
    return msgs.select(*MESSAGE_ID, "report", F.inline(list_entries(F.col("value")))).select(
        *MESSAGE_ID, "pos", "report", "key", "cnt"
    )


def drop_empty_reports(report_msgs: DataFrame) -> DataFrame:
    """Every message except those whose value is NULL or exactly ``[]``; malformed values stay."""
    msgs = _messages(report_msgs)
    return msgs.where(F.col("value").isNotNull() & (F.col("value") != EMPTY_LIST))


def quarantine_bad_reports(report_msgs: DataFrame) -> DataFrame:
    """Messages that cannot be applied, with the first reason that applies.

    Reasons in order: ``null_key``, ``null_value``, ``malformed`` (neither ``[]``
    nor a printed list).
    """
    msgs = _messages(report_msgs)
    reason = (
        F.when(F.col("report").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when((F.col("value") != EMPTY_LIST) & ~is_printed_list(F.col("value")), F.lit("malformed"))
    )
    return msgs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def unpack_store_documents(store: DataFrame) -> DataFrame:
    """One row per ``(doc_id, key)`` of every stored document; a repeated key's later entry wins.

    Entries without ``=`` or with a non-digit count are dropped first. Each
    document is one row, so repeats are settled inside it with no shuffle.
    """
    valid = F.filter(map_entries(F.col("key_val")), lambda e: e["cnt"].isNotNull())
    return store.select(
        "doc_id", "topic", F.col("key_type").alias("report"), F.inline(_last_per_key(_key_first(valid)))
    ).select("doc_id", "topic", "report", "key", "cnt")


def duplicate_store_documents(store: DataFrame) -> DataFrame:
    """Unique keys held by two or more documents, with their doc ids in ascending order."""
    return (
        store.groupBy("unique_key")
        .agg(F.count("*").cast("int").alias("n_docs"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
        .where(F.col("n_docs") >= 2)
    )


def _document_rows(store: DataFrame) -> DataFrame:
    """Store candidates from stored documents: ``src`` 0, ordered by count, so among
    documents sharing topic and report the larger count wins."""
    docs = unpack_store_documents(store)
    return docs.select(
        F.col("topic").alias("feed"), "report", "key", "cnt", F.lit(0).alias("src"), F.lit(0).alias("partition"),
        F.col("cnt").alias("seq"),
    )


def message_entries(report_msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Unpacked message entries keyed for the store: ``feed, report, key, partition, offset, pos, cnt``."""
    return unpack_reports(report_msgs, dedupe).select(
        F.col("topic").alias("feed"), "report", "key", "partition", "offset", "pos", "cnt"
    )


def _last_per_key(entries: Column) -> Column:
    """Entries of one message or document with each key's last entry only (a later entry wins).

    Runs inside the row in O(n log n): sort the entries by ``(key, pos)`` and
    keep each one whose successor has another key. No shuffle is needed to
    settle repeats within one message or document.
    """
    ordered = F.array_sort(entries)
    return F.filter(
        ordered,
        lambda e, i: F.coalesce(F.get(ordered, i + 1)["key"] != e["key"], F.lit(True)),
    )


def _message_rows(report_msgs: DataFrame) -> DataFrame:
    """Store candidates from report messages: each key's last entry per message, ``src`` 1, ordered by offset."""
    msgs = _messages(report_msgs, dedupe=False).where(F.col("report").isNotNull() & is_printed_list(F.col("value")))
    entries = msgs.select(
        F.col("topic").alias("feed"), "report", "partition", "offset", F.inline(_last_per_key(_key_first(list_entries(F.col("value")))))
    )
    return entries.select(*STORE_KEY, "cnt", F.lit(1).alias("src"), "partition", F.col("offset").alias("seq"))


def _key_first(entries: Column) -> Column:
    return F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["pos"].alias("pos"), e["cnt"].alias("cnt")))


def latest_entries(report_msgs: DataFrame) -> DataFrame:
    """Per ``(feed, report, key)``, the value of the last entry sent: ``feed, report, key, cnt, partition, offset``.

    The last message holding a key is the one with the largest ``(partition,
    offset)``; see :func:`merge_store_rows`. Copies of a message tie on both
    orderings and carry the same values, so they need no separate
    de-duplication.
    """
    merged = merge_store_rows(_message_rows(report_msgs))
    return merged.select(*STORE_KEY, "cnt", "partition", F.col("seq").alias("offset"))


def latest_report_values(report_msgs: DataFrame) -> DataFrame:
    """Per ``(feed, report, key)``, the value of the last entry sent, and its message offset.

    Values replace, never add, so a later lower count wins.
    """
    return latest_entries(report_msgs).select(*STORE_KEY, "cnt", "offset")


def store_rows(store: DataFrame | None, report_msgs: DataFrame | None) -> DataFrame:
    """Candidate store values ``(feed, report, key, cnt, src, partition, seq)``.

    Stored documents are ``src`` 0 with ``seq`` their count; sent values are
    ``src`` 1 with ``partition`` and ``seq`` the position of the message.
    """
    parts = []
    if store is not None:
        parts.append(_document_rows(store))
    if report_msgs is not None:
        parts.append(_message_rows(report_msgs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_store_rows(rows: DataFrame) -> DataFrame:
    """Keep, per store key, the value with the largest ``(src, partition, seq)``.

    Two hash aggregates on numeric orderings, each combined inside every task
    before its shuffle: the largest ``seq`` within each source partition, then
    the largest ``src * 2^32 + partition``. The rule is a max over a total
    order, so merging in any grouping, or merging a row twice, gives the same
    store.
    """
    newest = rows.groupBy(*STORE_KEY, "src", "partition").agg(
        F.max_by("cnt", "seq").alias("cnt"), F.max("seq").alias("seq")
    )
    order = F.col("src").cast("bigint") * F.lit(1 << 32) + F.col("partition").cast("bigint")
    ranked = newest.withColumn("_order", order)
    return ranked.groupBy(*STORE_KEY).agg(
        F.max_by("cnt", "_order").alias("cnt"),
        F.max("src").alias("src"),
        F.max_by("partition", "_order").alias("partition"),
        F.max_by("seq", "_order").alias("seq"),
    )


def merged_store(store: DataFrame, report_msgs: DataFrame) -> DataFrame:
    """The store after every report message is applied: ``(feed, report, key, cnt)``.

    A key's count is that of the last message holding it, else the stored
    one; keys are never removed and counts never summed.
    """
    return merge_store_rows(store_rows(store, report_msgs)).select(*STORE_KEY, "cnt")


def merge_reports(store: DataFrame, report_msgs: DataFrame) -> DataFrame:
    """Merge report updates into the stored reports; same rows as :func:`merged_store`."""
    return merged_store(store, report_msgs)


def count_regressions(report_msgs: DataFrame, offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Entries whose count is below the previous value sent for the same key.

    Each key's values are ordered by ``(partition, offset, pos)``. A key sent
    in every message would make one huge window, so the order is cut into
    offset chunks (segments): the previous value comes from a window inside
    the segment, and for a segment's first entry from the last value of the
    key's previous non-empty segment, found by a window over one row per
    segment. The per-segment window is written once as a table and every branch
    reads it, so the topic is scanned and unpacked once.
    """
    entries = message_entries(report_msgs).withColumn("_chunk", F.expr(f"offset div {offset_chunk}"))
    segment = [*STORE_KEY, "partition", "_chunk"]
    inside = Window.partitionBy(*segment).orderBy("offset", "pos")
    numbered = materialize(
        entries.select(
            *STORE_KEY, "partition", "_chunk", "offset", "pos", "cnt",
            F.lag("cnt").over(inside).alias("_prev"),
            F.row_number().over(inside).alias("_i"),
            F.count("*").over(Window.partitionBy(*segment)).alias("_n"),
        )
    )
    across = Window.partitionBy(*STORE_KEY).orderBy("partition", "_chunk")
    segment_prev = numbered.where(F.col("_i") == F.col("_n")).select(*segment, F.lag("cnt").over(across).alias("_seg_prev"))

    firsts = numbered.where(F.col("_i") == 1).join(segment_prev, segment).withColumn("_prev", F.col("_seg_prev"))
    rest = numbered.where(F.col("_i") > 1)
    cols = [*STORE_KEY, "offset", "pos", F.col("_prev").alias("prev_cnt"), "cnt"]
    both = rest.select(*cols).unionByName(firsts.select(*cols))
    return both.where(F.col("cnt") < F.col("prev_cnt"))


def list_stored_reports(merged: DataFrame) -> DataFrame:
    """Each stored feed and report with its number of keys and total count."""
    return merged.groupBy("feed", "report").agg(F.count("*").alias("n_keys"), F.sum("cnt").alias("total"))


def rank_reports(merged: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank every stored report by count descending, then key; top lists keep ranks 1-``k``.

    Top lists use a ``row_number() <= k`` filter, which Spark applies per task
    before the shuffle; other reports (status codes, a bounded set) are ranked whole.
    """
    order = [F.desc("cnt"), F.asc("key")]
    is_top = F.col("report").isin(*TOP_LIST_DIMS)
    window = Window.partitionBy("feed", "report").orderBy(*order)
    tops = merged.where(is_top).withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    rest = merged.where(~is_top | F.col("report").isNull()).withColumn("rank", F.row_number().over(window))
    extra = [c for c in merged.columns if c not in ("feed", "report", "key", "cnt")]
    return tops.unionByName(rest).select("feed", "report", "rank", "key", "cnt", *extra)


def status_share(merged: DataFrame) -> DataFrame:
    """Each status's half-up one-decimal percentage of its own status report's total."""
    status = merged.where(F.col("report").isin(*STATUS_REPORTS) & F.col("key").rlike(r"^[0-9]+\z"))
    totals = Window.partitionBy("feed", "report")
    with_total = status.withColumn("_total", F.sum("cnt").over(totals))
    return with_total.select(
        "feed", "report", F.col("key").try_cast("int").alias("status"), "cnt", half_up_pct("cnt", "_total").alias("pct")
    )


def status_series(merged: DataFrame) -> DataFrame:
    """Label and count series of the ResCodesAll report of every feed."""
    return merged.where(F.col("report") == STATUS_REPORTS[0]).select("feed", F.col("key").alias("label"), "cnt")


def read_report(merged: DataFrame, report: str) -> DataFrame:
    """One stored report of every feed, read per feed, uncut and unranked."""
    return merged.where(F.col("report") == report).select("feed", "key", "cnt")


def store_documents(merged: DataFrame) -> DataFrame:
    """One document per feed and report with a printed map of its keys in code-point order.

    A document holds every key of its report, so a report's keys meet in one
    row; that is the document format itself.
    """
    docs = merged.groupBy("feed", "report").agg(F.array_sort(F.collect_list(F.struct("key", "cnt"))).alias("entries"))
    return docs.select(
        F.concat_ws("_", "feed", "report").alias("unique_key"),
        F.col("feed").alias("topic"),
        F.col("report").alias("key_type"),
        print_map(F.col("entries")).alias("key_val"),
        F.size("entries").cast("int").alias("n_keys"),
    )


def serve_reports(merged: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Stored reports as served tables: ranked, top lists cut to ``k``, status shares in ``pct``.

    ``pct`` is set on the three status reports, each key's share of its own
    report's total; it is NULL elsewhere. Only those short reports are
    totalled, so a feed with very many stored hosts stays spread.
    """
    rows = merged.select(*STORE_KEY, "cnt")
    is_status = F.coalesce(F.col("report").isin(*STATUS_REPORTS), F.lit(False))
    status = rows.where(is_status).withColumn("_total", F.sum("cnt").over(Window.partitionBy("feed", "report")))
    status = status.select(*STORE_KEY, "cnt", half_up_pct("cnt", "_total").alias("pct"))
    return rank_reports(status.unionByName(rows.where(~is_status).withColumn("pct", F.lit(None).cast("double"))), k)


def dashboard_pages(stored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The six report tables, three pie charts and one bar chart of each feed: ``(feed, page, rank, label, cnt, pct)``.

    A chart shows the entries of its report's table; ``pct`` is set on pie charts only.
    """
    served = serve_reports(stored.where(F.col("report").isin(*REPORT_ORDER)), k)
    report, no_pct = F.col("report"), F.lit(None).cast("double")
    pages = F.array(
        F.struct(report.alias("page"), no_pct.alias("pct")),
        F.when(report.isin(*STATUS_REPORTS), F.struct(F.concat(report, F.lit("Pie")).alias("page"), F.col("pct"))),
        F.when(report == ALL_CODES, F.struct(F.concat(report, F.lit("Bar")).alias("page"), no_pct.alias("pct"))),
    )
    shown = served.select("feed", "rank", F.col("key").alias("label"), "cnt", F.inline(F.array_compact(pages)))
    return shown.select("feed", "page", "rank", "label", "cnt", "pct")
