"""The six monitor reports and their report-topic messages.

* ``ResCodesAll``: requests per status; ``ResCodes4xx`` and ``ResCodes5xx``: the
  same for 400-499 and 500-599. Status reports are never cut (rank NULL).
* ``IpAddress``, ``Resources``, ``ResourcesErrors``: the ten hosts, resources and
  failing resources with the most requests, ranked 1-10.

All six come from one ``(dim, key, cnt)`` count table, so they agree with each
other; the status part and the top lists read the same shuffle output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.printed import print_list
from logtally.operators.counts import ERROR_RESOURCE, HOST, RESOURCE, STATUS
from logtally.operators.topk import DEFAULT_K, top_k_per_group

ALL_CODES = "ResCodesAll"
CODES_4XX = "ResCodes4xx"
CODES_5XX = "ResCodes5xx"
TOP_HOSTS = "IpAddress"
TOP_RESOURCES = "Resources"
TOP_ERROR_RESOURCES = "ResourcesErrors"

# Report names in the order an analyser sends them each micro-batch.
REPORT_ORDER = (ALL_CODES, CODES_4XX, CODES_5XX, TOP_HOSTS, TOP_RESOURCES, TOP_ERROR_RESOURCES)
STATUS_REPORTS = (ALL_CODES, CODES_4XX, CODES_5XX)
STATUS_CLASS_RANGES = {CODES_4XX: (400, 499), CODES_5XX: (500, 599)}
# Each top-list report and the count dim it ranks.
TOP_LIST_DIMS = {TOP_HOSTS: HOST, TOP_RESOURCES: RESOURCE, TOP_ERROR_RESOURCES: ERROR_RESOURCE}


def report_of_dim(dim: Column) -> Column:
    expr = None
    for report, d in TOP_LIST_DIMS.items():
        expr = F.when(dim == d, F.lit(report)) if expr is None else expr.when(dim == d, F.lit(report))
    return expr


def dim_of_report(report: Column) -> Column:
    expr = F.when(report.isin(*STATUS_REPORTS), F.lit(STATUS))
    for r, d in TOP_LIST_DIMS.items():
        expr = expr.when(report == r, F.lit(d))
    return expr


def status_reports(dim_counts: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The three status reports from status counts; uncut, rank NULL.

    ``by`` names extra grouping columns (such as an hour) carried through.
    """
    status = dim_counts.where(F.col("dim") == STATUS).select(*by, "key", "cnt", _status_names(F.col("key")).alias("_names"))
    return status.select(*by, F.explode("_names").alias("report"), "key", "cnt", F.lit(None).cast("int").alias("rank"))


def _status_names(key: Column) -> Column:
    """The status reports a status key belongs to: always ResCodesAll, plus its class report."""
    code = key.try_cast("int")
    names = [F.lit(ALL_CODES)]
    for report, (low, high) in STATUS_CLASS_RANGES.items():
        names.append(F.when(code.between(low, high), F.lit(report)))
    return F.array_compact(F.array(*names))


def six_reports(dim_counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(report, key, cnt, rank)`` for all six reports, from one pass over the counts.

    One window ranks every dim: each status is a window group of its own (so
    it always ranks 1 and is never cut), while each top-list dim is one group
    cut to ``k``. The plain ``rank <= k`` filter lets Spark cut every group to
    ``k`` rows inside each task before the shuffle, and a single pass means the
    counts are computed once, not once per report.
    """
    is_status = F.col("dim") == STATUS
    grouped = dim_counts.withColumn("_group", F.when(is_status, F.col("key")).otherwise(F.lit("")))
    ranked = top_k_per_group(grouped, ["dim", "_group"], "key", k)
    names = F.when(is_status, _status_names(F.col("key"))).otherwise(F.array(report_of_dim(F.col("dim"))))
    return ranked.select(
        F.explode(names).alias("report"), "key", "cnt", F.when(~is_status, F.col("rank")).cast("int").alias("rank")
    )


def report_messages(reports: DataFrame) -> DataFrame:
    """One ``(report, value)`` message per report, the value a printed list.

    Status lists go in ascending status order and top lists in rank order. The
    4xx and 5xx lists are sent as ``[]`` when empty, as long as any request
    was counted; an empty top list is not sent. Each list is bounded (at most
    1,000 status codes or ``k`` entries), so collecting it into one row is safe.

    One pass: every ResCodesAll row also carries an empty placeholder for the
    two class lists, so they exist whenever ResCodesAll does, and a single
    ``groupBy`` builds every list (``collect_list`` skips the placeholders).
    """
    order = F.when(F.col("rank").isNotNull(), F.col("rank").cast("bigint")).otherwise(F.col("key").try_cast("bigint"))
    entry = F.struct(order.alias("o"), F.col("key"), F.col("cnt"))
    empty = F.lit(None).cast("struct<o:bigint,key:string,cnt:bigint>")
    own = F.struct(F.col("report").alias("report"), entry.alias("entry"))
    placeholders = [F.struct(F.lit(r).alias("report"), empty.alias("entry")) for r in STATUS_CLASS_RANGES]
    pairs = F.when(F.col("report") == ALL_CODES, F.array(own, *placeholders)).otherwise(F.array(own))
    lists = reports.select(F.inline(pairs)).groupBy("report").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return lists.select("report", print_list(F.col("entries")).alias("value"))


def report_ordinal(report: Column) -> Column:
    """Position of a report in the per-batch send order, 0-5."""
    expr = None
    for i, name in enumerate(REPORT_ORDER):
        expr = F.when(report == name, F.lit(i)) if expr is None else expr.when(report == name, F.lit(i))
    return expr
