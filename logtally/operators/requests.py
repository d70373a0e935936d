"""Row-level operators over raw log messages: parse, validate, project.

Every function takes the raw topic DataFrame (``topic, partition, offset, key,
value, timestamp``) and works on the messages of the subscribed topics, one per
message id. Lines are parsed *before* copies are removed, so the one shuffle on
the message id carries only the narrow parsed columns a job needs, never the
raw line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.logformat import PARSED_FIELDS, parse_lines, render_line, shown_request, valid_line
from logtally.sources.tables import DEFAULT_TOPIC_PATTERN, MESSAGE_ID, distinct_messages, subscribed_lines, topic_matches

ERROR_STATUS = 400


def parse_log(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Every subscribed message with its nine parsed fields and ``is_valid``."""
    lines = subscribed_lines(raw, pattern)
    return distinct_messages(parse_lines(lines, keep=MESSAGE_ID))


def requests(
    raw: DataFrame,
    fields: tuple[str, ...] = PARSED_FIELDS,
    pattern: str = DEFAULT_TOPIC_PATTERN,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Valid subscribed messages, one per message id, with the chosen parsed ``fields``.

    ``keep`` names raw-topic columns (such as ``timestamp``) to carry along.
    """
    subscribed = raw.where(topic_matches(F.col("topic"), pattern))
    parsed = parse_lines(subscribed, "value", keep=(*MESSAGE_ID, *keep))
    return distinct_messages(parsed.where("is_valid").select(*MESSAGE_ID, *keep, *fields))


def valid_requests(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """The messages whose line parsed, with their typed fields; no column is NULL."""
    return requests(raw, PARSED_FIELDS, pattern)


def invalid_lines(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Messages whose line fails the format (NULL and empty lines included), line unchanged.

    Together with :func:`valid_requests` this splits the subscribed messages exactly.
    """
    lines = subscribed_lines(raw, pattern)
    return distinct_messages(lines.where(~valid_line(F.col("line"))))


def uncounted_errors(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Per resource and status, the errors whose lines fail the format, beside those that the reports count.

    Such lines, for example of answers without a size, are in no report, but
    most still show their request and status.
    """
    resource, status = shown_request(F.col("value"))
    shown = resource.alias("shown_resource"), status.alias("shown_status")
    lines = raw.where(topic_matches(F.col("topic"), pattern)).select(*MESSAGE_ID, "value", *shown)
    parsed = parse_lines(lines, "value", keep=(*MESSAGE_ID, "shown_resource", "shown_status"))
    # Valid lines go by their parsed fields, which may hold quotes.
    fields = [F.when(F.col("is_valid"), F.col(c)).otherwise(F.col(f"shown_{c}")).alias(c) for c in ("resource", "status")]
    errors = distinct_messages(parsed.select(*MESSAGE_ID, *fields, (~F.col("is_valid")).alias("missed")).where(F.col("status") >= ERROR_STATUS))
    counts = errors.groupBy("resource", "status").agg(F.count_if("missed").alias("n_missed"), F.count_if(~F.col("missed")).alias("n_counted"))
    return counts.where("n_missed > 0")


def error_flag(status: Column) -> Column:
    """1 for a failed request (status 400 or above, 600-999 included), else 0."""
    return F.when(status >= ERROR_STATUS, 1).otherwise(0).cast("int")


def flag_errors(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Each valid request's resource with weight 1 when it failed, else 0."""
    return requests(raw, ("resource", "status"), pattern).select(
        *MESSAGE_ID, "resource", error_flag(F.col("status")).alias("weight")
    )


def error_requests(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Valid requests with status 400 or above, as ``resource, status``.

    The error filter is applied before the copies are removed, so the shuffle
    carries only failed requests.
    """
    lines = subscribed_lines(raw, pattern)
    parsed = parse_lines(lines, keep=MESSAGE_ID)
    failed = parsed.where(F.col("is_valid") & (F.col("status") >= ERROR_STATUS))
    return distinct_messages(failed.select(*MESSAGE_ID, "resource", "status"))


def dimension_keys(reqs: DataFrame) -> DataFrame:
    """Fan each request out to its count keys ``(dim, key)``.

    Dims are ``status`` (decimal, no leading zeros), ``host``, ``resource`` and,
    for failed requests only, ``error_resource``. One aggregate over this
    feeds every report, so all reports come from one scan and agree.
    """
    keys = F.array_compact(
        F.array(
            F.struct(F.lit("status").alias("dim"), F.col("status").cast("string").alias("key")),
            F.struct(F.lit("host").alias("dim"), F.col("host").alias("key")),
            F.struct(F.lit("resource").alias("dim"), F.col("resource").alias("key")),
            F.when(
                F.col("status") >= ERROR_STATUS,
                F.struct(F.lit("error_resource").alias("dim"), F.col("resource").alias("key")),
            ),
        )
    )
    return reqs.select(*[c for c in reqs.columns if c not in ("status", "host", "resource")], F.inline(keys))


def project_keys(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Three rows per valid request: its status, host and resource count keys."""
    reqs = requests(raw, ("status", "host", "resource"), pattern)
    keys = F.array(
        F.struct(F.lit("status").alias("dim"), F.col("status").cast("string").alias("key")),
        F.struct(F.lit("host").alias("dim"), F.col("host").alias("key")),
        F.struct(F.lit("resource").alias("dim"), F.col("resource").alias("key")),
    )
    return reqs.select(*MESSAGE_ID, F.inline(keys))


def export_log_lines(raw: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Valid requests rendered back to Common Log Format, suffixes dropped.

    Parsing the rendered line gives the same fields back.
    """
    reqs = valid_requests(raw, pattern)
    return reqs.select(*MESSAGE_ID, render_line(*[F.col(c) for c in PARSED_FIELDS]).alias("line"))
