"""The access-log line format and its parser, as JVM-side column expressions.

A line is valid when its *start* matches the Common Log Format layout

    host ident auth_user [time_raw] "method resource protocol" status bytes

Anything after the size (such as a Combined-format referer and agent) is
ignored. The whole format is one Java regular expression, so Spark runs it
inside whole-stage codegen with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace as the log format defines it: space, tab, LF, VT, FF and CR.
WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"

def _line_pattern(status: str = r"([0-9]{3})", size: str = r"([0-9]+)") -> str:
    return (
        rf"^({NON_WS}+) ({NON_WS}+) ({NON_WS}+) "
        rf"\[([A-Za-z0-9_:/]+{WS}[+\-][0-9]{{4}})\] "
        rf"\"({NON_WS}+) ({NON_WS}+) ({NON_WS}+)\" "
        rf"{status} {size}"
    )


# One capture group per parsed field, in line order:
# host, ident, auth_user, time_raw, method, resource, protocol, status, bytes.
LOG_LINE_PATTERN = _line_pattern()

# Everything before the three status digits of a valid line, as one group.
STATUS_PREFIX_PATTERN = (
    rf"^(?<prefix>{NON_WS}+ {NON_WS}+ {NON_WS}+ "
    rf"\[[A-Za-z0-9_:/]+{WS}[+\-][0-9]{{4}}\] "
    rf"\"{NON_WS}+ {NON_WS}+ {NON_WS}+\" )[0-9]{{3}}(?= [0-9])"
)

PARSED_FIELDS = (
    "host",
    "ident",
    "auth_user",
    "time_raw",
    "method",
    "resource",
    "protocol",
    "status",
    "bytes",
)

# Two tabs never occur inside one field: only time_raw holds whitespace, and
# exactly one character of it between two non-whitespace runs.
_FIELD_SEP = "\t\t"
_JOINED_GROUPS = _FIELD_SEP.join(f"${i}" for i in range(1, 10))


def has_status(line: Column, status: int) -> Column:
    """True for a valid line whose status is ``status``; false otherwise, NULL lines included.

    Cheaper than a full parse: most lines fail the single ``rlike`` with the
    status fixed. Sizes of up to 18 digits always fit in 64 bits; only a
    longer digit run is extracted and range-checked.
    """
    code = f"({status:03d})"
    any_size = _line_pattern(status=code)
    short_size = _line_pattern(status=code, size=r"([0-9]{1,18})(?![0-9])")
    return (
        F.when(~F.coalesce(line.rlike(any_size), F.lit(False)), F.lit(False))
        .when(line.rlike(short_size), F.lit(True))
        .otherwise(F.coalesce(F.regexp_extract(line, any_size, 9).try_cast("bigint").isNotNull(), F.lit(False)))
    )


def parse_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` columns plus the nine parsed fields and ``is_valid`` of ``line_col``.

    The pattern runs twice per line at most: ``rlike`` decides the match and a
    single ``regexp_replace`` rewrites the matched prefix into the nine groups
    joined by a separator, which ``split`` takes apart. The two steps are
    separate projections, so Catalyst keeps the split array as one value
    instead of re-running the pattern for every field.

    Invalid lines (no match, a NULL line, or a size beyond 64 bits) get every
    parsed column NULL and ``is_valid`` false.
    """
    line = F.col(line_col)
    staged = df.select(
        *keep,
        F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False)).alias("_match"),
        F.split(F.regexp_replace(line, "(?s)" + LOG_LINE_PATTERN + ".*", _JOINED_GROUPS), _FIELD_SEP).alias("_parts"),
    )
    parts = F.col("_parts")
    size = F.when(F.col("_match"), parts.getItem(8).try_cast("bigint"))
    valid = F.col("_match") & F.coalesce(size.isNotNull(), F.lit(False))
    typed = staged.select(*keep, parts, valid.alias("is_valid"), size.alias("_size"))
    cols = []
    for i, name in enumerate(PARSED_FIELDS):
        value = parts.getItem(i)
        if name == "status":
            value = value.try_cast("int")
        elif name == "bytes":
            value = F.col("_size")
        cols.append(F.when(F.col("is_valid"), value).alias(name))
    # The fields leave through a one-row generator. Catalyst does not push a
    # filter on generated columns below the generator, so a filter such as
    # ``is_valid`` or ``status >= 400`` runs after the parse wherever the parse
    # runs, instead of being copied into an earlier stage (which would parse
    # every line there as well).
    return typed.select(*keep, F.inline(F.array(F.struct(*cols, F.col("is_valid")))))


def valid_line(line: Column) -> Column:
    """``is_valid`` alone: the start matches the format and the size fits in 64 bits."""
    matches = F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False))
    size = F.regexp_extract(line, LOG_LINE_PATTERN, 9).try_cast("bigint")
    return matches & F.coalesce(size.isNotNull(), F.lit(False))


# What still shows in a line that may be invalid: the quoted request after the time, and a status behind it.
SHOWN_REQUEST_PATTERN = rf'\] "([^"]*)" ([0-9]{{3}})(?:{WS}|\z)'


def shown_request(line: Column) -> tuple[Column, Column]:
    """The resource and status that a line shows even if it fails the format.

    The status is NULL where none shows; the resource is empty where the request has fewer than two words.
    """
    words = rf"^{WS}*{NON_WS}+{WS}+({NON_WS}+)"
    resource = F.regexp_extract(F.regexp_extract(line, SHOWN_REQUEST_PATTERN, 1), words, 1)
    return resource, F.regexp_extract(line, SHOWN_REQUEST_PATTERN, 2).try_cast("int")


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as a line reader drops CRLF endings."""
    return F.regexp_replace(line, "\r\\z", "")


def render_line(
    host: Column,
    ident: Column,
    auth_user: Column,
    time_raw: Column,
    method: Column,
    resource: Column,
    protocol: Column,
    status: Column,
    size: Column,
) -> Column:
    """Common Log Format text for parsed fields; the status is padded to three digits."""
    return F.concat(
        host, F.lit(" "), ident, F.lit(" "), auth_user,
        F.lit(" ["), time_raw, F.lit('] "'),
        method, F.lit(" "), resource, F.lit(" "), protocol,
        F.lit('" '), F.lpad(status.cast("string"), 3, "0"), F.lit(" "), size.cast("string"),
    )


def replace_status(line: Column, new_status: str) -> Column:
    """The line with its three status digits replaced, every other character kept."""
    return F.regexp_replace(line, STATUS_PREFIX_PATTERN, "${prefix}" + new_status)
