"""Codecs for the printed report values that travel on the report topic and sit
in the report store.

* A report message value is a printed list ``[(key,cnt), (key,cnt)]``, or ``[]``.
* A stored document's ``key_val`` is a printed map ``{key=cnt, key=cnt}``.

Keys never hold whitespace but may hold ``,``, ``=``, ``(`` and ``)``; the
separators ``"), ("`` and ``", "`` both contain a space, so splitting on them is
exact, and a key is everything before the *last* comma (list) or the *last*
equals sign (map) of its entry. Everything here is a built-in column
expression, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-empty printed list whose keys hold no whitespace and whose counts are ASCII digits.
# The repeated group is possessive: it keeps no way back, so lists of any length match.
PRINTED_LIST_PATTERN = r"^\[\([^ \t\n\x0B\f\r]+,[0-9]+\)(?:, \([^ \t\n\x0B\f\r]+,[0-9]+\))*+\]\z"
EMPTY_LIST = "[]"

_LIST_ENTRY = r"(?s)^(.*),([0-9]+)\z"
_MAP_ENTRY = r"(?s)^(.*)=([0-9]+)\z"


def is_printed_list(value: Column) -> Column:
    """True for a well-formed non-empty printed list; false for NULL."""
    return F.coalesce(value.rlike(PRINTED_LIST_PATTERN), F.lit(False))


def list_entries(value: Column) -> Column:
    """``array<struct<pos, key, cnt>>`` of a well-formed printed list, else NULL.

    ``pos`` is the 1-based position in the list.
    """
    body = F.regexp_replace(value, r"^\[\(|\)\]\z", "")
    pieces = F.split(body, r"\), \(")
    entries = F.transform(
        pieces,
        lambda piece, i: F.struct(
            (i + 1).cast("int").alias("pos"),
            F.regexp_extract(piece, _LIST_ENTRY, 1).alias("key"),
            F.regexp_extract(piece, _LIST_ENTRY, 2).try_cast("bigint").alias("cnt"),
        ),
    )
    return F.when(is_printed_list(value), entries)


def map_entries(key_val: Column) -> Column:
    """``array<struct<pos, key, cnt>>`` of a printed map.

    The outer braces are dropped and the rest split on ``", "``. An entry with
    no ``=`` or a count that is not ASCII digits gets a NULL ``cnt``; callers
    drop it. ``{}`` gives an empty array.
    """
    body = F.regexp_replace(key_val, r"^\{|\}\z", "")
    pieces = F.when(F.length(body) == 0, F.array().cast("array<string>")).otherwise(F.split(body, ", "))
    return F.transform(
        pieces,
        lambda piece, i: F.struct(
            (i + 1).cast("int").alias("pos"),
            F.regexp_extract(piece, _MAP_ENTRY, 1).alias("key"),
            F.when(piece.rlike(_MAP_ENTRY), F.regexp_extract(piece, _MAP_ENTRY, 2).try_cast("bigint")).alias("cnt"),
        ),
    )


def print_list(entries: Column) -> Column:
    """``[(key,cnt), (key,cnt)]`` for an array of ``struct<key, cnt>`` in array order."""
    items = F.transform(entries, lambda e: F.concat(F.lit("("), e["key"], F.lit(","), e["cnt"].cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def print_map(entries: Column) -> Column:
    """``{key=cnt, key=cnt}`` for an array of ``struct<key, cnt>`` in array order."""
    items = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["cnt"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
