"""Top-k selection with a total order: count descending, then key ascending.

Keys compare in code-point order (Spark compares strings by their UTF-8
bytes, which orders the same way), so ties at the cut are decided by key and
every result is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def top_k(counts: DataFrame, key: str, k: int = DEFAULT_K, cnt: str = "cnt") -> DataFrame:
    """``(rank, key, cnt)`` for the ``k`` largest counts.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    ``k`` best rows and only those meet in one task, so no full sort happens.
    The final ranking runs over at most ``k`` rows.
    """
    order = [F.desc(cnt), F.asc(key)]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, cnt)


def top_k_per_group(
    df: DataFrame, group: list[str], key: str, k: int = DEFAULT_K, cnt: str = "cnt", rank: str = "rank"
) -> DataFrame:
    """The ``k`` best rows of every group, with their 1-based ``rank``.

    A ``row_number() <= k`` filter over a window plans as a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most ``k``
    rows per group; a group holding most of the rows stays cheap.
    """
    window = Window.partitionBy(*group).orderBy(F.desc(cnt), F.asc(key))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def approx_top_k(df: DataFrame, key: str, k: int = DEFAULT_K, tracked: int = 10_000) -> DataFrame:
    """``(rank, key, cnt)``: the ``k`` keys with the largest estimated counts, for very many distinct keys.

    Each task keeps a sketch of at most ``tracked`` keys and only the sketches
    meet. An estimate is off by less than ``4 / tracked`` of all rows. More
    than ``k`` items are asked for, so that ties at the cut go by key.
    """
    items = df.agg(F.expr(f"approx_top_k(`{key}`, {min(tracked, 10 * k)}, {tracked})").alias("items"))
    return top_k(items.select(F.inline("items")).select(F.col("item").alias(key), F.col("count").alias("cnt")), key, k)
