"""Groups of linked items: connected components by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import materialize, tidy


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``; component is the smallest node reachable.

    Each pass hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones, so paths shorten by a constant factor and a node
    with very many neighbours costs one row for each. Passes are written to
    the checkpoint folder, which cuts the lineage, until every component is a
    star around its smallest node. Null ends and self-links are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        roots = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        large = both.where("v > u").join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        large = materialize(large.distinct(), "links")
        roots = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        links = materialize(small.unionByName(roots.withColumnRenamed("root", "v")).where("u <> v").distinct(), "links")
    tops = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``u`` has one link, to a ``v`` that has none to a smaller node."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").agg(F.count("*")).first()[0] == 0
