"""Mixing sources to target weights: each source gives the words of its target, in a random but repeatable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import materialize, tidy

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Add each source's ``target`` to ``(source, source_size)``.

    Sources take the weights in turn, in code-point order with null last, and
    share ``share`` times the size of all. No target exceeds ``most`` times
    its source's size; what that leaves over goes to the others by weight.
    The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limited = sizes.withColumn("weight", weight).withColumn("limit", (most * F.col("source_size")).cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = limited.withColumn("level", (share * F.sum("source_size").over(everywhere) - full) / open_weight)
    # The sources before the first whose limit holds the level are full; later levels are lower than that one's.
    level = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everywhere))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


@tidy
def source_cuts(sized: DataFrame, **how) -> DataFrame:
    """Per source of ``(source, size, key)``: size, target, whole passes, and the key up to which one more pass goes.

    Keys are hashes, so their order is random. Each source's keys are cut into
    ranges, whose sizes give distributed prefix sums; only the range that holds
    the end of the budget is summed row by row. The cut lies where the words
    taken come nearest to the target. The result is a written table of one row
    per source, so that a join with it can split the rows of a large source.
    """
    sized = materialize(sized, "sizes")
    ranges = sized.groupBy("source", F.shiftright("key", 64 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), **how)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    t, r = targets.alias("t"), ranges.withColumn("before", before).alias("r")
    joined = t.join(r, F.col("t.source").eqNullSafe(F.col("r.source"))).where("before <= rest and rest < before + size")
    last = joined.select("t.source", "range", "before", "rest").alias("l")
    rows = sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS)).alias("s")
    rows = rows.join(last, F.col("s.source").eqNullSafe(F.col("l.source")) & (F.col("s.range") == F.col("l.range")))
    rows = rows.groupBy("s.source", "s.range", "before", "rest", "key").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    ends = rows.withColumn("middle", F.col("before") + upto - F.col("size") / 2)
    ends = ends.groupBy("source", "range").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("last_key")).alias("e")
    return t.join(ends, F.col("t.source").eqNullSafe(F.col("e.source")), "left").select("t.*", F.col("e.range").alias("last_range"), "last_key")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **how) -> DataFrame:
    """The rows of ``docs`` as ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix holds the document, 0 if not at all: the
    passes over its whole source, and one more for those whose hash lies
    before the cut. Documents are never split, so a source misses its target
    by half a document at most. Null texts have size 0, a null source is a
    source like others, and rows that repeat both id and text go together.
    """
    sized = docs.select(
        F.struct("*").alias("doc"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, text_column).alias("key"),
    )
    cuts = source_cuts(sized.select("source", "size", "key"), **how).withColumnRenamed("source", "of_source")
    joined = sized.join(cuts, F.col("source").eqNullSafe(F.col("of_source")), "left")
    range_of = F.shiftright("key", 64 - RANGE_BITS)
    more = (range_of < F.col("last_range")) | ((range_of == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    copies = F.col("passes") + F.when(more, 1).otherwise(0)
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix holds it."""
    mixed = mix_sources(docs, **how).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")
