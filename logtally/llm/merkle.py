"""A Merkle manifest of a table: one digest that stands for all rows, and for each row a proof that it is among them.

The rows of a group are the leaves of a tree, in the order of their key. As
long as a level has several nodes, each run of ``arity`` of them becomes one
node of the next, also a shorter run at the end. What remains is the group's
subroot; the subroots, in the order of their groups, are the leaves of a last
tree, whose root is the table's. The digest of a node is that of its
children's digests as hexadecimal text.

Trees grow by appending. Each open subtree holds the proofs of its leaves so
far, and when its siblings are complete they extend them. Tasks append the
leaves of aligned blocks of ``arity ** HEIGHT`` leaves; the roots of the blocks
are then appended in the same way, until a group has one node left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from logtally.session import materialize

BLOCK_LEAVES = 8192
SIBLINGS = StructType([StructField("before", StringType()), StructField("after", StringType())])
PROOF = ArrayType(SIBLINGS)


def digest_of(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A tree that grows leaf by leaf and keeps the proof of every leaf up to date.

    ``waiting[h]`` has the subtrees of height ``h`` that wait for siblings, each
    as its digest and the proofs of its leaves. A proof lists, from the leaf
    up, the digests before and after the node among its siblings.
    """

    def __init__(self, arity: int) -> None:
        self.arity = arity
        self.waiting: list[list[tuple[str, list[list]]]] = []

    def append(self, digest: str) -> list[tuple[str, str]]:
        """Add a leaf; the returned proof grows with the tree."""
        proof: list[tuple[str, str]] = []
        self._place(0, digest, [proof])
        return proof

    def _place(self, height: int, digest: str, proofs: list[list]) -> None:
        if height == len(self.waiting):
            self.waiting.append([])
        self.waiting[height].append((digest, proofs))
        if len(self.waiting[height]) == self.arity:
            self._join(height)

    def _join(self, height: int) -> None:
        run, self.waiting[height] = self.waiting[height], []
        digests = [digest for digest, _ in run]
        for k, (_, proofs) in enumerate(run):
            siblings = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for proof in proofs:
                proof.append(siblings)
        self._place(height + 1, digest_of(digests), [p for _, proofs in run for p in proofs])

    def close(self, least_height: int = 0) -> str:
        """Join the incomplete runs, up to ``least_height`` and until one node is left; returns its digest."""
        height = 0
        while height < least_height or len(self.waiting[height]) != 1 or any(self.waiting[height + 1 :]):
            if self.waiting[height]:
                self._join(height)
            height += 1
        return self.waiting[height][0][0]


def _grow_block(arity: int, height: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        tree = GrowingTree(arity)
        proofs = [tree.append(digest) for digest in rows.column("digest").to_pylist()]
        part_of_more = rows.column("total")[0].as_py() > arity**height
        top = tree.close(height if part_of_more else 0)
        steps = pa.array([[{"before": b, "after": a} for b, a in proof] for proof in proofs], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return rows.append_column("proof", steps).append_column("top", pa.array([top] * len(proofs)))

    return run


def _grow(nodes: DataFrame, arity: int, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Append ``nodes`` (group, index, total, digest, ...) block by block until each group has one root.

    Returns a table for each round, with ``proof`` up to the top of the
    node's ``block``, and the roots ``(group, digest)``.
    """
    size, rounds = arity**height, []
    block = F.floor(F.col("index") / size)
    while True:
        schema = StructType([*nodes.schema.fields, StructField("block", LongType()), StructField("proof", PROOF), StructField("top", StringType())])
        grown = nodes.withColumn("block", block).groupBy("group", "block").applyInArrow(_grow_block(arity, height), schema)
        rounds.append(materialize(grown, "tree_blocks"))
        tops = rounds[-1].where(F.col("index") % size == 0)
        nodes = tops.select("group", F.col("block").alias("index"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"))
        if nodes.where("total > 1").isEmpty():
            return rounds, nodes.select("group", "digest")


def _with_proofs(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes of the first round with their ``proof`` up to the table's root, and the columns of ``roots`` (group, above, ...).

    Goes down from the roots, so each join is with a block, never with a whole group.
    """
    carried = [c for c in roots.columns if c not in ("group", "above")]
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for grown in reversed(rounds):
        proof = F.concat("proof", "above").alias("proof")
        joined = grown.join(above, ["group", "block"])
        above = joined.select("group", F.col("index").alias("block"), proof.alias("above"), *carried)
    return joined.select("row", proof, *carried)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``index``, the place of each leaf within its group in the order of ``key`` and ``digest``, and ``total``.

    Leaves are dealt out by ranges of that order, so a group may span many
    tasks; a leaf's place is its place in the task plus the group's leaves in
    earlier ones.
    """
    order = ["group", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    counts = placed.groupBy("group", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = F.sum("n").over(group.orderBy("task")) - F.col("n")
    counts = counts.select("group", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    return placed.join(counts, ["group", "task"]).withColumn("index", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def manifest(leaves: DataFrame, group: str, key: str, digest: str, arity: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, one row for each row of the table.

    ``digest`` is the leaf's digest as hexadecimal text (see :func:`leaf_digest`).
    Groups and keys ascend, null first; text by its UTF-8 bytes. Rows with equal
    keys are leaves of their own, in the order of their digests. ``proof`` lists
    for each level, from the leaf up to ``root``, the digests of the siblings
    before and after the node, as text one after the other. Other columns of
    ``leaves`` are carried along, so pass few and small ones.
    """
    height = 1
    while arity ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    # A struct with a null inside equals another one, so the null group needs no special care.
    rows = leaves.select(F.struct(F.col(group).alias("value")).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("row"))
    rounds, subroots = _grow(_numbered(rows), arity, height)
    tops = subroots.select(F.struct(F.lit(0).alias("value")).alias("group"), F.col("group.value").alias("key"), "digest", F.struct("group", "digest").alias("row"))
    last_rounds, root = _grow(_numbered(tops), arity, height)
    roots = _with_proofs(last_rounds, root.select("group", F.array().cast(PROOF).alias("above"), F.col("digest").alias("root")))
    roots = roots.select("row.group", F.col("row.digest").alias("subroot"), "root", F.col("proof").alias("above"))
    return _with_proofs(rounds, roots).select("row.*", "subroot", "root", "proof")


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: of each field's length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the leaf is unchanged."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: of all siblings from left to right, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
