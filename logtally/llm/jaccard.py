"""Documents whose word shingles overlap: an exact Jaccard join on partition signatures.

The features (hashes of five-word shingles) are dealt into partitions, whose
number depends on a band of set sizes. Two sets of similarity t or more differ
in at most ``k = n (1 - t) / t`` features, ``n`` being the smaller size, so all
but ``k`` partitions have the same content in both. One signature names the
content of one partition; of all of them a set sends the first ``k + 1`` in an
order that depends on content alone (most features first, empty partitions
last). Two similar sets therefore always share a signature, while signatures
of few features, which common passages would share, are mostly not sent.

Documents that share a signature are compared with the most typical of their group
first; only groups that this leaves unconnected are compared further. So a
group of thousands of near copies costs a comparison each, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.links import connected_components
from logtally.llm.runs import key_runs
from logtally.llm.tokens import forget_tokenizers
from logtally.llm.words import mix, pieces, shingle_sets, split_words
from logtally.session import materialize, tidy

SPARE_PARTITIONS = 1.3
SMALL_GROUP = 32
TILE = 1024
_PART = np.uint64(0xD6E8FEB86659FD93)


def allowed_difference(n: int, percent: int) -> int:
    """The most features by which a set of ``n`` and another one may differ and still be similar."""
    return n * (100 - percent) // percent


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set of sorted distinct 64-bit hashes; none if only an equal set can be similar."""
    n = len(features)
    k = allowed_difference(n, percent)
    if k == 0:
        return features[:0]
    out = []
    for band in {n.bit_length(), (n * 100 // percent).bit_length()}:
        parts = np.uint64(int(SPARE_PARTITIONS * (allowed_difference(2**band - 1, percent) + 1)) + 1)
        part = ((features >> np.uint64(32)) * parts) >> np.uint64(32)
        begin = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        size = np.diff(np.append(begin, n))
        named = mix(np.add.reduceat(mix(features), begin) + (part[begin] + np.uint64(band << 40)) * _PART)
        order = (np.uint64(0xFFFF) - np.minimum(size, 0xFFFF).astype(np.uint64)) << np.uint64(48) | named >> np.uint64(16)
        if len(named) > k + 1:
            named = named[np.argpartition(order, k)[: k + 1]]
        elif len(named) <= k:
            empty = np.setdiff1d(np.arange(int(parts), dtype=np.uint64), part[begin])
            named = np.concatenate([named, np.sort(mix((empty + np.uint64(band << 40)) * _PART))[: k + 1 - len(named)]])
        out.append(named)
    return np.concatenate(out)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), _signed(flat))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    ids = np.array([mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64)
    return pa.array(ids.view(np.int64), mask=np.array([not len(s) for s in sets], bool))


def _describe(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(split_words(part.column("text")), shingle)
                columns = [part.column("id"), part.column("row"), _set_ids(sets), pa.array([len(s) for s in sets], pa.int64()), _lists([signatures(s, percent) for s in sets])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "node", "n_shingles", "signatures"])

    return run


def _features(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(split_words(part.column("text")), shingle)
                yield pa.RecordBatch.from_arrays([_set_ids(sets), _lists(sets)], ["node", "features"])

    return run


def _rows(signature: np.ndarray, node: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signature), pa.array(node), pa.array(shared)], ["signature", "node", "shared"])


def _runs(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows: whether each begins a signature, and whether its signature has other rows."""
    begins = np.append(True, signature[1:] != signature[:-1])
    return begins, ~(begins & np.append(begins[1:], True))


def _meet_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures shared inside a batch, all rows; and one row of every signature to meet other batches."""
    for batch in batches:
        lists = batch.column("signatures")
        node = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
        signature = lists.flatten().to_numpy()
        if not len(node):
            continue
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        new = np.append(True, (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]))
        signature, node = signature[new], node[new]
        begins, shared = _runs(signature, node)
        yield _rows(signature[shared], node[shared], np.ones(shared.sum(), bool))
        yield _rows(signature[begins], node[begins], np.zeros(begins.sum(), bool))


def _meet_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and node, those already shared and those that share their signature with another node."""
    held = None  # the last row, whose successor is not known yet, and whether it has a predecessor
    for batch in batches:
        signature, node, shared = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        yield _rows(signature[shared], node[shared], shared[shared])
        signature, node = signature[~shared], node[~shared]
        joined = False
        if held:
            signature, node, joined = np.append(held[0], signature), np.append(held[1], node), held[2]
        if not len(node):
            continue
        new = np.append(True, (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]))
        signature, node = signature[new], node[new]
        begins, several = _runs(signature, node)
        several[0] |= joined
        last_joined = bool(several[-1])
        yield _rows(signature[:-1][several[:-1]], node[:-1][several[:-1]], several[:-1][several[:-1]])
        held = (signature[-1:], node[-1:], last_joined)
    if held and held[2]:
        yield _rows(held[0], held[1], np.ones(1, bool))


def _similar(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar, by exact comparison."""
    left = features.select(F.col("node").alias("b"), F.col("features").alias("fb"))
    right = features.select(F.col("node").alias("a"), F.col("features").alias("fa"))
    both = F.size(F.array_intersect("fa", "fb"))
    union = F.size("fa") + F.size("fb") - both
    return pairs.join(left, "b").join(right, "a").where(100 * both >= percent * union).select("a", "b")


@tidy
def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, shingle: int = 5) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``node`` (equal for equal sets) and ``component_id``.

    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct shingles of ``shingle`` words; ``component_id`` is the smallest
    id reachable by links. A document with fewer words has one shingle, the
    whole sequence; null, empty and blank texts have none and link with
    nothing (``node`` is null). Rows that repeat an id are compared as
    documents of their own; a null id never names a component unless all its
    members have none. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))  # never null, so rows without an id are fetched too
    id_type = texts.schema["id"].dataType.simpleString()
    sets = materialize(texts.mapInArrow(_describe(shingle, percent), f"id {id_type}, row long, node long, n_shingles long, signatures array<long>"), "shingle_sets")
    rows = "signature long, node long, shared boolean"
    met = sets.where("node is not null and size(signatures) > 0").select("node", "signatures").mapInArrow(_meet_in_batch, rows)
    met = met.repartition(F.when(F.col("shared"), F.col("node")).otherwise(F.col("signature"))).sortWithinPartitions("signature", "node")
    shared = materialize(met.mapInArrow(_meet_in_partition, rows).select("signature", "node"), "shared_signatures")

    named = sets.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    wanted = texts.join(named.select("row").distinct(), "row", "left_semi")
    features = wanted.mapInArrow(_features(shingle), "node long, features array<long>")
    features = materialize(features.join(named.select("node"), "node", "left_semi").dropDuplicates(["node"]), "shingle_features")

    first = materialize(_centres(shared), "centres")
    tried = materialize(shared.join(first, "signature").where("node <> a").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct(), "pairs")
    found = materialize(_similar(tried, features, percent), "similar")
    parts = connected_components(found)
    rest = _unconnected_pairs(shared, first, parts, features, percent).join(tried, ["a", "b"], "left_anti")
    known = parts.select(F.col("component").alias("a"), F.col("node").alias("b"))
    parts = connected_components(known.unionByName(_similar(rest, features, percent)))
    grouped = sets.select("id", "node", "n_shingles").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", "node", F.coalesce("component_id", "id").alias("component_id")
    )


def _centres(shared: DataFrame) -> DataFrame:
    """Per signature, the node ``a`` whose signatures are shared most: of many variants of a text, mostly the text itself."""
    sizes = shared.groupBy("signature").agg(F.count("*").alias("n"))
    shares = shared.join(sizes, "signature").groupBy("node").agg(F.sum("n").alias("shares"))
    return shared.join(shares, "node").groupBy("signature").agg(F.max_by("node", "shares").alias("a"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Documents without words are in no group and stay. Rows are told apart by
    id and text, and of rows that repeat both, one stays.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_column).alias("text")), "key", "text", **how).where("node is not null")
    found = materialize(found.groupBy("key").agg(F.first("component_id").alias("first"), F.count("*").alias("n")), "groups")
    # Written first: while these lists are small, Spark sees that and moves no text to join them.
    left_out = materialize(found.where("key <> first or n > 1").select("key"), "left_out")
    repeated = materialize(found.where("key = first and n > 1").select("key"), "repeated")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    single = rows.join(left_out, "key", "left_anti")
    several = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(several).select("doc.*")


def _unconnected_pairs(shared: DataFrame, first: DataFrame, parts: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature but no component yet, without those of the group's centre.

    Pairs of small groups are all returned. Large groups are cut into tiles;
    each task compares two tiles by sketches and returns the pairs whose
    sketches allow similarity, so the pairs of a large group are never rows.
    """
    placed = shared.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    members = placed.join(groups.select("signature", "n"), "signature").join(first, "signature").where("node <> a")
    members = materialize(members.select("signature", "node", "component", "n"), "unconnected")

    small = members.where(F.col("n") <= SMALL_GROUP).select("signature", "node", "component")
    other = small.select("signature", F.col("node").alias("b"), F.col("component").alias("other"))
    pairs = small.withColumnRenamed("node", "a").join(other, "signature").where("a < b and component <> other").select("a", "b")

    tiles = F.ceil(F.col("n") / TILE)
    large = members.where(F.col("n") > SMALL_GROUP).withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
    large = large.withColumn("facing", F.explode(F.sequence(F.lit(0), tiles - 1)))
    large = large.select("signature", F.least("tile", "facing").alias("low"), F.greatest("tile", "facing").alias("high"), "tile", "node", "component")
    sketches = features.join(large.select("node").distinct(), "node", "left_semi").mapInArrow(_sketches, "node long, size long, sketch binary")
    keys = ["signature", "low", "high"]
    large = large.join(sketches, "node").select(*keys, "tile", "node", "component", "size", "sketch").repartition(*keys).sortWithinPartitions(*keys)
    return pairs.unionByName(large.mapInArrow(_compare_tiles(percent), "a long, b long")).distinct()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A byte for each of about as many hash ranges as the set has features: the sum of those in it."""
    for batch in batches:
        sketches, sizes = [], []
        for features in batch.column("features"):
            features = features.values.to_numpy().view(np.uint64)
            bits = max(3, len(features).bit_length())
            sums = np.bincount((features >> np.uint64(64 - bits)).astype(np.int64), (features & np.uint64(255)).astype(float), 1 << bits)
            sketches.append((sums.astype(np.int64) & 255).astype(np.uint8).tobytes())
            sizes.append(len(features))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["node", "size", "sketch"])


def _compare_tiles(percent: int):
    def compare(rows: pa.Table) -> pa.RecordBatch:
        node, component, size, tile = (rows.column(c).to_numpy() for c in ("node", "component", "size", "tile"))
        sketches = [np.frombuffer(x, np.uint8) for x in rows.column("sketch").to_pylist()]
        length = min(map(len, sketches))
        grid = np.stack([x.reshape(length, -1).sum(1, dtype=np.uint8) for x in sketches])
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        facing = np.flatnonzero(tile == high)
        a, b = [], []
        for i in np.flatnonzero(tile == low).tolist():
            differ = (grid[facing] != grid[i]).sum(1) if low != high else (grid[i + 1 :] != grid[i]).sum(1)
            there = facing if low != high else np.arange(i + 1, len(node))
            near = there[(differ * (100 + percent) <= (size[there] + size[i]) * (100 - percent)) & (component[there] != component[i])]
            a.append(np.full(len(near), node[i]))
            b.append(node[near])
        a, b = np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]])
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, 3):
            yield compare(rows)

    return run
