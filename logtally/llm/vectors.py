"""Near-duplicate embeddings, by a pigeonhole join over subspaces.

Vectors are scaled to length one and rotated, which spreads their difference
over all components, and their components are cut into subspaces. If two
vectors are within the squared distance that the cosine allows, then in some
subspace they are within its share of it. The union of the candidates of all
subspaces is checked exactly.

Vectors of one label travel in tiles. Each tile meets each other tile of its
label once, straight from the written table: nothing is shuffled for it, so
disk space grows with the vectors and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.links import connected_components
from logtally.llm.runs import key_runs
from logtally.llm.topk import finite_vectors
from logtally.session import materialize, tidy

SUBSPACES = 2
TILE = 4096
STRIP = 256  # so many vectors of a tile are compared with WIDTH others at once, which fits a processor's cache
WIDTH = 1024
PAIRS = 200_000
SLACK = 1e-4  # for rounding in single precision, on squared distances
_TILE_COLUMNS = {"label": "long", "length": "long", "first": "long", "alone": "boolean", "nodes": "binary", "copies": "binary", "vectors": "binary"}


def rotation(length: int) -> np.ndarray:
    """A fixed random rotation of vectors of this length."""
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def subspace_factors(unit: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each subspace two matrices; the first of some vectors times the second of others is not negative where they are within its share."""
    turned, factors = unit @ rotation(unit.shape[1]), []
    for part in np.array_split(turned, min(SUBSPACES, turned.shape[1]), axis=1):
        share = 2 * (1 - cosine) * part.shape[1] / turned.shape[1] + SLACK
        size, one = (part**2).sum(1, keepdims=True), np.ones((len(part), 1))
        factors.append((np.hstack([part, (share - size) / 2, one]).astype(np.float32), np.hstack([part, one, -size / 2]).astype(np.float32).T.copy()))
    return factors


def _tiles(kind: type):
    """Rows sorted by label and length as tiles; a tile is alone if it surely holds all vectors of its label and length."""

    def pack(rows: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(rows), TILE):
            part = rows.slice(at, TILE)
            label, length, node, copies = (part.column(c).to_numpy() for c in ("label", "length", "node", "copies"))
            flat = part.column("vector").combine_chunks().flatten().to_numpy().astype(kind)
            values = label[:1], length[:1], node[:1], [whole and len(rows) <= TILE], [node.tobytes()], [copies.tobytes()], [flat.tobytes()]
            yield pa.RecordBatch.from_pydict(dict(zip(_TILE_COLUMNS, values, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, whole = None, False  # the first and the last run may go on in other partitions
        for rows in key_runs(batches, 2):
            if held is not None:
                yield from pack(held, whole)
                whole = True
            held = rows
        if held is not None:
            yield from pack(held, False)

    return run


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest item that each of ``n`` items reaches by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_pairs(x: np.ndarray, y: np.ndarray | None, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``x`` and ``y`` of vectors of length one whose cosine is reached; without ``y``, each pair within ``x`` once."""
    left = subspace_factors(x, cosine)
    right = left if y is None else subspace_factors(y, cosine)
    others = x if y is None else y
    for i in range(0, len(x), STRIP):
        for j in range(0 if y is not None else i // WIDTH * WIDTH, len(others), WIDTH):
            near = np.logical_or.reduce([a[i : i + STRIP] @ b[:, j : j + WIDTH] >= 0 for (a, _), (_, b) in zip(left, right, strict=True)])
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if len(rows):
                good = near[np.ix_(rows, columns)] & (x[i + rows] @ others[j + columns].T >= cosine)
                a, b = np.nonzero(good)
                a, b = i + rows[a], j + columns[b]
                yield (a, b) if y is not None else (a[a < b], b[a < b])


def _compare(cosine: float, kind: type):
    def read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node, copies = (np.frombuffer(row[side + c], np.int64) for c in ("nodes", "copies"))
        vectors = np.frombuffer(row[side + "vectors"], kind).reshape(len(node), -1).astype(float)
        return node, copies, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def links(row: dict) -> pa.RecordBatch:
        node, copies, x = read(row, "a_")
        y, shift = None, 0
        if row["b_nodes"] is not None:
            others, more, y = read(row, "b_")
            node, copies, shift = np.append(node, others), np.append(copies, more), len(node)
        root, count, held, size = np.arange(len(node)), np.zeros(len(node)), [], 0
        for a, b in linked_pairs(x, y, cosine):
            b = b + shift
            count += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            fresh = root[a] != root[b]
            held.append((a[fresh], b[fresh]))
            size += len(held[-1][0])
            if size > PAIRS:
                root, held, size = _joined(root, held), [], 0
        root, used = _joined(root, held), np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(node[used]), pa.array(node[root[used]]), pa.array(count[used].astype(np.int64))], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield links(batch.slice(i, 1).to_pylist()[0])

    return run


def _joined(root: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    a, b = (np.concatenate(x) for x in zip((np.arange(len(root)), root), *links, strict=True))
    return local_roots(a, b, len(root))


@tidy
def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Per row: its id, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id reachable by links).

    Two rows link when their labels are equal and the cosine of their vectors
    reaches ``cosine``. Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, nor do rows with a null label or
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    plain = F.col("vector").cast("array<double>")
    node = F.xxhash64(F.col("label").cast("string"), plain)
    good = finite_vectors(vectors.where(F.col(label_column).isNotNull()).select(F.struct(id_column, label_column).alias("key"), vector_column), "key", vector_column)
    good = good.where(F.exists("vector", lambda x: x != 0)).select(F.col(f"id.{id_column}").alias("id"), F.col(f"id.{label_column}").alias("label"), "vector")
    single = vectors.schema[vector_column].dataType.elementType.typeName() == "float"
    kind, stored = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    classes = good.groupBy(F.xxhash64("label").alias("label"), node.alias("node")).agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first(F.col("vector").cast(stored)).alias("vector"))
    classes = materialize(classes, "vector_classes")

    order = ["label", "length", "node"]
    dealt = classes.select("label", F.size("vector").cast("long").alias("length"), "node", "copies", "vector").repartitionByRange(*order).sortWithinPartitions(*order)
    tiles = materialize(dealt.mapInArrow(_tiles(kind), ", ".join(f"{c} {t}" for c, t in _TILE_COLUMNS.items())), "vector_tiles")
    data = ["nodes", "copies", "vectors"]
    within = tiles.select(*(F.col(c).alias(f"a_{c}") for c in data), *(F.lit(None).cast("binary").alias(f"b_{c}") for c in data))
    a, b = (tiles.where(~F.col("alone")).select(*(F.col(c).alias(f"{side}_{c}") for c in _TILE_COLUMNS)) for side in "ab")
    met = a.hint("shuffle_replicate_nl").join(b, (F.col("a_label") == F.col("b_label")) & (F.col("a_length") == F.col("b_length")) & (F.col("a_first") < F.col("b_first")))
    pairs = within.unionByName(met.select(within.columns))
    found = materialize(pairs.mapInArrow(_compare(cosine, kind), "a long, b long, links long"), "vector_links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b"))
    known = classes.select("node", "copies", "id").join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("id").alias("component_id"))
    known = known.join(smallest, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    asked = rows.select("id", F.when(F.col("label").isNotNull(), node).alias("node"))
    out = asked.join(known, "node", "left")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
