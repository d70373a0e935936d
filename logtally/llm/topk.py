"""Exact top-k search by inner product, with a uniform threshold in three phases.

The score of a vector is the sum of its scores over groups of components; each
group has a list of such partial scores. Phase 1 gathers the best entries of
every local list; the k-th best of their full scores is a safe cutoff. Phase 2
sends the cutoffs out with the queries. An entry below an equal share of the
cutoff counts as just below it, so a vector can reach the cutoff only if some
entry reaches the share and makes up for the others; only such vectors are
collected. Phase 3 resolves their remaining scores exactly and ranks them. No
other vector's full score is ever computed.

Vectors travel in blocks, and each block of queries meets each block of
vectors once in a phase, as one matrix product for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import materialize, tidy

BLOCK = 2048
GROUPS = 4
EXACT_DOUBLE = 2**53


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector has components, all of them finite."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(good & (F.size("vector") > 0))


def _blocks(scale: float, with_cutoff: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            flat = np.floor(batch.column("vector").flatten().to_numpy() * scale).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(lengths)])
            ids = batch.column("id").to_numpy()
            cutoffs = batch.column("cutoff").fill_null(np.iinfo(np.int64).min).to_numpy() if with_cutoff else np.zeros(len(ids), np.int64)
            for dim in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dim)
                for at in range(0, len(rows), BLOCK):
                    part = rows[at : at + BLOCK]
                    grid = flat[begin[part][:, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_pydict({"dim": [dim], "ids": [ids[part].tobytes()], "grid": [grid.tobytes()], "cutoffs": [cutoffs[part].tobytes()]})

    return run


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Integer scores by group; in doubles where those are exact, which is faster."""
    exact = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1] < EXACT_DOUBLE
    if exact:
        queries, rows = queries.astype(float), rows.astype(float)
    cuts = np.array_split(np.arange(rows.shape[1]), GROUPS)
    return [(queries[:, c] @ rows[:, c].T).astype(np.int64) for c in cuts if len(c)]


def best_entries(parts: list[np.ndarray], own: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: marks the ``k`` best entries of each query in each list, but for the query's own row."""
    wanted = np.zeros(own.shape, bool)
    for part in parts:
        part = np.where(own, np.iinfo(np.int64).min, part)
        best = np.argpartition(~part, min(k, own.shape[1]) - 1, axis=1)[:, :k]  # ~x falls as x grows, without overflow
        np.put_along_axis(wanted, best, True, axis=1)
    return wanted & ~own


def sufficient_entries(parts: list[np.ndarray], own: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: marks the vectors that can still reach the query's cutoff when entries below its share are not looked at."""
    # Scores are whole numbers, so a share is rounded up. The lowest cutoff, which stands for none, has no negative in 64 bits.
    share = (cutoffs // len(parts) + (cutoffs % len(parts) > 0))[:, None]
    most = np.zeros(own.shape, np.int64)
    for part in parts:
        most += np.maximum(part, share - 1)
    return (most >= cutoffs[:, None]) & ~own


def _scan(k: int, collect: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, q_ids, q_grid, cutoffs, ids, grid = (batch.column(c)[row].as_py() for c in ("dim", "q_ids", "q_grid", "q_cutoffs", "ids", "grid"))
                q_ids, ids, cutoffs = (np.frombuffer(x, np.int64) for x in (q_ids, ids, cutoffs))
                parts = _partial_scores(np.frombuffer(q_grid, np.int64).reshape(-1, dim), np.frombuffer(grid, np.int64).reshape(-1, dim))
                own = q_ids[:, None] == ids[None, :]
                q, v = np.nonzero(sufficient_entries(parts, own, cutoffs) if collect else best_entries(parts, own, k))
                score = sum(part[q, v] for part in parts)
                reached = score >= cutoffs[q] if collect else np.ones(len(q), bool)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[q[reached]]), pa.array(ids[v[reached]]), pa.array(score[reached])], ["query_id", "id", "score"])

    return run


@tidy
def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best vectors of each query, ties to the smaller id.

    Ids are whole numbers of any size up to 64 bits. A component counts as ``floor(scale * x)``; scores are integers and must
    fit into 64 bits. Vectors that are null or empty or hold a null or
    non-finite component take no part, nor do null ids. Only vectors of the query's length are
    compared, and never those with the query's own id. Copies of a candidate
    row count separately; of query rows with one id, one is answered.
    """
    whole = F.col("id").cast("long")
    rows = finite_vectors(vectors, id_column, vector_column).where("id is not null").withColumn("id", whole)
    asked = finite_vectors(queries, id_column, vector_column).where("id is not null").withColumn("id", whole).groupBy("id").agg(F.min("vector").alias("vector"))
    schema = "dim long, ids binary, grid binary, cutoffs binary"
    blocks = materialize(rows.mapInArrow(_blocks(scale, False), schema), "vector_blocks").select("dim", "ids", "grid")
    slots = blocks.count()
    blocks = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(max(1, slots))))

    def meet(asked: DataFrame, collect: bool) -> DataFrame:
        q = asked.mapInArrow(_blocks(scale, collect), schema)
        q = q.select("dim", F.col("ids").alias("q_ids"), F.col("grid").alias("q_grid"), F.col("cutoffs").alias("q_cutoffs"))
        used = blocks.select("dim", "slot").distinct()
        pairs = q.join(used, "dim").join(blocks, ["dim", "slot"])
        return pairs.mapInArrow(_scan(k, collect), "query_id long, id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    cutoffs = ranked(meet(asked, False)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    asked = materialize(asked.join(cutoffs, "id", "left"), "queries")
    return ranked(meet(asked, True)).select("query_id", "rank", "id", "score")
