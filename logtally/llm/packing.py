"""Packing tokenized documents into training sequences of a fixed length, with as little waste as possible.

Only the number of pieces of each length decides how sequences are filled, so
the plan is made from that histogram, which has at most one row per length.
Longest first, a length takes single pieces, pairs and triples that fill its
gap exactly, as many at once as there are; best fit packs what is left over.
Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tokens import part_tokenizer
from logtally.llm.words import pieces as byte_slices
from logtally.session import materialize

END_OF_TEXT = 0
ROWS_PER_SLOT = 200_000


def _tokenize(path: str, length: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(path)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                row, piece, start, size, crc, ids = [], [], [], [], [], []
                for i, coded in enumerate(tokenizer.encode(part.column("text"))):
                    coded = np.append(coded, np.array([END_OF_TEXT], "<u4"))
                    head = len(coded) % length or length
                    for k, begin in enumerate([0, *range(head, len(coded), length)]):
                        one = coded[begin : head + k * length]
                        row.append(i), piece.append(k), start.append(begin), size.append(len(one)), crc.append(zlib.crc32(one.tobytes()))
                        if keep_ids:
                            ids.append(one.astype(np.int32))
                columns = [part.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of ``length`` if longer; the first piece may be shorter.

    Null texts count as empty and give one piece, the end id. Every row of
    ``docs`` is tokenized, also those that repeat an id.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return texts.mapInArrow(_tokenize(tokenizer_file, length, keep_ids), schema)


def packing_plan(counts: dict[int, int], length: int) -> list[tuple[list[int], int]]:
    """Sequences as ``(lengths of the pieces, how many such sequences)``; together they use every piece once."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []

    def use(sizes: list[int]) -> None:
        parts, each = np.unique(sizes, return_counts=True)
        times = int((left[parts] // each).min())
        left[parts] -= times * each
        plan.append((sizes, times))

    for size in range(length, 0, -1):
        while left[size] and (filling := _exact_complement(left, size, length - size)) is not None:
            use([size, *filling])
    while (sizes := np.flatnonzero(left)).size:
        chosen = [int(sizes[-1])]
        gap = length - chosen[0]
        left[chosen[0]] -= 1
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        np.add.at(left, chosen, 1)
        use(chosen)
    return plan


def _exact_complement(left: np.ndarray, size: int, gap: int) -> list[int] | None:
    """One, two or three of the lengths left that fill ``gap`` exactly beside one piece of ``size``."""
    if gap == 0:
        return []
    free = left[: gap + 1].copy()
    if size <= gap:
        free[size] -= 1
    if free[gap] > 0:
        return [gap]

    def pair(total: int) -> list[int] | None:
        low = np.arange(1, total // 2 + 1)
        good = (free[low] > 0) & (free[total - low] > (low * 2 == total))
        at = np.flatnonzero(good)
        return [total - int(low[at[0]]), int(low[at[0]])] if at.size else None

    if gap > 1 and (found := pair(gap)):
        return found
    for third in np.flatnonzero(free[: max(0, gap - 1)] > 0)[::-1].tolist():
        if third * 3 < gap:
            break
        free[third] -= 1
        found = pair(gap - third)
        free[third] += 1
        if found:
            return [third, *found]
    return None


def _places(plan: list[tuple[list[int], int]], length: int) -> np.ndarray:
    """Where the pieces of a length go, by rank: rows of length, first rank, first sequence, offset, pieces per sequence."""
    taken = np.zeros(length + 1, np.int64)
    rows, sequence = [], 0
    for sizes, times in plan:
        offset = 0
        for size, each in zip(*np.unique(sizes, return_counts=True), strict=True):
            rows.append((size, taken[size], sequence, offset, each))
            taken[size] += times * each
            offset += size * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of_length = np.searchsorted(places[:, 0], np.arange(places[:, 0].max(initial=0) + 2))
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(size), np.int64)
            for one in np.unique(size).tolist():
                rows = slice(first_of_length[one], first_of_length[one + 1])
                mine = size == one
                at[mine] = rows.start + np.searchsorted(places[rows, 1], rank[mine], "right") - 1
            _, begin, sequence, offset, each = places[at].T
            table = batch.drop_columns(["rank"])
            table = table.append_column("sequence_id", pa.array(sequence + (rank - begin) // each))
            yield table.append_column("offset", pa.array(offset + (rank - begin) % each * size))

    return run


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(id, piece, length, ids_crc32, ...)`` of at most ``length``.

    ``pieces`` is read several times, so pass a written table. Ranks within a
    length come from counts by slot, a hash of the piece, so that a length
    which very many pieces share is spread over many tasks.
    """
    slots = 1 + pieces.count() // ROWS_PER_SLOT
    spread = pieces.withColumn("slot", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(slots)))
    counts = materialize(spread.groupBy("length", "slot").agg(F.count("*").alias("n")), "piece_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(packing_plan(histogram, length), length)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")
    spread = spread.join(counts.select("length", "slot", earlier.alias("earlier")), ["length", "slot"])
    within = F.row_number().over(Window.partitionBy("length", "slot").orderBy("id", "piece", "ids_crc32"))
    ranked = spread.withColumn("rank", F.col("earlier") + within - 1).select(*pieces.columns, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return ranked.mapInArrow(_place(places), schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, **columns) -> DataFrame:
    """Tokenize, cut and pack all documents: one row per piece with its place in a sequence.

    ``id`` names the document, ``start`` the ids before the piece, ``offset``
    its place in the sequence ``sequence_id``; offsets have no gaps.
    """
    return pack(materialize(token_pieces(docs, tokenizer_file, length, **columns), "token_pieces"), length)
