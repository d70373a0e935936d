"""Which tokens of two tokenizers belong together in the same texts, and how often each pair does in a corpus.

The ends of both tokenizers' tokens are counted in bytes from the start of the
text. Where both have an end, a group of tokens ends, and its last two tokens
are linked. Texts are cut before words, where both tokenizers always have an
end, so each distinct part is aligned once and remembered.

How often a pair of ids is linked is counted over all texts. Tasks collect the
distinct pairs of a block of texts, so what is counted and sent back grows with
the distinct pairs and not with the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tokens import Memory, distinct_parts, gather
from logtally.llm.words import pieces, text_bytes
from logtally.session import materialize

BLOCK_BYTES = 32 << 20
PAIR = 1 << 32  # a pair of ids is one number: the first tokenizer's id * PAIR + the second's
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def aligned_ends(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """The tokens of both up to each common end, as ``(number of a, number of b)``; ends ascend."""
    upto_a = {end: n for n, end in enumerate(ends_a, 1)}
    upto_b = {end: n for n, end in enumerate(ends_b, 1)}
    return [(upto_a[end], upto_b[end]) for end in sorted(upto_a.keys() & upto_b.keys())]


def token_groups(ids_a: list[int], ids_b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> list[tuple[list[int], list[int]]]:
    """Cut the ids of one text at the common ends of their ``bytes``."""
    cuts = aligned_ends(list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b))))
    return [(ids_a[a:c], ids_b[b:d]) for (a, b), (c, d) in zip([(0, 0), *cuts], cuts)]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the letters from 256 on for the other bytes in order.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = sorted(set(range(256)) - set(seen))
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(unseen)}


class Aligner:
    """Aligns a byte-level tokenizer (a) and a SentencePiece one (b), which puts a space before the text."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        letters = byte_letters()
        self.bytes_a = {i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items() if set(token) <= letters.keys()}
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.memory = Memory(lambda found: 0 if found is None else 200 + len(found[0]) + len(found[1]))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, parts: list[str]) -> list[tuple]:
        """For each part, which begins with a space: its groups as text, its links, how many tokens a and b have; None if a token's bytes differ."""
        return self.memory.look_up(parts, self._search)

    def _search(self, parts: list[str]) -> list[tuple | None]:
        coded_a = self.a.encode_batch_fast(parts, add_special_tokens=False)
        coded_b = self.b.encode([p[1:] for p in parts], num_threads=1)
        return [self._align(part, a.ids, ids_b) for part, a, ids_b in zip(parts, coded_a, coded_b, strict=True)]

    def _align(self, part: str, ids_a: list[int], ids_b: list[int]) -> tuple | None:
        bytes_a, bytes_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == part.encode():
            return None
        groups = token_groups(ids_a, ids_b, bytes_a, bytes_b)
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        return text.encode(), np.array([a[-1] * PAIR + b[-1] for a, b in groups], np.int64).tobytes(), len(ids_a), len(ids_b)


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each Python worker, which runs many tasks."""
    return Aligner(byte_file, piece_file)


_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text that is not empty after a space: all bytes, where each text begins, and where parts do.

    A part begins at each text and at each single space between a character and a word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    empty, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-2] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & _BEGINS_WORD[data[2:]]
    begins[offsets[1:] - 1] = False  # a text's last space has no word after it
    begins[offsets] = True
    return data, offsets, np.flatnonzero(begins[:-1])


def _align_texts(aligner: Aligner, texts: pa.Array, keep_groups: bool) -> tuple[dict[str, list], np.ndarray]:
    """Columns for each text, and the links of all texts."""
    data, offsets, begins = _spaced(texts)
    parts, part = distinct_parts(data, begins) if len(begins) else ([], np.zeros(0, np.int64))
    found = aligner.align(parts)
    sound = np.array([f is not None for f in found], bool)
    found = [f or (b"", b"", 0, 0) for f in found]
    first = np.searchsorted(begins, offsets)  # the first part of each text
    failed = np.append(0, np.cumsum(~sound[part]))
    whole = (np.diff(failed[first]) == 0) & (np.diff(first) > 0)

    def total(values: list[int]) -> np.ndarray:
        sums = np.append(0, np.cumsum(np.array(values, np.int64)[part]))
        return np.where(whole, np.diff(sums[first]), 0)

    texts_of_groups = [f[0] for f in found]
    groups = [b";".join([texts_of_groups[p] for p in part[a:b].tolist()]) if good else b"" for a, b, good in zip(first[:-1].tolist(), first[1:].tolist(), whole.tolist(), strict=True)]
    links, ends = gather([f[1] for f in found], part, "<i8")
    ends = np.append(0, ends)[first]
    n_links = np.where(whole, np.diff(ends), 0)
    links = links[np.repeat(whole, np.diff(ends))]
    columns = {"n_a": total([f[2] for f in found]), "n_b": total([f[3] for f in found]), "n_groups": n_links, "n_links": n_links}
    columns["groups_sha256"] = [sha256(g).hexdigest() if g else "" for g in groups]
    if keep_groups:
        columns["groups"] = [g.decode() for g in groups]
    return columns, links


def _align_blocks(byte_file: str, piece_file: str, keep_groups: bool, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        held, size = [], 0
        links: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # distinct pairs, each link's number among them, how often each occurs

        def flush() -> Iterator[pa.RecordBatch]:
            """The rows held; the first also has the block's distinct pairs, to which all rows' links refer by number."""
            pairs, number = np.unique(np.concatenate([p for p, _, _ in links]), return_inverse=True)
            times, at = np.zeros(len(pairs), np.int64), 0
            for own, _, n in links:
                times[number[at : at + len(own)]] += n
                at += len(own)
            at = 0
            for k, ((columns, n), (own, numbers, _)) in enumerate(zip(held, links, strict=True)):
                ends = np.append(0, np.cumsum(n)) * 4
                mine = pa.py_buffer(number[at : at + len(own)].astype("<i4")[numbers])
                columns |= {
                    "block": pa.array([block] * len(n), pa.int64()),
                    "links": pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends.astype(np.int32)), mine]),
                    "pairs": pa.array([pairs if k == i == 0 else None for i in range(len(n))], pa.list_(pa.int64())),
                    "times": pa.array([times if k == i == 0 else None for i in range(len(n))], pa.list_(pa.int64())),
                }
                at += len(own)
                yield pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for part in pieces(batch, "text"):
                columns, found = _align_texts(aligner, part.column("text"), keep_groups)
                held.append(({"id": part.column("id")} | columns, columns["n_links"]))
                own, numbers, n = np.unique(found, return_inverse=True, return_counts=True)
                links.append((own, numbers.astype("<i4"), n))
                size += part.nbytes
                if size >= block_bytes:
                    yield from flush()
                    held, links, size, block = [], [], 0, block + 1
        if held:
            yield from flush()

    return run


def sums_upto(values: np.ndarray, index: np.ndarray, ends: np.ndarray, step: int = 1 << 20) -> np.ndarray:
    """The sum of ``values[index[:end]]`` for each of the ascending ``ends``; only ``step`` values are looked up at a time."""
    out, before = np.zeros(len(ends), np.int64), 0
    for at in range(0, len(index), step):
        sums = np.cumsum(values[index[at : at + step]]) + before
        here = slice(*np.searchsorted(ends, [at, at + len(sums)], "right"))
        out[here] = sums[ends[here] - at - 1]
        before = sums[-1]
    return out


def _weigh_links(key: tuple, rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the corpus counts of each row's links; ``pairs`` has those of the block, by number."""
    count, best = np.zeros((2, pairs.num_rows + 1), np.int64)
    place = pairs.column("number").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("is_best").to_numpy()
    _, places, data = rows.column("links").combine_chunks().cast(pa.large_binary()).buffers()
    places = np.frombuffer(places, np.int64)
    number = np.frombuffer(data, "<i4")[places[0] // 4 : places[rows.num_rows] // 4] if data else np.zeros(0, "<i4")
    ends = np.append(0, np.cumsum(rows.column("n_links").to_numpy()))
    out = rows.drop_columns(["links", "block"])
    for name, values in (("n_best", best), ("count_sum", count)):
        out = out.append_column(name, pa.array(np.diff(sums_upto(values, number, ends))))
    return out


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text", keep_groups: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a SentencePiece one (b) in every text.

    Returns for each row ``id``; ``n_a`` and ``n_b`` tokens; ``n_groups``;
    ``n_links``; ``groups_sha256``, the digest of the groups as text, such as
    ``a1,a2|b1;a3|b2,b3``; ``n_best``, the links whose pair is the most frequent
    of its b id in the corpus, ties included; and ``count_sum``, the corpus
    counts of all its links. With ``keep_groups`` also that text as ``groups``.
    Null and empty texts, and those whose tokens don't spell the text (as with
    the character U+2581), have no tokens: zeros and empty text. Rows that
    repeat an id are counted each. A task holds the links of ``block_bytes`` of
    text at a time, or of one longer text.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string" + ", groups string" * keep_groups
    aligned = texts.mapInArrow(_align_blocks(byte_file, piece_file, keep_groups, block_bytes), f"{columns}, block long, links binary, pairs array<long>, times array<long>")
    aligned = materialize(aligned, "aligned_texts")

    blocks = aligned.where("pairs is not null")
    counts = blocks.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("count"))
    # At most one row for each id of the first tokenizer meets in such a group.
    most = F.max("count").over(Window.partitionBy(F.col("pairs") % PAIR))
    counts = counts.withColumn("is_best", (F.col("count") == most).cast("long"))
    asked = blocks.select(F.col("block").alias("asked_by"), F.posexplode("pairs").alias("number", "pairs"))
    told = asked.join(counts, "pairs").select("asked_by", "number", "count", "is_best")
    rows = aligned.drop("pairs", "times")
    return rows.groupBy("block").cogroup(told.groupBy("asked_by")).applyInArrow(_weigh_links, f"{columns}, n_best long, count_sum long")
