"""Token ids of a corpus in binary files: about two bytes an id, and readable from any block on.

Ids are stored in blocks by patched frame of reference. A block holds its
smallest id, the differences to it in a fixed number of bits, and a list of
exceptions. The width is the one that a given share of the differences fits
in; of the others the low bits stay in place and the list has the rest.

A file is: the magic, the blocks, the documents as an Arrow stream of ``id``
and ``n_tokens``, where each block starts as 64-bit integers, and a trailer
with the places of the two tables, the number of ids and the magic again.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.ranges import file_ranges
from logtally.llm.tokens import part_tokenizer
from logtally.llm.words import pieces
from logtally.session import materialize, run_folder

MAGIC = b"TOKENID1"
TRAILER = struct.Struct("<QQQ8s")
HEAD = struct.Struct("<IHB")  # smallest id, number of exceptions, bits
BLOCK = 4096  # ids in a block
LANES = 32  # ids that share their words with the same bits
SHARE_IN_PLACE = 0.95


def encode_block(ids: np.ndarray, share: float = SHARE_IN_PLACE) -> bytes:
    """Up to ``BLOCK`` 32-bit ids as bytes; ``share`` of them fit in the chosen width."""
    base = ids.min()
    values = np.zeros(BLOCK, np.uint32)
    values[: len(ids)] = ids - base
    rank = min(int(share * len(ids)), len(ids) - 1)
    width = int(np.partition(values[: len(ids)], rank)[rank]).bit_length()
    high = values >> width if width < 32 else np.zeros_like(values)
    places = np.flatnonzero(high)
    head = HEAD.pack(base, len(places), width)
    return b"".join([head, _pack(values, width).tobytes(), places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes()])


def decode_block(data: bytes) -> np.ndarray:
    """The ``BLOCK`` ids of a block; those after the last one written equal the smallest."""
    base, exceptions, width = HEAD.unpack_from(data)
    at = HEAD.size + BLOCK // 8 * width
    values = _unpack(np.frombuffer(data, "<u4", BLOCK // 32 * width, HEAD.size), width)
    places = np.frombuffer(data, "<u2", exceptions, at)
    values[places] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << width
    return values + np.uint32(base)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value; lane i of all words begins at bit ``i * width``."""
    words = np.zeros((width, BLOCK // LANES), "<u4")
    low = (values & np.uint32((1 << width) - 1)).reshape(LANES, -1)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 32)
        words[word] |= low[lane] << shift
        if shift + width > 32:
            words[word + 1] |= low[lane] >> (32 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(width, BLOCK // LANES)
    values = np.zeros((LANES, BLOCK // LANES), np.uint32)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 32)
        values[lane] = words[word] >> shift
        if shift + width > 32:
            values[lane] |= words[word + 1] << (32 - shift)
    return (values & np.uint32((1 << width) - 1)).reshape(-1)


class TokenFileWriter:
    """Writes the ids of one document after another to an open stream."""

    def __init__(self, out: pa.NativeFile, share: float = SHARE_IN_PLACE) -> None:
        self.out, self.share = out, share
        self.starts: list[int] = []
        self.held: list[np.ndarray] = []
        self.waiting = self.tokens = 0
        self.place = self.out.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= 64 * BLOCK:
            self._write_blocks(BLOCK)

    def _write_blocks(self, least: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        at = 0
        while len(ids) - at >= least:
            self.starts.append(self.place)
            self.place += self.out.write(encode_block(ids[at : at + BLOCK], self.share))
            at += BLOCK
        self.held, self.waiting = [ids[at:]], max(0, len(ids) - at)

    def close(self, documents: pa.Table) -> None:
        """End the file with its documents ``(id, n_tokens)``, in the order of their ids."""
        self._write_blocks(1)
        table = pa.BufferOutputStream()
        with pa.ipc.new_stream(table, documents.schema) as stream:
            stream.write_table(documents)
        index = self.place + self.out.write(table.getvalue())
        self.out.write(np.array(self.starts, "<u8").tobytes())
        self.out.write(TRAILER.pack(self.place, index, self.tokens, MAGIC))
        self.out.close()


class TokenFile:
    """Reads the documents and any range of ids of a file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, size = source, source.size()
        self.table_at, index, self.tokens, magic = TRAILER.unpack(source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC or source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file, or one that was cut off")
        self.documents = pa.ipc.open_stream(source.read_at(index - self.table_at, self.table_at)).read_all()
        self.ends = np.cumsum(self.documents.column("n_tokens").to_numpy())
        self.starts = np.append(np.frombuffer(source.read_at(size - TRAILER.size - index, index), "<u8"), self.table_at).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``; only their blocks are read."""
        if end <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        place = self.starts[first]
        data = memoryview(self.source.read_at(int(self.starts[last] - place), int(place)))
        blocks = [decode_block(data[self.starts[k] - place : self.starts[k + 1] - place]) for k in range(first, last)]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK].astype("<u4")


def _write(folder: str, tokenizer_file: str, end_id: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = part_tokenizer(tokenizer_file), np.array([end_id], np.uint32)
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        writer, ids, sizes = None, [], []
        for batch in batches:
            for part in pieces(batch, "text"):
                if writer is None and part.num_rows:
                    store.create_dir(path, recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None), share)
                for coded in tokenizer.encode(part.column("text")):
                    writer.add(coded)
                    writer.add(end)
                    sizes.append(len(coded) + 1)
                ids.append(part.column("id"))
        if writer:
            writer.close(pa.table({"id": pa.chunked_array(ids), "n_tokens": pa.array(sizes, pa.int64())}))
            columns = {"file": f"{folder}/{name}", "part": TaskContext.get().partitionId(), "tokens": writer.tokens, "documents": len(sizes)}
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in columns.items()})

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text", share: float = SHARE_IN_PLACE) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in ascending order of their id across the files.

    ``end_id`` follows each document; a null text has nothing else. Null ids
    come first, and rows that repeat an id are documents of their own, in the
    order of a hash of their text. ``folder`` must be on storage that all
    executors share. Returns ``(file, part, tokens, documents)``, the files in
    the order of ``part``. Each attempt of a task writes a file of its own,
    and only those of attempts that succeeded are returned.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("tie", F.xxhash64("text"))
    in_order = texts.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    files = in_order.mapInArrow(_write(folder, tokenizer_file, end_id, share), "file string, part long, tokens long, documents long")
    return materialize(files, "token_files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as source:
                tokens = TokenFile(source)
                first = np.append(0, tokens.ends)
                at, stop = np.searchsorted(first[:-1], [row["start"], row["end"]]).tolist()
                while at < stop:
                    end = min(stop, max(at + 1, int(np.searchsorted(first, first[at] + 64 * BLOCK, "right")) - 1))
                    ids = tokens.ids(int(first[at]), int(first[end]))
                    places = ((first[at : end + 1] - first[at]) * 4).astype(np.int32)
                    data = pa.Array.from_buffers(pa.binary(), end - at, [None, pa.py_buffer(places), pa.py_buffer(ids)])
                    id_, size = (c.combine_chunks() for c in tokens.documents.slice(at, end - at).columns)
                    yield pa.RecordBatch.from_arrays([id_, pa.array(first[at:end] + row["before"]), size, data], ["id", "start", "n_tokens", "ids"])
                    at = end


def read_token_files(files: DataFrame, id_type: str = "long", split: int = 1 << 24) -> DataFrame:
    """The documents of the files that :func:`write_token_files` returned: ``(id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before, in all files. ``ids`` are
    little-endian unsigned 32-bit integers. A task reads the documents that
    start in its range of ``split`` ids, the last one to its end.
    """
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each file
    return file_ranges(files.withColumn("before", before), "tokens", split).mapInArrow(_read, f"id {id_type}, start long, n_tokens long, ids binary")


def tokens_through_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", **options) -> DataFrame:
    """Write ``docs`` to new token files under the checkpoint folder and read them back."""
    files = write_token_files(docs, tokenizer_file, run_folder(spark, "token_ids"), id_column=id_column, **options)
    return read_token_files(files, docs.schema[id_column].dataType.simpleString())
