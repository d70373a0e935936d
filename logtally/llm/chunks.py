"""Passages that repeat across documents, word for word.

Texts are cut into chunks where their content says so, so text that is put in
or left out moves only the cuts beside it. A gear hash rolls over the words: at
each word it is shifted and the word's hash added, which forgets all but the
last few words. A word ends a chunk where this value is the smallest of some
window of neighbours. Equal passages therefore have equal chunks, but for those
at their edges, and the windows are so short that every run of the wanted
length holds a whole chunk.

Chunks are known by their digests. Only runs of words all of whose chunks occur
in several documents are compared themselves, and neighbouring ones are joined
to passages, which gives each passage its exact length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.words import Words, mix, pieces, split_words
from logtally.session import materialize, tidy

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_TEXT = np.uint64(0x9E3779B97F4A7C15)


def span_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the words from each ``begin`` to before ``end``."""
    powers, inverse = (np.cumprod(np.full(len(hashes), base, np.uint64), dtype=np.uint64) for base in (_BASE, _INVERSE))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (size - span)], values[size - span :])


class Chunker:
    """Cuts texts so that each run of ``size`` words (two at least) holds a whole chunk."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.shift = -(-64 // min(8, max(1, size // 5)))
        self.memory = -(-64 // self.shift)  # the words that a gear hash depends on
        self.window = max(1, (size - self.memory + 3) // 4)

    def gear(self, hashes: np.ndarray) -> np.ndarray:
        """The rolling value at each word: that of the word before, shifted, plus the word's own hash."""
        value = hashes.copy()
        for k in range(1, self.memory):
            value[k:] += hashes[:-k] << np.uint64(k * self.shift)
        return value

    def cuts(self, hashes: np.ndarray) -> np.ndarray:
        """The words that end a chunk."""
        if len(hashes) < self.window:
            return np.zeros(0, np.int64)
        value, edge = self.gear(hashes), np.zeros(self.window - 1, np.uint64)
        smallest = np.concatenate([edge, _extreme(value, self.window, np.minimum), edge])
        return np.flatnonzero(value == _extreme(smallest, self.window, np.maximum))

    def chunks(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All cuts, the text of the chunk between each and the next (-1 where it spans texts), and its digest.

        A digest covers the words that the cut before the chunk depends on, too.
        """
        cuts, text = self.cuts(hashes), words.text_of_word()
        begin, last = np.maximum(cuts[:-1] - self.memory + 1, 0), cuts[1:]
        return cuts, np.where(text[begin] == text[last], text[last], -1), span_hashes(hashes, begin, last + 1)

    def runs(self, words: Words, cuts: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Where runs of ``size`` words begin that lie in one text and whose chunks are all shared.

        Chunks near the edges of a run depend on words outside and don't count.
        """
        text = words.text_of_word()
        begin = np.flatnonzero(text[: max(0, len(text) - self.size + 1)] == text[self.size - 1 :])
        other = np.concatenate([[0], np.cumsum(~shared)])
        first = np.searchsorted(cuts, begin + self.memory + self.window - 2)
        end = np.searchsorted(cuts, begin + self.size - self.window, "right") - 1
        return begin[(end > first) & (other[np.maximum(end, 0)] == other[np.minimum(first, len(shared))])]


def _digests(size: int):
    """The digests of every text's chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = Chunker(size)
        for batch in batches:
            for part in pieces(batch, "text"):
                words = split_words(part.column("text"))
                _, text, digest = chunker.chunks(words, words.hashes())
                new = text >= 0
                new[1:] &= (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text[new])), pa.array(digest[new].view(np.int64))], ["id", "chunk"])

    return run


def _runs(size: int):
    """The runs all of whose chunks are among the row's ``chunks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = Chunker(size)
        for batch in batches:
            for part in pieces(batch, "text"):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                cuts, text, digest = chunker.chunks(words, hashes)
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("chunks")).to_numpy())
                wanted = part.column("chunks").flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * _TEXT
                begin = chunker.runs(words, cuts, np.isin(digest + text.astype(np.uint64) * _TEXT, wanted))
                text = words.text_of_word()[begin]
                columns = [pa.array(begin - words.first[text]), pa.array(span_hashes(hashes, begin, begin + size).view(np.int64))]
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays([part.column("id").take(row), part.column("version").take(row), *columns], ["id", "version", "start", "digest"])

    return run


def _version(text: Column) -> Column:
    """Tells rows apart that share an id but not the text."""
    return F.xxhash64(text)


@tidy
def repeated_passages(docs: DataFrame, least_words: int = 45, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that earlier documents have too: ``(id, version, start, words, first_id)``, positions counted in words.

    Every run of ``least_words`` words (two at least) that a document with a
    smaller id has too is found; ``first_id`` is the smallest such id.
    Neighbouring runs with one ``first_id`` are one passage, so a passage never
    mixes documents, and passages with different ones may overlap. The first
    document of a passage is not listed for it. Case of A-Z and white space do
    not matter. Null ids take no part. Rows that repeat an id are one document,
    so what they share is no repeat; ``version``, a hash of the text, says
    which of its texts a passage is in.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    id_type = texts.schema["id"].dataType.simpleString()

    def shared(rows: DataFrame, key: str) -> DataFrame:
        found = rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
        # Joins with written tables, not with aggregates: so the rows of a very frequent key can be split.
        return materialize(found.drop("last_id"), f"shared_{key}s")

    chunks = materialize(texts.mapInArrow(_digests(least_words), f"id {id_type}, chunk long"), "chunks")
    wanted = chunks.join(shared(chunks, "chunk").select("chunk"), "chunk").groupBy("id").agg(F.collect_set("chunk").alias("chunks"))
    candidates = texts.join(wanted, "id").select("id", _version(F.col("text")).alias("version"), "text", "chunks")
    runs = materialize(candidates.mapInArrow(_runs(least_words), f"id {id_type}, version long, start long, digest long"), "runs")
    repeats = runs.join(shared(runs, "digest"), "digest").where("id > first_id")
    by_place = Window.partitionBy("id", "version", "first_id").orderBy("start")
    passages = repeats.withColumn("passage", F.col("start") - F.dense_rank().over(by_place)).groupBy("id", "version", "first_id", "passage")
    found = passages.agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + least_words).alias("words"))
    return found.select("id", "version", "start", "words", "first_id")


def _cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    out = []
    for text, begin, length in zip(texts, starts, lengths, strict=True):
        if text is not None and begin is not None:
            words = split_words(pa.array([text]))
            place = np.append(words.starts, len(words.data))
            keep = np.ones(len(words.data), bool)
            for s, n in zip(begin, length, strict=True):
                keep[place[min(s, len(words))] : place[min(s + n, len(words))]] = False
            text = words.data[keep].tobytes().decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    Only the text changes; a document left without any word goes. Documents
    without repeats stay as they are, empty and null texts too. Rows that
    repeat an id are one document, and each loses only what repeats in its own text.
    """
    found = repeated_passages(docs, id_column=id_column, text_column=text_column, **how)
    spans = found.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("spans"))
    # Written first: while the list is small, Spark sees that and moves no text to join it.
    spans = materialize(spans, "spans")
    text, is_cut = F.col("doc").getField(text_column), F.col("spans").isNotNull()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), _version(F.col(text_column)).alias("version")).join(spans, ["id", "version"], "left")
    # Said to be nondeterministic, or Spark would run it twice, for the filter and for the result, in Python workers of their own.
    cut = F.pandas_udf(_cut, "string").asNondeterministic()
    rows = rows.withColumn("left", cut(F.when(is_cut, text), F.col("spans.start"), F.col("spans.words")))
    rows = rows.where(~is_cut | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(F.when(is_cut, F.col("doc").withField(f"`{text_column}`", F.col("left"))).otherwise(F.col("doc")).alias("doc")).select("doc.*")
