"""Scoring texts with a weighted backoff automaton learned from the whole corpus.

Smoothed one- and two-word counts are an automaton. It has a state for each
word of the corpus and an empty state. Each word pair of the corpus is an arc
out of its first word's state. Where a state has no arc for the next word, its
failure arc leads, at a weight, to the empty state, which has an arc for every
word and one for all unknown words. A text is walked once from left to right;
the walk carries the state and adds up logarithms.

The automaton has as many arcs as the corpus has distinct pairs, so no task
holds it whole. Texts are split into words once and kept in blocks. Each block
asks for the counts of its own words and pairs and builds the part of the
automaton that its texts can reach. Questions are sorted hashes, dealt by their
range; answers are the counts alone, in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.words import mix, pieces, split_words
from logtally.session import materialize, tidy

BLOCK_BYTES = 16 << 20
SHARD_TOKENS = 2 << 20
DISCOUNT = 0.75  # taken off every count; what it frees is the weight of the failure arc
END = np.uint64(0x5851F42D4C957F2D)  # the token after each text; a text starts in its state
_FIRST = np.uint64(0xD1342543DE82EF95)
WORDS, PAIRS, NEXT_WORDS = range(3)  # what is counted
_QUESTIONS = "kind int, shard long, block long, keys binary, counts binary"
_ANSWERS = "kind int, block long, shard long, counts binary, types long, total long"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: those of sorted or small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the first place of each, and the index of each value among them: ``np.unique`` in a third of its memory."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    index = np.empty(len(values), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return values[new], order[new], index


class Block:
    """The tokens of some texts, as places in a sorted list of word hashes."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.words = _unpack(row["words"], np.uint64)
        self.tokens = _unpack(row["tokens"], np.int32)
        self.sizes = _unpack(row["sizes"], np.int64)
        self.learned = np.repeat(_unpack(row["learned"], np.int8), self.sizes)

    @cached_property
    def before(self) -> np.ndarray:
        """The token before each; every text starts after an end."""
        return np.append(np.searchsorted(self.words, END).astype(np.int32), self.tokens[:-1])

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct pairs, the first place of each, and the pair that ends at each token."""
        keys = self.words[self.before]
        keys *= _FIRST
        keys += self.words[self.tokens]
        return _distinct(mix(keys))


def _block_row(number: int, ids: list[pa.Array], hashes: list[np.ndarray], sizes: list[np.ndarray], learned: list[np.ndarray]) -> pa.RecordBatch:
    words, _, tokens = _distinct(np.concatenate(hashes))
    ids = pa.concat_arrays(ids)
    values = {"words": words, "tokens": tokens, "sizes": np.concatenate(sizes).astype(np.int64), "learned": np.concatenate(learned).astype(np.int8)}
    columns = {name: pa.array([_pack(x)], pa.binary()) for name, x in values.items()}
    return pa.RecordBatch.from_pydict({"block": [number], "ids": pa.ListArray.from_arrays([0, len(ids)], ids), "n": [len(tokens)], **columns})


def _read_blocks(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            for part in pieces(batch, "text"):
                words = split_words(part.column("text"))
                held.append((part.column("row"), np.insert(words.hashes(), words.first[1:], END), np.diff(words.first) + 1, part.column("training").to_numpy(zero_copy_only=False)))
                size += len(words.data)
                if size >= block_bytes:
                    yield _block_row(number, *map(list, zip(*held, strict=True)))
                    held, size, number = [], 0, number + 1
        if held:
            yield _block_row(number, *map(list, zip(*held, strict=True)))

    return run


def _questions(shards: int, block: int, kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and the block's own counts, cut into a row for each shard that has any."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    rows = [(kind, i, block, _pack(keys[a:b]), _pack(counts[a:b].astype(np.int64))) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    types = pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["kind", "shard", "block", "keys", "counts"])


def _ask_counts(shards: int):
    def ask(block: Block) -> Iterator[pa.RecordBatch]:
        yield _questions(shards, block.number, WORDS, block.words, np.bincount(block.tokens, block.learned, len(block.words)))
        pairs, _, place = block.pairs
        yield _questions(shards, block.number, PAIRS, pairs, np.bincount(place, block.learned, len(pairs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from ask(Block(batch.slice(i, 1).to_pylist()[0]))  # nothing of a block is left when the next one is read

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """For each question, twice the corpus's count; one more for the first of the blocks that contribute to it."""
    keys = [_unpack(x.as_py(), np.uint64) for x in asked.column("keys")]
    counts = np.concatenate([_unpack(x.as_py(), np.int64) for x in asked.column("counts")])
    ends = np.cumsum([len(x) for x in keys])
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(key)).astype(np.int64)
    answers = 2 * total[place]
    given = np.flatnonzero(counts)
    answers[given[np.unique(place[given], return_index=True)[1]]] += 1
    once = np.arange(asked.num_rows) == 0
    packed = pa.array([_pack(x) for x in np.split(answers, ends[:-1])], pa.binary())
    sums = [pa.array(once * int(x)) for x in ((total > 0).sum(), total.sum())]
    return pa.table([asked.column("kind"), asked.column("block"), asked.column("shard"), packed, *sums], ["kind", "block", "shard", "counts", "types", "total"])


def _answers(found: pa.Table, kind: int) -> np.ndarray:
    rows = found.filter(pc.equal(found.column("kind"), kind)).sort_by("shard")
    return np.concatenate([_unpack(x.as_py(), np.int64) for x in rows.column("counts")])


def _ask_next_words(shards: int):
    """How many distinct words follow each word: every pair is counted by the first block that has it."""

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows.drop_columns(["ids"]).to_pylist()[0])
        first = block.before[block.pairs[1][_answers(found, PAIRS) % 2 == 1]]
        return pa.Table.from_batches([_questions(shards, block.number, NEXT_WORDS, block.words, np.bincount(first, minlength=len(block.words)))])

    return run


class Automaton:
    """The states and arcs that the texts of a block can reach, with log10 weights.

    State ``i`` is that of word ``i``. A word that the corpus lacks has no state of its own: its
    failure arc costs nothing, so the walk goes on from the empty state.
    """

    def __init__(self, block: Block, seen: np.ndarray, next_words: np.ndarray, pairs: np.ndarray, total: int, types: int) -> None:
        from_empty = np.where(seen > 0, seen - DISCOUNT, DISCOUNT * types) / total
        fall = np.where(seen > 0, DISCOUNT * next_words / np.maximum(seen, 1), 1)
        self.from_empty, self.fall = np.log10(from_empty), np.log10(fall, where=fall > 0, out=np.zeros(len(fall)))
        at = block.pairs[1]
        state, word = block.before[at], block.tokens[at]
        self.has_arc = pairs > 0
        weight = np.maximum(pairs - DISCOUNT, 0) / np.maximum(seen[state], 1) + fall[state] * from_empty[word]
        self.arc = np.log10(weight, where=self.has_arc, out=np.zeros(len(at)))

    def walk(self, block: Block) -> np.ndarray:
        """The log10 weight of each step. The state before a token is that of the token before it, so all steps are taken at once."""
        steps = self.fall[block.before]
        steps += self.from_empty[block.tokens]
        np.copyto(steps, self.arc[block.pairs[2]], where=self.has_arc[block.pairs[2]])
        return steps


def _score(total: int, types: int):
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows.drop_columns(["ids"]).to_pylist()[0])
        seen, pairs, next_words = _answers(found, WORDS) // 2, _answers(found, PAIRS) // 2, _answers(found, NEXT_WORDS) // 2
        begin = np.cumsum(block.sizes) - block.sizes
        sums = [np.add.reduceat(x[block.tokens], begin) for x in ((seen > 0).astype(np.int64), np.log10((seen + 1) / (total + types + 1)))]
        sums.append(np.add.reduceat(Automaton(block, seen, next_words, pairs, total, types).walk(block), begin) if total else np.zeros(len(begin)))
        return pa.table([rows.column("ids").combine_chunks().flatten(), *map(pa.array, (block.sizes, *sums))], ["row", "n_tokens", "n_known", "base_score", "score"])

    return run


@tidy
def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows where ``training`` holds.

    Returns the id and ``n_tokens`` (words and one end), ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10 by word
    counts with one added) and ``score`` (log10 by the automaton). Words that
    training texts lack count as one unknown word. Null texts count as empty:
    the end alone. Rows that repeat an id are scored each.
    """
    texts = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"block long, ids array<{id_type}>, n long, words binary, tokens binary, sizes binary, learned binary"
    blocks = materialize(texts.mapInArrow(_read_blocks(BLOCK_BYTES), schema), "word_blocks")
    shards = 1 + (blocks.agg(F.sum("n")).first()[0] or 0) // SHARD_TOKENS

    def answered(questions: DataFrame, name: str) -> DataFrame:
        return materialize(questions.groupBy("kind", "shard").applyInArrow(_answer, _ANSWERS), name)

    def with_blocks(found: DataFrame, function, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(function, schema)

    counts = answered(blocks.drop("ids").mapInArrow(_ask_counts(shards), _QUESTIONS), "counts")
    types, total = counts.where(F.col("kind") == WORDS).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "total"))).first()
    next_words = answered(with_blocks(counts.where(F.col("kind") == PAIRS), _ask_next_words(shards), _QUESTIONS), "next_words")
    schema = f"row {id_type}, n_tokens long, n_known long, base_score double, score double"
    scored = with_blocks(counts.unionByName(next_words), _score(total, types), schema)
    return scored.select(F.col("row").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
