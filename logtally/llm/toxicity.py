"""Toxicity of texts by a recurrent network with attention, over words and their letters.

Each word enters with how much more often toxic texts have it, and have its
runs of four bytes, than other texts do. A gated recurrent network reads
windows of words in both directions; attention weighs the places of a window.
Windows overlap and cover the whole text, whose score is that of its most
toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.tokens import forget_tokenizers
from logtally.llm.training import Adam, sigmoid
from logtally.llm.words import LOWER, Words, mix, pieces, split_words
from logtally.session import materialize

WINDOW, STRIDE = 32, 16
UNITS = 8
INPUTS = 3
BUCKETS = 1 << 18
GRAM = 4


def window_words(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For overlapping windows over texts whose words begin at ``first``: the word at each place or -1, and the text."""
    size = np.diff(first)
    each = np.where(size > 0, np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(size)), each)
    start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < first[text + 1][:, None], place, -1), text


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words, buckets of their runs of bytes, and where each word's runs begin."""
    letters = np.append(LOWER[words.data], np.zeros(GRAM, np.uint8)).astype(np.uint64)
    packed = sum(letters[k : k + len(words.data)] << np.uint64(8 * k) for k in range(GRAM))
    length = words.ends - words.starts
    count = np.maximum(length - GRAM + 1, 1)
    begin = np.cumsum(count) - count
    grams = packed[np.repeat(words.starts - begin, count) + np.arange(int(count.sum()))]
    short = np.flatnonzero(length < GRAM)
    grams[begin[short]] &= (np.uint64(1) << (8 * length[short]).astype(np.uint64)) - np.uint64(1)
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64), (mix(grams) % np.uint64(BUCKETS)).astype(np.int64), begin


def _rates(bucket: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many clean and toxic texts have each bucket."""
    pair = np.unique(text * BUCKETS + bucket)
    return np.stack([np.bincount(pair[toxic[pair // BUCKETS] == label] % BUCKETS, minlength=BUCKETS) for label in (0, 1)])


def log_odds(have: np.ndarray, texts: np.ndarray, bucket: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """log of the share of toxic texts that have a bucket over that of clean ones, without the text itself if its label is given."""
    clean, toxic = have[0][bucket].astype(float), have[1][bucket].astype(float)
    if own is not None:
        clean, toxic = clean - (own == 0), toxic - (own == 1)
    least = 1 / max(1, texts.min())
    return np.log((toxic / max(1, texts[1]) + least) / (clean / max(1, texts[0]) + least)).astype(np.float32)


def word_inputs(word: np.ndarray, gram: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Per word: its own log odds, and the largest and the mean of its runs."""
    if not len(word):
        return np.zeros((0, INPUTS), np.float32)
    mean = np.add.reduceat(gram, begin) / np.diff(np.append(begin, len(gram)))
    return np.stack([word, np.maximum.reduceat(gram, begin), mean], 1).astype(np.float32)


@dataclass
class Network:
    weights: dict[str, np.ndarray]

    def run(self, inputs: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """The logit of each window from ``inputs`` (windows, places, INPUTS); places outside ``mask`` are skipped."""
        n, places = mask.shape
        states, steps = np.zeros((places, n, 2 * UNITS), np.float32), {}
        for side, order in (("f", range(places)), ("b", range(places - 1, -1, -1))):
            w, u, bias = (self.weights[side + x] for x in "wub")
            state = np.zeros((n, UNITS), np.float32)
            half = slice(0, UNITS) if side == "f" else slice(UNITS, None)
            for t in order:
                given, back = inputs[:, t] @ w + bias, state @ u
                gates = sigmoid(given[:, : 2 * UNITS] + back[:, : 2 * UNITS])
                take, reset = gates[:, :UNITS] * mask[:, t, None], gates[:, UNITS:]
                new = np.tanh(given[:, 2 * UNITS :] + reset * back[:, 2 * UNITS :])
                if keep:
                    steps[side, t] = state, gates, new, back[:, 2 * UNITS :]
                state = state + take * (new - state)
                states[t, :, half] = state
        weight = np.where(mask.T, states @ self.weights["attend"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (states * weight[:, :, None]).sum(0)
        return pooled @ self.weights["out"] + self.weights["bias"][0], {"states": states, "weight": weight, "pooled": pooled, "steps": steps}

    def slopes(self, inputs: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        logit, k = self.run(inputs, mask, keep=True)
        error = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
        to_pool = error[:, None] * self.weights["out"]
        to_weight = (k["states"] * to_pool).sum(2)
        to_score = k["weight"] * (to_weight - (k["weight"] * to_weight).sum(0))
        to_states = k["weight"][:, :, None] * to_pool + to_score[:, :, None] * self.weights["attend"]
        out = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", to_score, k["states"])}
        places = mask.shape[1]
        for side, order in (("f", range(places - 1, -1, -1)), ("b", range(places))):
            half = slice(0, UNITS) if side == "f" else slice(UNITS, None)
            u = self.weights[side + "u"]
            for x in "wub":
                out[side + x] = np.zeros_like(self.weights[side + x])
            later = np.zeros((len(label), UNITS), np.float32)
            for t in order:
                state, gates, new, back = k["steps"][side, t]
                later = later + to_states[t, :, half]
                take, reset, seen = gates[:, :UNITS], gates[:, UNITS:], mask[:, t, None]
                d_new = later * take * seen * (1 - new * new)
                d_take = later * (new - state) * seen * take * (1 - take)
                d_reset = d_new * back * reset * (1 - reset)
                given = np.concatenate([d_take, d_reset, d_new], 1)
                inner = np.concatenate([d_take, d_reset, d_new * reset], 1)
                out[side + "w"] += inputs[:, t].T @ given
                out[side + "b"] += given.sum(0)
                out[side + "u"] += state.T @ inner
                later = later * (1 - take * seen) + inner @ u.T
        return out


@dataclass
class ToxicityModel:
    words: np.ndarray  # log odds by bucket
    grams: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's most toxic window; 0 for texts without words."""
        words = split_words(texts)
        out = np.zeros(len(texts))
        if len(words):
            word, gram, begin = features(words)
            inputs = np.append(word_inputs(self.words[word], self.grams[gram], begin), np.zeros((1, INPUTS), np.float32), axis=0)
            place, text = window_words(words.first)
            for at in range(0, len(place), 4096):
                part = place[at : at + 4096]
                np.maximum.at(out, text[at : at + 4096], sigmoid(self.network.run(inputs[part], part >= 0)[0]))
        return out


def _training_windows(part: pa.RecordBatch, have: np.ndarray, count: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, masks and labels of the windows to learn from these texts."""
    words, toxic = split_words(part.column("text")), part.column("toxic").to_numpy()
    word, gram, begin = features(words)
    text = words.text_of_word()
    own = toxic[text], toxic[np.repeat(text, np.diff(np.append(begin, len(gram))))]
    inputs = word_inputs(log_odds(have[0], count, word, own[0]), log_odds(have[1], count, gram, own[1]), begin)
    inputs = np.append(inputs, np.zeros((1, INPUTS), np.float32), axis=0)
    place, owner = window_words(words.first)
    strength = np.where(place >= 0, inputs.sum(1)[place], -1e9).max(1, initial=-1e9)

    def last_of_each(rank: np.ndarray) -> np.ndarray:
        order = np.lexsort((rank, owner))
        return order[np.append(owner[order][1:] != owner[order][:-1], True)[: len(order)]]

    extra = last_of_each(rng.random(len(owner)))
    chosen = np.concatenate([last_of_each(strength), extra[toxic[owner[extra]] == 0]])
    return inputs[place[chosen]], place[chosen] >= 0, toxic[owner[chosen]].astype(np.float32)


def train_model(texts: pa.Array, toxic: np.ndarray, epochs: int = 6) -> ToxicityModel | None:
    """Fit the tables and the network on labelled texts; None unless both labels occur.

    Inputs of a training text leave the text itself out of the counts, as they
    will be for new texts. Of a toxic text, the window with the strongest
    words is learned as toxic; of a clean one, the strongest and a random one.
    Texts are read a megabyte at a time, and only chosen windows are kept.
    """
    count = np.bincount(toxic, minlength=2)
    if count.min() == 0:
        return None
    parts = list(pieces(pa.RecordBatch.from_arrays([texts, pa.array(toxic)], ["text", "toxic"]), "text", 1 << 20))
    have = np.zeros((2, 2, BUCKETS), np.int64)
    for part in parts:
        words = split_words(part.column("text"))
        word, gram, begin = features(words)
        text, label = words.text_of_word(), part.column("toxic").to_numpy()
        have[0] += _rates(word, text, label)
        have[1] += _rates(gram, np.repeat(text, np.diff(np.append(begin, len(gram)))), label)
    rng = np.random.default_rng(0)
    chosen = [_training_windows(part, have, count, rng) for part in parts]
    inputs, mask, label = (np.concatenate(x) for x in zip(*chosen, strict=True))

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    weights = {f"{side}{x}": v for side in "fb" for x, v in (("w", start(INPUTS, 3 * UNITS)), ("u", start(UNITS, 3 * UNITS)), ("b", np.zeros(3 * UNITS, np.float32)))}
    network = Network(weights | {"attend": start(2 * UNITS), "out": start(2 * UNITS), "bias": np.zeros(1, np.float32)})
    adam, batch = Adam(network.weights, 0.01), 128
    epochs = max(epochs, min(100, 400 * batch // max(1, len(label))))
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            adam.step(network.slopes(inputs[some], mask[some], label[some]))
    every = np.arange(BUCKETS)
    return ToxicityModel(log_odds(have[0], count, every), log_odds(have[1], count, every), network)


def _apply(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(model.value.scores(part.column("text")))], ["row", "score"])

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column, most_texts: int = 4000, most_bytes: int = 1 << 20, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel | None:
    """Learn from labelled documents where ``training`` holds: at most ``most_texts`` of each label, chosen by hash.

    Texts of more than ``most_bytes`` are not learned from, as the sample has
    to fit in memory; labels other than 0 and 1 and repeated rows are ignored.
    """
    marks = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("row")).agg(F.max(label_column).cast("int").alias("toxic"))
    texts = docs.where(training).where(F.octet_length(text_column) <= most_bytes).select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    texts = texts.withColumn("order", F.xxhash64("row", "text"))
    # The sample is chosen without the texts; they are fetched for the chosen rows alone.
    known = texts.select("row", "order").join(marks, "row").groupBy("order").agg(F.max("toxic").alias("toxic"))
    chosen = materialize(reduce(DataFrame.union, [known.where(F.col("toxic") == label).orderBy("order").limit(most_texts) for label in (0, 1)]), "toxicity_sample")
    sample = texts.join(F.broadcast(chosen), "order").groupBy("order").agg(F.first("toxic").alias("toxic"), F.first("text").alias("text"))
    both = sample.orderBy("toxic", "order").select("text", "toxic").toArrow()
    return train_model(both.column("text").combine_chunks(), both.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row of ``docs``; texts without words, and all without a model, have 0."""
    rows = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    if model is None:
        return rows.select(F.col("row").alias(id_column), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_apply(shared), f"row {rows.schema['row'].dataType.simpleString()}, score double").withColumnRenamed("row", id_column)


def keep_below(docs: DataFrame, model: ToxicityModel, limit: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        forget_tokenizers()
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(part.column("text")) for part in pieces(batch, "text", 1 << 20))]))

    return docs.where(F.arrow_udf(score, "double")(F.col(text_column)) < limit)
