"""Language identification by a convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the
largest answer of each filter goes into a softmax over the languages. A text's
languages are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.training import Adam
from logtally.llm.words import LOWER, pieces, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows of bytes, padded with spaces, and the text of each; an empty text has one too."""
    size = np.diff(offsets)
    each = np.maximum(-(-size // WINDOW), 1)
    text = np.repeat(np.arange(len(size)), each)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * WINDOW
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[text + 1][:, None]
    if not len(data):
        return np.full(place.shape, 32, np.uint8), text
    return np.where(inside, LOWER[data[np.minimum(place, len(data) - 1)]], 32).astype(np.uint8), text


@dataclass
class ByteNetwork:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def pooled(self, grid: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest answer of every filter in each window, and where it was."""
        out, places = [], []
        for width in WIDTHS:
            answers = sum(self.weights[f"{width}/{k}"].take(grid[:, k : WINDOW - width + 1 + k], axis=0) for k in range(width))
            places.append(answers.argmax(1))
            out.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(out, 1) + self.weights["bias"], 0), places

    def logs(self, features: np.ndarray) -> np.ndarray:
        x = features @ self.weights["out"] + self.weights["prior"]
        x -= x.max(1, keepdims=True)
        return x - np.log(np.exp(x).sum(1, keepdims=True))

    def fit(self, grid: np.ndarray, language: np.ndarray, epochs: int, batch: int = 64) -> None:
        rng, adam = np.random.default_rng(0), Adam(self.weights, 0.01)
        for epoch in range(epochs):
            adam.rate = 0.01 * (1 - epoch / epochs)
            order = rng.permutation(len(grid))
            for at in range(0, len(order), batch):
                x, y = grid[order[at : at + batch]], language[order[at : at + batch]]
                features, places = self.pooled(x)
                error = np.exp(self.logs(features))
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.weights["out"].T) * (features > 0)
                slopes = {"out": features.T @ error, "prior": error.sum(0), "bias": back.sum(0)}
                for i, width in enumerate(WIDTHS):
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width):
                        slopes[f"{width}/{k}"] = slope = np.zeros((256, FILTERS), np.float32)
                        np.add.at(slope, (np.take_along_axis(x, places[i] + k, 1), np.arange(FILTERS)[None, :]), part)
                adam.step(slopes)


def train_network(grid: np.ndarray, names: list[str], epochs: int = 6) -> ByteNetwork:
    """Fit the network on windows and the language of each."""
    languages = sorted(set(names))
    rng = np.random.default_rng(1)
    weights = {f"{w}/{k}": rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for w in WIDTHS for k in range(w)}
    width = FILTERS * len(WIDTHS)
    weights |= {"bias": np.zeros(width, np.float32), "out": rng.normal(0, 0.2, (width, len(languages))).astype(np.float32), "prior": np.zeros(len(languages), np.float32)}
    network = ByteNetwork(languages, weights)
    network.fit(grid, np.searchsorted(languages, names), max(epochs, min(60, 30_000 // max(1, len(grid)))))
    return network


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One window of each text, from a place that its number chooses."""
    for batch in batches:
        for part in pieces(batch, "text", 1 << 20):
            grid, text = windows(*text_bytes(part.column("text")))
            first = np.searchsorted(text, np.arange(part.num_rows))
            count = np.diff(np.append(first, len(text)))
            chosen = grid[first + part.column("number").to_numpy() % count]
            yield pa.RecordBatch.from_arrays([part.column("number"), part.column("lang"), pa.array([x.tobytes() for x in chosen], pa.binary())], ["number", "lang", "bytes"])


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: ByteNetwork = model.value
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                grid, text = windows(*text_bytes(part.column("text")))
                logs = np.concatenate([network.logs(network.pooled(grid[at : at + 1024])[0]) for at in range(0, len(grid), 1024)])
                mean = np.add.reduceat(logs, np.searchsorted(text, np.arange(part.num_rows)), axis=0) / np.bincount(text)[:, None]
                share = np.exp(mean - mean.max(1, keepdims=True))
                share /= share.sum(1, keepdims=True)
                names = pa.array(network.languages).take(pa.array(share.argmax(1)))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("letters"), names, pa.array(share.max(1).astype(float))], ["row", "letters", "lang", "score"])

    return run


def _even_sample(texts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the distinct ``(number, lang)``, dealt to the languages in turn."""
    sizes = texts.groupBy("lang").agg(F.count("*").alias("size"))
    # Numbers are even up to 2^62, so about 1.1 * most of a large language are ranked and not all.
    low = texts.join(F.broadcast(sizes), "lang").where(F.col("number") / float(1 << 62) * F.col("size") <= 1.1 * most)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("number"))
    return low.select("number", "lang", turn.alias("turn")).orderBy("turn", "number", "lang").limit(most).select("number", "lang")


def identify_languages(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", most_windows: int = 8000
) -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    The network learns from at most ``most_windows`` distinct labelled texts
    where ``training`` holds, a window of each. Languages have equal shares of
    them; what a rare one leaves goes to the others. A text that is null
    or has no letter is ``und`` with score 1; without any labelled text all
    are ``und`` with score 0.
    """
    rows = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), F.coalesce(training, F.lit(False)).alias("training"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    labelled = rows.where("training and lang is not null").where(letters).select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 62)).alias("number"))
    chosen = labelled.join(F.broadcast(_even_sample(labelled.select("number", "lang").distinct(), most_windows)), ["number", "lang"])
    found = chosen.select("text", "lang", "number").mapInArrow(_training_windows, "number long, lang string, bytes binary")
    sample = found.dropDuplicates(["number", "lang"]).orderBy("number", "lang").collect()
    if not sample:
        return rows.select(F.col("row").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    grid = np.stack([np.frombuffer(r["bytes"], np.uint8) for r in sample])
    model = docs.sparkSession.sparkContext.broadcast(train_network(grid, [r["lang"] for r in sample]))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, letters boolean, lang string, score double"
    found = rows.select("row", "text", letters.alias("letters")).mapInArrow(_predict(model), schema)
    known = F.col("letters")
    return found.select(F.col("row").alias(id_column), F.when(known, F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.col("score")).otherwise(1.0).alias("score"))
