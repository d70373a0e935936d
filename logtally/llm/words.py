"""Words of many texts at once, found and hashed as bytes in numpy.

A word is a run of bytes other than ASCII space, tab, newline, vertical tab,
form feed and carriage return; because those bytes never occur inside a UTF-8
sequence, splitting bytes equals splitting characters. Letters A-Z are
lower-cased first. Every text is covered to its end; a null text has no words.
Texts are hashed slice by slice, so memory follows the slice and not the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SEED = 20240229

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(SEED)
_BYTE_CODES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER_CODES = _RNG.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, SLICE_BYTES)
_INVERSE_POWERS = _powers(_INVERSE, SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))  # a copy, which the rest changes in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a column of texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # text i has bytes offsets[i] to offsets[i + 1]
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray  # byte after each word
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for words that are equal after lower-casing."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            at = self.starts[i]
            j = int(np.searchsorted(self.ends, at + SLICE_BYTES, "right"))
            if j <= i:
                out[i] = _long_hash(self.data[at : self.ends[i]])
                i += 1
                continue
            coded = _BYTE_CODES[self.data[at : self.ends[j - 1]]]
            coded *= _POWERS[: len(coded)]
            sums = np.zeros(len(coded) + 1, np.uint64)
            np.cumsum(coded, out=sums[1:])
            begin = self.starts[i:j] - at
            out[i:j] = (sums[self.ends[i:j] - at] - sums[begin]) * _INVERSE_POWERS[begin]
            i = j
        return mix(out)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _long_hash(word: np.ndarray) -> int:
    total = 0
    for at in range(0, len(word), SLICE_BYTES):
        piece = _BYTE_CODES[word[at : at + SLICE_BYTES]]
        part = int((piece * _POWERS[: len(piece)]).sum(dtype=np.uint64))
        total += part * pow(_BASE, at, 1 << 64)
    return total % (1 << 64)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Find the words of every text."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    space = IS_SPACE[data]
    begins, stops = ~space, ~space
    begins[1:] &= space[:-1]
    stops[:-1] &= space[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = ~space[edges]
    stops[edges - 1] = ~space[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the one member; a text
    without words has none.
    """
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        rolled += padded[k : k + len(hashes)] * _ORDER_CODES[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            s = np.sort(rolled[a : b - size + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(mix((hashes[a:b] * _ORDER_CODES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def pieces(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Cut a batch into runs of rows with about ``limit`` bytes of text at most; a longer text is a run of its own.

    After each run, memory that Arrow no longer uses goes back to the system.
    """
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        pa.default_memory_pool().release_unused()
        at = end
