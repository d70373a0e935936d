"""Token ids of many texts at once, with the work done once for each distinct part of a text.

Words repeat, and a tokenizer never joins a word with the space before the
next one. So texts are cut before words, and after them where a mark or a new
line follows that the tokenizer splits off. Each distinct part of some texts is
encoded once, and what was found for those that come back is remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa

from logtally.llm.words import text_bytes

REMEMBERED_BYTES = 160 << 20
JOINED_PARTS = 100
ENTRY_BYTES = 200  # what a short entry of a dictionary takes besides its characters
SEARCHED_PARTS = 1 << 23
MARKS = ".,;:!?)"  # that mostly follow a word
_UNKNOWN = object()


@dataclass
class Memory:
    """What was found for parts of texts that occur more than once, within about ``limit`` bytes.

    Most distinct parts never come back, so a part is kept from its second
    search on. When half of the limit is full, it becomes the older half and
    replaces the one before; parts that are still in use move on from there.
    """

    weigh: Callable[[object], int] = len
    limit: int = REMEMBERED_BYTES
    kept: dict[str, object] = field(default_factory=dict)
    older: dict[str, object] = field(default_factory=dict)
    held: int = 0
    searched: bytearray = field(default_factory=lambda: bytearray(SEARCHED_PARTS))  # by hash, whether a part was searched before

    def look_up(self, parts: list[str], search: Callable[[list[str]], Iterable[object]]) -> list[object]:
        """The result for each of these distinct parts; ``search`` gives those of parts that are not kept."""
        if self.held > self.limit // 2:
            self.kept, self.older, self.held = {}, self.kept, 0
            if self.searched.count(1) > SEARCHED_PARTS // 4:
                self.searched = bytearray(SEARCHED_PARTS)
        results = list(map(self.kept.get, parts, repeat(_UNKNOWN)))
        new = []
        for i in [i for i, result in enumerate(results) if result is _UNKNOWN]:
            if parts[i] in self.older:
                results[i] = self.older[parts[i]]
                self._keep(parts[i], results[i])
            else:
                new.append(i)
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            for i, result in zip(some, search([parts[i] for i in some]), strict=True):
                results[i] = result
                place = hash(parts[i]) % SEARCHED_PARTS
                if self.searched[place]:
                    self._keep(parts[i], result)
                self.searched[place] = 1
        return results

    def _keep(self, part: str, result: object) -> None:
        self.kept[part] = result
        self.held += ENTRY_BYTES + len(part) + self.weigh(result)


@dataclass
class PartTokenizer:
    """A tokenizer of the ``tokenizers`` library that remembers the ids of parts of texts.

    Texts are cut before spaces that begin a word, and before those of ``MARKS``
    and new lines that the tokenizer splits from the letter or mark before them.
    Its own split always has a boundary there, so the ids are those of the whole text.
    """

    path: str
    memory: Memory = field(default_factory=Memory)

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(self.path)
        # A special token that takes nothing of the text beside it, and its id.
        added = self.tokenizer.get_added_tokens_decoder()
        plain = [(t.content, i) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.marker = plain[0] if plain else None
        self.cuts = np.zeros((256, 256), bool)  # by the bytes before and after
        self.leads = " "  # what may stand before a word as a part of it
        if self.tokenizer.pre_tokenizer:
            for after in MARKS + "\n":
                if not any(after in t.content for t in added.values()):
                    self.cuts[[ord(before) for before in MARKS if self._splits(before, after)], ord(after)] = True
                    self.cuts[_LETTERS, ord(after)] = self._splits("a", after)
            self.leads += "\n" * (len(self._split("\na")) == 1)

    def _split(self, text: str) -> list[str]:
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _splits(self, before: str, after: str) -> bool:
        """Whether these two are split as they are when each stands alone, whatever comes then."""
        return all(self._split(before + after + then) == self._split(before) + self._split(after + then) for then in ("", "a", "1", " a", "\n", after))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        data, offsets = text_bytes(texts)
        begins = part_starts(data, offsets, self.cuts)
        if not len(begins):
            return [np.zeros(0, "<u4")] * len(texts)
        parts, part = distinct_parts(data, begins)
        ids, ends = gather(self.memory.look_up(parts, self._encode), part, "<u4")
        return np.split(ids, np.append(0, ends)[np.searchsorted(begins, offsets[1:-1])])

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Many parts go in one call, as a call costs as much as several words."""
        found: dict[str, bytes] = {}
        words = [p for p in parts if p[0] in self.leads and p.isascii() and p[1:].isalpha()]
        runs = [words[at : at + JOINED_PARTS] for at in range(0, len(words), JOINED_PARTS)]
        for run, coded in zip(runs, self.tokenizer.encode_batch(["".join(run) for run in runs], add_special_tokens=False), strict=True):
            word = np.array(coded.word_ids or [-1])
            if word[-1] == len(run) - 1:  # the tokenizer has split the run into the same words
                data, ends = np.array(coded.ids, "<u4").tobytes(), np.searchsorted(word, np.arange(len(run)), "right") * 4
                found.update(zip(run, (data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)), strict=True))
        others = [p for p in parts if p not in found]
        found.update(zip(others, self._encode_marked(others), strict=True))
        return [found[p] for p in parts]

    def _encode_marked(self, parts: list[str]) -> list[bytes]:
        """The ids of parts that need not be words, with a marker between them."""
        if self.marker is None or any(self.marker[0] in p for p in parts):
            return [array("I", coded.ids).tobytes() for coded in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        marker, marker_id = self.marker
        texts = [marker.join(parts[at : at + JOINED_PARTS]) + marker for at in range(0, len(parts), JOINED_PARTS)]
        found = []
        for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(coded.ids, "<u4")
            data, begin = ids.tobytes(), 0
            for end in (np.flatnonzero(ids == marker_id) * 4).tolist():
                found.append(data[begin:end])
                begin = end + 4
        return found


@lru_cache(maxsize=2)
def part_tokenizer(path: str) -> PartTokenizer:
    """One for each Python worker, which runs many tasks."""
    return PartTokenizer(path)


def forget_tokenizers() -> None:
    """Free this worker's tokenizers and what they remember, for tasks that need the memory and no tokens."""
    if part_tokenizer.cache_info().currsize:
        part_tokenizer.cache_clear()
        pa.default_memory_pool().release_unused()


# Bytes that begin a character other than white space, without the lead bytes that some white space has too.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTERS = [i for i in range(128) if chr(i).isalpha()]


def part_starts(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where parts begin: at each text that is not empty, at each space before a word, and between bytes that ``cuts`` parts."""
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == 0x20) & _BEGINS_WORD[data[1:]]
    begins[offsets[1:] - 1] = False  # a text's last space has no word after it
    begins[1:-1] |= cuts[data[:-1], data[1:]]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


def distinct_parts(data: np.ndarray, begins: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct parts that begin at ``begins``, and for each place the index of its part."""
    places = pa.py_buffer(np.append(begins, len(data)))
    parts = pa.LargeStringArray.from_buffers(len(begins), places, pa.py_buffer(data)).dictionary_encode()
    return parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()


def gather(arrays: list[bytes], index: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays at ``index`` one after the other, and where each ends."""
    size = np.fromiter(map(len, arrays), np.int64, len(arrays)) // np.dtype(dtype).itemsize
    ends = np.cumsum(size[index])
    first = (np.cumsum(size) - size)[index] - ends + size[index]
    return np.frombuffer(b"".join(arrays), dtype)[np.repeat(first, size[index]) + np.arange(ends[-1] if len(ends) else 0)], ends
