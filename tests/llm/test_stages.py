"""The stages of the corpus pipeline that change or drop documents. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm import chunks, jaccard, queries, tokens, words


def _text(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def test_other_columns_survive_and_clean_rows_stay(spark):
    rng = random.Random(1)
    passage, copy = _text(rng, 70), _text(rng, 150)
    rows = [
        (1, f"{_text(rng, 20)} {passage}", "a", 1), (2, f"{passage} tail", "b", 2), (3, passage, None, 3), (4, None, "d", 4), (5, "", "e", 5),
        (6, copy, "f", 6), (7, copy + " end", "g", 7), (8, "few words", "h", 8), (8, "few words", "h", 8), (None, _text(rng, 30), "i", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, left string, version int")
    cut = {r.doc_id: r for r in chunks.without_repeats(docs.where("doc_id <= 5 or doc_id is null")).collect()}
    assert cut.keys() == {1, 2, 4, 5, None}
    assert cut[2].text.split() == ["tail"] and (cut[2].left, cut[2].version) == ("b", 2)
    assert all(tuple(cut[r[0]]) == r for r in rows if r[0] in (1, 4, 5, None))
    # Row 3 is most of row 2, so the two are near copies as well.
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted((r for k, r in enumerate(rows) if k not in (2, 6, 8)), key=str)
    assert chunks.without_repeats(docs.limit(0)).count() == jaccard.without_near_duplicates(docs.limit(0)).count() == 0


def test_comparing_texts_frees_the_tokenizers_of_a_worker():
    tokens.part_tokenizer(queries.tokenizer_path())
    texts = pa.RecordBatch.from_pydict({"id": [1], "row": [1], "text": ["a few words"]})
    assert [part.num_rows for part in jaccard._describe(5, 80)(iter([texts]))] == [1]
    assert tokens.part_tokenizer.cache_info().currsize == 0


def test_memory_of_a_slice_of_texts_goes_back_to_the_system():
    def held() -> int:
        return int(re.search(r"\nAnonymous: +(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) >> 10

    numbers = pa.array(range(1 << 17))
    before = held()
    for _ in words.pieces(pa.RecordBatch.from_pydict({"text": ["a"]}), "text"):
        work = [pc.add(numbers, k) for k in range(100)]  # 100 MB
        del work
    assert held() - before < 30


def test_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    assert chunks.without_repeats(docs)._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
