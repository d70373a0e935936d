"""The text and vector operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import chunks, jaccard, language_id, language_model, mixing, packing, tokens, topk, toxicity, vectors, warc, words

DOCS = "doc_id long, text string, source string, id long, node string, size int"


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "te", "so"], k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies of two texts, repeated rows and ids, nulls, blanks, and columns whose names operators use too."""
    rng = random.Random(3)
    base, other = _text(rng, 120).split(), _text(rng, 400).split()
    rows = []
    for i in range(60):
        words_ = list(base if i % 2 else other)
        for _ in range(rng.randint(0, 6)):
            words_[rng.randrange(len(words_))] = f"x{rng.randrange(99)}"
        rows.append((i, " ".join(words_)))
    rows += [(100 + i, _text(rng, rng.randint(1, 300))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one two"), (204, "ONE  two"), (203, "one two"), (5, "same id"), (None, "no id here")]
    return spark.createDataFrame([(i, t, None if k % 9 == 0 else f"s{k % 3}", 1, "n", 2) for k, (i, t) in enumerate(rows)], DOCS).repartition(5)


def test_words_match_a_plain_split():
    texts = ["Hello  wOrld\thello", None, "", " x ", "é É", "b" * 600_000, "a\x0bb"]
    found = words.split_words(pa.array(texts))
    assert np.diff(found.first).tolist() == [3, 0, 0, 1, 2, 1, 2]
    hashes = found.hashes()
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(set(hashes.tolist())) == len(hashes) - 1


def test_jaccard_groups_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = words.shingle_sets(words.split_words(pa.array([r.text for r in rows], pa.string())), 5)
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root = [root[j] if r == root[i] else r for r in root]
    smallest: dict = {}
    for r, row in zip(root, rows, strict=True):
        smallest[r] = min((x for x in (smallest.get(r), row.doc_id) if x is not None), default=None)
    want = Counter((row.doc_id, len(s), smallest[r]) for row, s, r in zip(rows, sets, root, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()) == want
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r for r, s in zip(root, sets, strict=True) if len(s)}) + sum(not len(s) for s in sets)


def test_near_copies_link_through_a_text_without_id(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(["x"] * 12 + base[12:])), (None, " ".join(base)), (2, " ".join(base[:-12] + ["y"] * 12))]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (None, 1), (2, 1)}


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(5)
    passage = _text(rng, 60)
    rows = [(1, f"{_text(rng, 30)} {passage} {_text(rng, 9)}", 7), (2, f"{_text(rng, 12)} {passage}\n{_text(rng, 50)}", 7), (3, passage, 7), (4, _text(rng, 90), 7), (5, None, 7), (None, passage, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    found = {r.id: (r.start, r.words, r.first_id) for r in chunks.repeated_passages(docs).collect()}
    assert found.keys() == {2, 3}
    assert abs(found[2][0] - 12) <= 8 and found[2][1] >= 45 and found[2][2] == 1
    cut = {r.doc_id: r.text for r in chunks.without_repeats(docs).collect()}
    assert {k: cut[k] for k in (1, 4, 5, None)} == {r[0]: r[1] for r in rows if r[0] in (1, 4, 5, None)}
    assert len(cut[2].split()) <= 12 + 50 + 15


def test_passages_just_long_enough_are_found_exactly(spark):
    rng = random.Random(7)
    passages = [_text(rng, n) for n in (44, 45, 46, 51, 51, 51, 52, 60) * 5]
    rows = [(i, f"{_text(rng, 20)} {p} {_text(rng, 20)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{_text(rng, i)} x{i} {p} y{i} {_text(rng, 30)}") for i, p in enumerate(passages)]
    found = {(r.id, r.start, r.words, r.first_id) for r in chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {(100 + i, i + 1, len(p.split()), i) for i, p in enumerate(passages) if len(p.split()) >= 45}
    assert {(i, first) for i, _, _, first in found} == {(i, first) for i, _, _, first in want}
    assert found == want


def test_short_pieces_of_several_documents_are_no_passage(spark):
    rng = random.Random(9)
    patchwork = _text(rng, 300)
    pieces = [" ".join(patchwork.split()[at : at + 40]) for at in range(0, 280, 20)]
    docs = spark.createDataFrame([*enumerate(f"{_text(rng, 20)} {p} {_text(rng, 20)}" for p in pieces), (50, patchwork)], "doc_id long, text string")
    assert chunks.repeated_passages(docs).count() == 0
    assert {r.doc_id: r.text for r in chunks.without_repeats(docs).collect()}[50] == patchwork


def test_monotonous_passages_are_found(spark):
    rng = random.Random(6)
    runs = [("so", 60), ("so", 75), ("ka lo", 30), ("ka lo", 41), ("mi ru te", 20), ("mi ru te", 33)]
    rows = [(i, f"{_text(rng, 5 + i)} {' '.join([words_] * n)} {_text(rng, 9)}") for i, (words_, n) in enumerate(runs)]
    found = chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.first_id) for r in found} == {(1, 0), (3, 2), (5, 4)}


@pytest.mark.parametrize("size", [2, 3, 7, 12, 20, 45, 100])
def test_every_run_holds_a_chunk_and_few_chunks_change_on_insertion(size):
    rng = random.Random(size)
    text = [f"w{rng.randrange(500)}" for _ in range(3000)]
    chunker = chunks.Chunker(size)

    def digests(text: list[str]) -> list[int]:
        found = words.split_words(pa.array([" ".join(text)]))
        return chunker.chunks(found, found.hashes())[2].tolist()

    found = words.split_words(pa.array([" ".join(text[:1000]), " ".join(text[1000:])]))
    cuts, _, digest = chunker.chunks(found, found.hashes())
    runs = chunker.runs(found, cuts, np.ones(len(digest), bool))
    assert runs.tolist() == [*range(1001 - size), *range(1000, 3001 - size)]
    whole, changed = Counter(digests(text)), Counter(digests([*text[:1500], "new", *text[1500:]]))
    assert sum((whole - changed).values()) <= 2 * chunker.window + chunker.memory
    for at in range(0, 2900, 97):  # a run's chunks are those of the whole text, wherever it lies
        assert set(digests(text[at : at + size])) & set(whole)


def test_rows_with_one_id_lose_only_their_own_repeats(spark):
    rng = random.Random(12)
    passage, clean = _text(rng, 60), _text(rng, 80)
    rows = [(1, passage), (2, _text(rng, 10) + " " + passage), (2, clean)]
    left = {r.text for r in chunks.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {passage, clean} <= left and len(left) == 3


def test_mix_meets_targets_and_repeats(docs):
    mixed = mixing.mix_sources(docs).cache()
    by_source = mixed.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"), F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= r.most for r in by_source)
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r["size"] for r in by_source))
    assert mixing.mixed_documents(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_piece_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["a  b   c \n d's\n\n  x ", "  lead", "", " ", "é  12  !!  ??", "x\x1c y \x85 z", "a \u2003 b \u3000c \xa0 d", "", "end  ", "next \u4e2d é", "", "one <|endoftext|> two<|endoftext|>"]
    assert [x.tolist() for x in tokens.PartTokenizer(path).encode(pa.array(texts))] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    packed = packing.packed_documents(docs, path, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert ((packed.groupby("sequence_id").length.cumsum() - packed.length) == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 256
    assert packed.length.sum() == sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())


def test_tokenizer_remembers_only_parts_that_come_back():
    coder = tokens.PartTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array([" ".join(f"word{i}" for i in range(1000))])
    first = coder.encode(texts)[0].tolist()
    assert coder.memory.held < 20 * tokens.ENTRY_BYTES  # a few share a hash
    for limit in (coder.memory.limit, 1, 1):  # kept, moved to the older half, and found there
        coder.memory.limit = limit
        assert coder.encode(texts)[0].tolist() == first
        assert coder.memory.held > 900 * tokens.ENTRY_BYTES


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_whatever_mark_follows(name, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    coder, encoded = tokens.PartTokenizer(path), []
    encode = coder._encode
    monkeypatch.setattr(coder, "_encode", lambda parts: encoded.extend(parts) or encode(parts))
    texts = ["a river, a river. A river; the river\nThe river!\n\nriver... (river) river's 1.5, x\u0338. e\u0301, W\u030a)", "river:\r\n river .river,\u0338 river<|endoftext|>."]
    assert [x.tolist() for x in coder.encode(pa.array(texts))] == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert " river" in encoded and not {" river,", " river.", " river;", " river!", " river\nThe"} & set(encoded)


def test_packing_plan_uses_each_piece_once():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 40) for _ in range(5000))  # short enough for nearly full sequences
    plan = packing.packing_plan(counts, 64)
    used = Counter()
    for sizes, times in plan:
        assert sum(sizes) <= 64
        for s in sizes:
            used[s] += times
    assert used == counts
    assert sum(times for _, times in plan) <= 1 + -(-sum(k * v for k, v in counts.items()) // 64)


def _vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(4, 16))
    rows = [(i, [float(x) for x in centre[i % 4] + rng.normal(size=16) * (0.05 if i % 3 else 0.6)], i % 2) for i in range(150)]
    rows += [(150, rows[1][1], 1), (151, None, 1), (152, [], 0), (153, [0.0] * 16, 0), (154, [float("nan")] * 16, 0), (155, [None] * 16, 1), (156, rows[1][1], None), (157, [1.0, 2.0], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def _usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_near_vectors_equal_brute_force(spark):
    rows, table = _vectors(spark)
    links = {i: set() for i, *_ in rows}
    for i, a, x in rows:
        for j, b, y in rows:
            if i != j and x == y is not None and x is not None and _usable(a) and _usable(b) and any(a) and any(b) and len(a) == len(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links[i].add(j)
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (len(links[i]), component[i]) for i in links}


def test_near_vectors_of_a_label_that_fills_several_tiles_are_written_a_few_times_only(spark, monkeypatch):
    rng = np.random.default_rng(4)
    grid = rng.normal(size=(5000, 16))
    grid[2500:] = grid[:2500] + rng.normal(size=(2500, 16)) * 0.2
    written, write = [], vectors.materialize

    def counted(df, name):
        table = write(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(vectors, "materialize", counted)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(grid.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()}
    unit = grid / np.linalg.norm(grid, axis=1, keepdims=True)
    assert got == dict(enumerate(((unit @ unit.T >= 0.93).sum(1) - 1).tolist()))
    assert sum(written) < 4 * len(grid)


def test_top_k_equals_brute_force(spark):
    rows, table = _vectors(spark)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _ in rows if _usable(v)}
    got: dict = {}
    for r in topk.top_k(table, table.where("vec_id % 10 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.id))
    assert got == {q: sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5] for q in whole if q % 10 == 0}


@pytest.mark.parametrize("size", [2, 5, 6, 9])
def test_top_k_of_few_vectors_in_a_tight_cluster(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, [float(x) for x in 1 + rng.normal(size=8) * 0.01]) for i in range(size)]
    whole = [np.floor(np.array(v) * 256).astype(int) for _, v in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got: dict = {}
    for r in topk.top_k(table, table, 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.id))
    assert got == {q: sorted((-int(whole[i] @ whole[q]), i) for i in range(size) if i != q)[:5] for q in range(size)}


def test_cutoff_spares_most_full_scores():
    rng = np.random.default_rng(5)
    centre = rng.integers(-200, 200, (20, 32))
    rows = centre[np.arange(2000) % 20] + rng.integers(-20, 20, (2000, 32))
    queries, scores = rows[:40], rows[:40] @ rows.T
    parts, own = topk._partial_scores(queries, rows), np.arange(40)[:, None] == np.arange(2000)
    first = topk.best_entries(parts, own, 5)
    cutoffs = np.array([np.sort(s[w])[-5] for s, w in zip(scores, first, strict=True)])
    collected = topk.sufficient_entries(parts, own, cutoffs)
    assert (first | collected).sum() < 0.1 * scores.size
    assert not ((scores >= cutoffs[:, None]) & ~own & ~collected).any()
    assert topk.sufficient_entries(parts, own, np.full(40, np.iinfo(np.int64).min)).sum() == (~own).sum()


def test_language_model_prefers_text_like_its_corpus(spark, docs):
    scored = language_model.score_texts(docs, F.col("doc_id") < 150).collect()
    assert len(scored) == docs.count()
    blank = [r for r in scored if r.n_tokens == 1]
    assert len(blank) == 3 and all(r.score < 0 for r in scored)
    held_out = [r for r in scored if r.doc_id == 203]
    assert all(r.n_known == 1 and r.score > r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_uses_rare_pairs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 16)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 5000)
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 9000}" for _ in range(rng.randint(0, 300)))) for i in range(300)]
    texts = {i: ["", *t.split(), ""] for i, t in rows}
    pairs = Counter(p for i, t in texts.items() if i < 250 for p in zip(t[:-1], t[1:], strict=True))
    after, follows, count = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        after[a] += n
        follows[a] += 1
        count[b] += n
    total = sum(count.values())

    def share(a: str, b: str) -> float:
        single = (count[b] - 0.75 if count[b] else 0.75 * len(count)) / total
        return single * 0.75 * follows[a] / after[a] + max(pairs[a, b] - 0.75, 0) / after[a] if after[a] else single

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 250).collect()}
    assert got == pytest.approx({i: sum(np.log10(share(a, b)) for a, b in zip(t[:-1], t[1:], strict=True)) for i, t in texts.items()})


def test_language_model_counts_a_block_in_little_memory():
    rng, n = np.random.default_rng(1), 500_000
    row = language_model._block_row(0, [pa.array([1])], [np.append(words.mix(rng.integers(0, 50_000, n - 1).astype(np.uint64)), language_model.END)], [np.array([n])], [np.array([True])]).drop_columns(["ids"])
    block = language_model.Block(row.to_pylist()[0])
    pairs, first, place = block.pairs
    assert (pairs[1:] > pairs[:-1]).all() and (place[first] == np.arange(len(pairs))).all()
    assert len(pairs) == len(set(zip(block.before.tolist(), block.tokens.tolist(), strict=True)))
    tracemalloc.start()
    asked = sum(batch.num_rows for batch in language_model._ask_counts(4)(iter([row])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert asked == 8 and peak < 64 * n


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "enk", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(30)), k) for i in range(300) for k in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(table, F.col("doc_id") < 200).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in rows[200:]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_rare_languages_are_learned_beside_many_copies(spark):
    rng = random.Random(5)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "enk", "ung"], "cc": ["zy", "xe", "qua"]}

    def text(k: str) -> str:
        return " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(30))

    copied = [text("aa") for _ in range(20)]
    rows = [(copied[i % 20], "aa") for i in range(3000)] + [(text("bb"), "bb") for _ in range(1000)] + [(text("cc"), "cc") for _ in range(30)]
    held_out = [(text(k), k) for k in kinds for _ in range(20)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + held_out)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(table, F.col("doc_id") < len(rows), most_windows=100).collect()}
    assert np.mean([found[len(rows) + i] == k for i, (_, k) in enumerate(held_out)]) > 0.9


def test_toxic_texts_are_caught_anywhere(spark):
    rng = random.Random(6)

    def text(i: int) -> str:  # "grumblewort" stands for an insult
        parts = _text(rng, rng.randint(5, 200)).split()
        for _ in range(3 if i % 4 == 0 else 0):
            parts[rng.randrange(len(parts))] = "grumblewort" + rng.choice(["", "s", "y"])
        return " ".join(parts)

    rows = [(i, text(i)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert scores[900] == scores[901] == 0
    assert toxicity.keep_below(docs, model, 0.5).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0"), F.lit(True)) is None


def test_warc_round_trip_in_small_ranges(spark):
    long = "<p>é</p>" * 5000
    rows = [(1, "http://a/ b", long), (2, "http://b", long), (3, None, None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "u", "WARC/1.1\r\n\r\n" * 30)]
    rows += [(i, f"http://{i}", os.urandom(3000).hex()) for i in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    read = {r.record_id: r for r in warc.archive_pages(spark, pages, split_bytes=1000).collect()}
    assert len(read) == len(rows)
    for i, _, html in rows:
        record, payload = read[f"<urn:page:{i}>"], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:1>") if i == 2 else ("response", None))
        assert i == 2 or bytes(record.payload) == payload


def test_archives_are_read_by_many_tasks_and_each_record_once(spark, tmp_path):
    rng = random.Random(8)
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", _text(rng, 300)) for i in range(200)], "page_id long, url string, html string").coalesce(2)
    files = warc.write_warc(warc.page_records(pages), str(tmp_path / "archives"))
    found = warc.read_warc(files, split_bytes=5000).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.record_id for r in found) == sorted(f"<urn:page:{i}>" for i in range(200))
    assert len({r.task for r in found}) > 10


def test_top_k_takes_short_ids(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)], "vec_id int, embedding array<double>")
    found = topk.top_k(table, table.where("vec_id = 0"), 2, scale=1.0).collect()
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in found) == [(0, 1, 1, 1), (0, 2, 2, 1)]
