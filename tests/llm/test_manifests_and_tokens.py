"""The dataset manifest, token files and token alignment against plain versions and round trips. All texts are made up for the tests."""

from __future__ import annotations

import io
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import alignment, merkle, queries, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, group int, index long, block string, row int"
TEXTS = [
    "Plain words, and some  double  spaces.\n\nA new line\r\n", None, "", " ", "\n", " leading", "trailing ", "tab\tand\vfeed\f", "a", "<|endoftext|> x<|startoftext|>y </s><s>",
    "Ünï çødé ßtraße 日本語 テスト　全角  nbsp  em", "▁ marks", "NUL\x00 inside", "emoji 👩‍👩‍👧 é é \U0001f600", "don't WE'LL it's", "x" * 30_000, "word " * 9_000, "12345 67 8", "a\u0085b  c", "ﬁ ² Ⅷ",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, a source that holds most rows, one with a single row, null and repeated ids, and columns named as the operators' own."""
    rows = [(i * 7 % 101, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else "s", None if t is None else len(t)) for i, t in enumerate(TEXTS)]
    rows += [(200 + i, f"filler text {i % 50}\nof a large source", "de", "big", i) for i in range(400)]
    rows += [(900, "alone", "de", "Ä", 5), (901, "also alone", None, "a", 0), (None, "no id", None, "s", 1), (201, "same id", "de", "big", 2), (201, "same id", "de", "big", 2)]
    return spark.createDataFrame([(*r, "x", 1, 5, "b", 2) for r in rows], SCHEMA).repartition(6)


@pytest.fixture
def tables(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _plain_tree(leaves: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, level by level."""
    siblings, level, place = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, p in enumerate(place):
            run = level[p // arity * arity : p // arity * arity + arity]
            siblings[i] += run[: p % arity] + run[p % arity + 1 :]
        level = [_h(*level[k : k + arity]) for k in range(0, len(level), arity)]
        place = [p // arity for p in place]
    return level[0], siblings


def _leaf(row, text) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)))


def _plain_manifest(rows) -> Counter:
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text), r))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree([leaf for *_, leaf, _ in sorted(groups[s], key=lambda x: x[:3])], 3) for s in order}
    root, above = _plain_tree([trees[s][0] for s in order], 3)
    out = Counter()
    for s, top in zip(order, above, strict=True):
        for (*_, leaf, r), mine in zip(sorted(groups[s], key=lambda x: x[:3]), trees[s][1], strict=True):
            altered = zlib.crc32(str("" if r.doc_id is None else r.doc_id).encode()) % 2 == 0 and "\n" in (r.text or "")
            out[r.doc_id, leaf, trees[s][0], root, _h(*mine, *top), not altered] += 1
    return out


@pytest.mark.parametrize("block", [merkle.BLOCK_LEAVES, 9])
def test_manifest_equals_a_plain_tree_and_exposes_changes(spark, docs, tables, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)  # small blocks, so that their roots are appended several times
    found = queries.dataset_manifest(spark, tables).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == _plain_manifest(docs.collect())
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_growing_tree_extends_earlier_proofs():
    for arity in (2, 3, 5):
        for n in range(1, 40):
            leaves = [_h(str(i)) for i in range(n)]
            tree = merkle.GrowingTree(arity)
            proofs = [tree.append(x) for x in leaves]
            root, siblings = _plain_tree(leaves, arity)
            assert tree.close() == root
            for leaf, proof, mine in zip(leaves, proofs, siblings, strict=True):
                assert "".join(b + a for b, a in proof) == "".join(mine)
                for before, after in proof:
                    leaf = _h(before, leaf, after)
                assert leaf == root


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([0], [7] * 5000, [2**32 - 1, 0], rng.integers(0, 50_000, 9000), np.append(rng.integers(0, 9, 4000), [2**32 - 1, 2**31])):
        ids = np.array(ids, np.uint32)
        for share in (0.0, 0.5, 0.95, 1.0):
            coded = [token_files.encode_block(ids[k : k + token_files.BLOCK], share) for k in range(0, len(ids), token_files.BLOCK)]
            assert np.array_equal(np.concatenate([token_files.decode_block(c) for c in coded])[: len(ids)], ids)


def test_token_file_reads_any_range():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 9000, 200)
    ids = rng.zipf(1.3, sizes.sum()).clip(0, 2**32 - 1).astype(np.uint32)

    class Kept(io.BytesIO):
        def close(self) -> None:
            self.kept = self.getvalue()

    kept = Kept()
    writer = token_files.TokenFileWriter(kept)
    for part in np.split(ids, np.cumsum(sizes)[:-1]):
        writer.add(part)
    writer.close(pa.table({"id": pa.array(range(200)), "n_tokens": pa.array(sizes)}))
    file = token_files.TokenFile(pa.BufferReader(kept.kept))
    assert file.tokens == len(ids) and file.ends[-1] == len(ids)
    for _ in range(50):
        a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        assert np.array_equal(file.ids(a, b), ids[a:b])
    assert len(kept.kept) < 3.5 * len(ids)


@pytest.mark.parametrize("split", [1 << 24, 500])
def test_token_files_return_every_document_in_order(spark, docs, split, tmp_path):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    found = sorted(token_files.read_token_files(files, split=split).collect(), key=lambda r: r.start)
    assert Counter((r.id, bytes(r.ids)) for r in found) == Counter(
        (r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in docs.collect()
    )
    ids = [-1 if r.id is None else r.id for r in found]
    assert ids == sorted(ids)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def _plain_alignment(rows) -> dict:
    """Aligned by comparing all tokens of the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(queries.tokenizer_path()), SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    counts, found = Counter(), []
    for r in rows:
        text = r.text or ""
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append((r.doc_id, 0, 0, [], ""))
            continue
        groups, links, i, j, at, bt, first = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(ids_a) or j < len(ids_b):
            if at <= bt:
                at, i = at + len(bytes_a[i]), i + 1
            else:
                bt, j = bt + len(bytes_b[j]), j + 1
            if at == bt:
                groups.append(f"{','.join(map(str, ids_a[first[0]:i]))}|{','.join(map(str, ids_b[first[1]:j]))}")
                links.append((ids_a[i - 1], ids_b[j - 1]))
                first = (i, j)
        counts.update(links)
        found.append((r.doc_id, len(ids_a), len(ids_b), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return Counter((i, x, y, len(ls), len(ls), sum(counts[p] == most[p[1]] for p in ls), sum(counts[p] for p in ls), _h(g) if g else "") for i, x, y, ls, g in found)


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 1])
def test_alignment_equals_a_plain_walk(docs, block_bytes):
    found = alignment.align_tokenizers(docs, queries.tokenizer_path(), queries.tokenizer_path("piece_bpe_32k.model"), block_bytes=block_bytes)
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.select(*columns).collect())) == _plain_alignment(docs.collect())


def test_alignment_job_returns_a_row_for_each_document(spark, docs, tables):
    assert Counter(map(tuple, queries.aligned_tokens(spark, tables).collect())) == Counter(
        (i, a, b, g, n, best, total, sha) for (i, a, b, g, n, best, total, sha), k in _plain_alignment(docs.collect()).items() for _ in range(k)
    )


def test_links_are_summed_in_little_memory():
    sizes = np.array([0, 1, 3_000_000, 0, 999_999, 0])
    number = np.arange(sizes.sum(), dtype="<i4") % 7
    ends = np.append(0, np.cumsum(sizes))
    links = pa.array([number[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    rows = pa.table({"id": range(6), "n_links": sizes, "block": [0] * 6, "links": links})
    pairs = pa.table({"asked_by": [0] * 7, "number": range(7), "count": [5, 1, 8, 2, 9, 4, 3], "is_best": [1, 0, 1, 0, 0, 1, 1]})
    tracemalloc.start()
    try:
        found = alignment._weigh_links((0,), rows, pairs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    for name, column in (("n_best", "is_best"), ("count_sum", "count")):
        values = pairs.column(column).to_numpy()
        assert found.column(name).to_pylist() == [values[number[a:b]].sum() for a, b in zip(ends[:-1], ends[1:])]
    assert most < 8 * len(number)  # less than one whole number for each link


def test_groups_can_be_kept(spark):
    docs = spark.createDataFrame([(1, "an unbelievable día"), (2, None)], "doc_id int, text string")
    found = {r.id: r for r in alignment.align_tokenizers(docs, queries.tokenizer_path(), queries.tokenizer_path("piece_bpe_32k.model"), keep_groups=True).collect()}
    assert _h(found[1].groups) == found[1].groups_sha256
    assert found[2].groups == found[2].groups_sha256 == ""


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    for job in (queries.dataset_manifest, queries.stored_token_ids, queries.aligned_tokens):
        assert job(spark, str(tmp_path)).count() == 0
