"""Jobs over a folder of tables: each operator with its production settings, on a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import alignment, chunks, jaccard, language_id, language_model, merkle, mixing, packing, token_files, topk, toxicity, vectors, warc
from logtally.sources.tables import read_table


def _fold(column: str, folds: int) -> Column:
    """A fixed fold for each id, by the checksum of its text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, the byte-level one unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of them is held out from training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    packed = packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), 2048)
    return packed.withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that are nearly equal, as groups of which the first is kept."""
    found = vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that an earlier document has already."""
    found = chunks.repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "words", F.col("first_id").alias("first_doc_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, as groups."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), percent=80, shingle=5).select("doc_id", "n_shingles", "component_id")


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a model of the corpus; a seventh is held out from training."""
    held_out = _fold("doc_id", 7) == 2
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter is held out from training."""
    held_out = _fold("doc_id", 4) == 2
    found = language_id.identify_languages(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    page_type = pages.schema["page_id"].dataType.simpleString()
    records = warc.archive_pages(spark, pages)

    def page(urn: str) -> Column:
        number = F.regexp_extract(urn, "^<urn:page:(.*)>$", 1)
        return F.when(number != "", number).cast(page_type)

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A root digest for all documents, each document's proof, and whether the proof exposes lost line breaks.

    Half of the documents are checked with a text that has lost its line
    breaks, so those that had any must fail.
    """
    docs = read_table(spark, tables_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.when(_fold("doc_id", 2) == 0, leaf(F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), altered.alias("altered"))
    proofs = merkle.manifest(leaves, group="source", key="doc_id", digest="leaf")
    found = proofs.withColumn("folded_root", merkle.folded_root(F.coalesce("altered", "leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, written to compact binary files and read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    stored = token_files.tokens_through_files(spark, docs, tokenizer_path("word_bpe_49k.json"))
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    found = alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
