"""Corpus jobs over a folder of Parquet tables: ``run_*(spark, tables_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label). Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (chat_masks, decontaminate, html_density, license_scan, multi_index, quality, resampling,
                            sentencepiece_lattice, simhash, substring_dedup, token_store, toxicity, vector_codes)
from ledgerline.llm.sampling import fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the spans removed from it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).withColumn("n_removed", F.size("removed"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_density.extract(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other values."""
    return decontaminate.find_leaks(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return multi_index.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold("doc_id", 3) == 1
    model = toxicity.fit(spark, docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold("doc_id", 5) == 0
    weights = quality.fit(spark, docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: position, length and checksum of each document."""
    return token_store.token_digests(spark, _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(spark, _table(spark, tables_dir, "documents"))


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan.scan(_table(spark, tables_dir, "documents"))


def run_sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    model = sentencepiece_lattice.load(_tokenizer("piece_bpe_32k.model"))
    docs = sentencepiece_lattice.encode(spark, _table(spark, tables_dir, "documents").select("doc_id", "text"), model, check=True)
    return docs.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "round_trip")


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, their errors, and a digest of the codebooks."""
    codes, books = vector_codes.compress(spark, _table(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """All conversations formatted as tokens with a loss mask, and digests of what reads back from them."""
    return chat_masks.chat_digests(conversations, _tokenizer("byte_bpe_50k.json"))


def run_importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the tenth drawn by it."""
    return resampling.resample(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
