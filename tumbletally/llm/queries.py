"""Corpus jobs over the tables of one folder; each returns one row per input row or finding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbletally.llm import toxicity
from tumbletally.llm.backoff_scores import backoff_scores
from tumbletally.llm.ball_tree import top_inner_products
from tumbletally.llm.common import read
from tumbletally.llm.decontaminate import find_passages
from tumbletally.llm.licenses import scan_licenses
from tumbletally.llm.mixture import mix_sources
from tumbletally.llm.near_duplicates import near_duplicate_classes
from tumbletally.llm.page_text import extract_main_text
from tumbletally.llm.personal_data import KINDS, count_kind, digest, find_personal_data
from tumbletally.llm.pieces import decode_pieces, encode_pieces, read_model
from tumbletally.llm.repeated_text import remove_repeated_text


def is_held_out(doc_id: str = "doc_id"):
    """A third of the documents, told by the checksum of the id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    documents = read(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, tables_dir, "labels").where(~is_held_out()))
    return (toxicity.score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, against all other vectors."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and signature matches of every document."""
    return scan_licenses(read(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, tables_dir, "pages"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the place and the edits."""
    return find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    return mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stupid-backoff score of every document under the counts of the whole corpus."""
    return backoff_scores(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [count_kind("base", k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(digest("base"), 256).alias("base_sha256"), digest("spans").alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a checksum of the rest."""
    return remove_repeated_text(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Checksums of every document's piece ids and of the text they decode to.

    The model is a SentencePiece file, by default the 32,000-piece one in ``TOKENIZER_DIR``.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(read(spark, tables_dir, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"), "n_bytes")
