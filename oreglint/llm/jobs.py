"""The operators applied to the tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

Binary and text results are returned as digests, so that they stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oreglint.llm import (bpe, html_text, importance, language_model, near_duplicates, near_vectors, neighbours, packing, quality,
                         top_k, toxicity, vectors, whitening)
from oreglint.llm.storage import table

#: How the rank files' vocabularies split texts into pieces.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Training sequences, in bytes of text.
SEQUENCE_SIZES = (2048, 4096, 8192, 16384, 32768)
#: One vector in so many is a query.
QUERY_STEP = 50


def share_of_ids(doc_id: str, parts: int) -> Column:
    """The part, from 0, that a document falls into by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five others of largest integer inner product for every 50th vector."""
    rows = top_k.quantised(table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_k.search(rows, F.col("vec_id") % QUERY_STEP == 0, 5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_documents(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    scored = quality.score_documents(table(spark, data_dir, "documents"), labels, share_of_ids("doc_id", 5) != 0)
    return scored.select("doc_id", (share_of_ids("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and toxic spans of all documents, learned from four fifths of the labels."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score_documents(table(spark, data_dir, "documents").select("doc_id", "text"), labels, share_of_ids("doc_id", 5) != 0)
    return scored.select("doc_id", (share_of_ids("doc_id", 5) == 0).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near others by cosine for every 50th vector, found through a k-means tree."""
    rows = vectors.usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.search(rows, F.col("vec_id") % QUERY_STEP == 0, 5)


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of all documents, and the texts that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = bpe.read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")
    coded = bpe.round_trip(spark, tokens, PIECE_PATTERN)("text")
    rows = table(spark, data_dir, "documents").select("doc_id", coded.alias("coded"))
    return rows.select("doc_id", bpe.n_ids(F.col("coded.ids")).alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                       F.sha2("coded.data", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of several sizes."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_documents(docs.select("doc_id", F.octet_length("text").alias("length")), SEQUENCE_SIZES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    scores = language_model.score_texts(table(spark, data_dir, "documents"), share_of_ids("doc_id", 10) != 0)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/1024, on their eight leading principal components."""
    rows = vectors.usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return whitening.whiten(rows.withColumn("vector", F.transform("vector", lambda x: (F.floor(x * 1024) + 100_000).cast("double"))), 8)


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all documents that is drawn for its likeness to the benchmark texts."""
    return importance.draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates, from cosine 0.98 within one label, that each embedding belongs to."""
    return near_vectors.group_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", 0.98)
