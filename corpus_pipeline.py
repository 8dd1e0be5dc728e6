"""From raw documents to packed training sequences.

Toxic and low-quality documents go, one document of each group of near-duplicates stays,
and the rest is packed into sequences.  Each stage's result is written to the session's
shared folder and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreglint.llm import near_duplicates, packing, quality, toxicity
from oreglint.llm.jobs import SEQUENCE_SIZES
from oreglint.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.score_documents(docs, labels, F.lit(True)).where("toxicity.score < 0.5").drop("toxicity")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality.score_documents(docs, labels, F.lit(True)).where("quality_score >= 0.5").drop("quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates; of rows that repeat an id, one stays."""
    groups = near_duplicates.group_documents(docs)
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")
    # Rows without an id repeat none.
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("nameless", nameless).dropDuplicates(["doc_id", "nameless"]).drop("nameless")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs.select("doc_id", F.octet_length("text").alias("length")), SEQUENCE_SIZES)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
