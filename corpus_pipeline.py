"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and all documents that the stage before kept.
``run`` writes every stage's result to the shared folder before the next one reads it, so
a lost executor never costs more than one stage's open tasks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import exact_duplicates, normalised
from tessera.llm.jobs import training_labels
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import quality_scores
from tessera.llm.staging import stage
from tessera.llm.toxicity import toxicity_scores
from tessera.operators.dedup import latest_per_key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely not toxic than toxic."""
    labels = training_labels(spark, data_dir, "toxic", 5, 0)
    return toxicity_scores(docs, labels).where("toxicity < 0.5").drop("toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    labels = training_labels(spark, data_dir, "quality", 3, 1)
    return quality_scores(docs, labels).where("quality >= 0.5").drop("quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text, disregarding case: repeated rows count as copies too."""
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "digest").distinct()
    marked = docs.withColumn("_digest", digest)
    found = marked.join(kept, (F.col("_digest") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return latest_per_key(found, ["_digest"], [F.col("doc_id")]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles. Rows
    without doc_id are in no group and stay."""
    kept = near_duplicates(docs, words=5, percent=80).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents' token ids in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, limit=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
