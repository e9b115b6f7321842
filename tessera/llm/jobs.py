"""Jobs over the tables documents, pages and labels of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.line_dedup import drop_repeated_passages
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import quality_scores
from tessera.llm.repeated_phrases import drop_repeated_words
from tessera.llm.search import search
from tessera.llm.sentencepiece_lattice import encode_documents
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.toxicity import toxicity_scores
from tessera.sources.store import tables_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part_of(parts: int) -> Column:
    """A fixed part of the documents, from 0 to ``parts`` - 1, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def training_labels(spark: SparkSession, data_dir: str, label: str, parts: int, held_out: int) -> DataFrame:
    """(doc_id, label) of all labelled documents outside the held-out part."""
    return _table(spark, data_dir, "labels").where(_part_of(parts) != held_out).select("doc_id", F.col(label).alias("label"))


def _with_decision(scored: DataFrame, score: str, parts: int, held_out: int) -> DataFrame:
    return scored.select(
        "doc_id", (_part_of(parts) == held_out).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document. A fifth of the labelled documents is held out
    of the fit and marked, to measure the scores on."""
    labels = training_labels(spark, data_dir, "toxic", 5, 0)
    return _with_decision(toxicity_scores(_table(spark, data_dir, "documents"), labels), "toxicity", 5, 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A third of the labelled documents is held out
    of the fit and marked, to measure the scores on."""
    labels = training_labels(spark, data_dir, "quality", 3, 1)
    return _with_decision(quality_scores(_table(spark, data_dir, "documents"), labels), "quality", 3, 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, directly or
    through others, with the one that stays."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, disregarding case, with the one that stays."""
    found = exact_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into training sequences of 2,048."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, limit=2048)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files to the shared folder, then list from the
    files where each document lies and a checksum of its ids."""
    path = f"{tables_root(spark)}/tessera/token_files/{uuid.uuid4().hex}"
    write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path, with_ids=False)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later repeats of passages of 50 words or more."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, grain=25)


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the words of any 20 in a row that stand earlier in the corpus:
    how many there were and went, and a checksum of those that are left."""
    found = drop_repeated_words(_table(spark, data_dir, "documents"), window=20)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match best for every twentieth document, whose whole text
    is the query; it finds itself among them."""
    docs = _table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries, k=10)
