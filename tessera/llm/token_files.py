"""Token-id files: whole corpora as packed integers, in ascending document order.

A file set is a Parquet table in which each row is a segment: the ids of some whole
documents in a row, packed by Simple-8b, with the documents' numbers and ends beside
them. ``part`` and ``segment`` order the rows; ``before`` counts the ids of earlier
segments of the same part."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import simple8b
from tessera.llm.textbatch import slices
from tessera.llm.word_tokens import encoder_source, per_text

SEGMENT_IDS = 1 << 18
SCHEMA = (
    "part int, segment int, before long, doc_ids array<long>, ends array<long>, "
    "words binary, offsets binary, escapes binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file ``tokenizer``, append
    ``end_id`` to each document and write the ids to ``path``, which must not exist.

    A null text counts as empty and has only the end id. Rows that repeat a doc_id
    follow one another; rows without doc_id come first. Other columns are ignored."""
    encoder = encoder_source(docs.sparkSession, tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held, names, size = [], [], 0

        def flush() -> pa.RecordBatch:
            packed = simple8b.encode(np.concatenate(held))
            row = {
                "part": part, "segment": number, "before": before, "doc_ids": names,
                "ends": np.cumsum([len(x) for x in held]).tolist(), "words": packed.words.astype("<u8").tobytes(),
                "offsets": packed.offsets.astype("<i8").tobytes(), "escapes": packed.escapes.astype("<u8").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for rows in slices(batch):
                ids, bounds = encoder().encode(rows.column(1))
                for name, own in zip(rows.column(0).to_pylist(), per_text(ids, bounds, end_id), strict=True):
                    held.append(own)
                    names.append(name)
                    size += len(own)
                    if size >= SEGMENT_IDS:
                        yield flush()
                        number, before = number + 1, before + size
                        held, names, size = [], [], 0
        if held:
            yield flush()

    arrow = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("offsets", pa.binary()), ("escapes", pa.binary()),
    ])
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SCHEMA).write.parquet(path)


def segment_ids(ends: list[int], words: bytes, offsets: bytes, escapes: bytes) -> np.ndarray:
    """All ids of one segment."""
    read = lambda data, kind: np.frombuffer(data, kind)
    packed = simple8b.Packed(read(words, "<u8"), read(offsets, "<i8"), read(escapes, "<u8"), ends[-1])
    return simple8b.decode(packed).astype("<u4")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row for each document of a file set: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 and, if wanted, token_ids as an array."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One row for each part, so a single ordered window over them stays small.
    parts = rows.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    first = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", first.alias("first"))
    shape = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = segment_ids(row["ends"], row["words"], row["offsets"], row["escapes"])
                ends = np.array(row["ends"])
                starts = np.append(0, ends[:-1])
                cut = [ids[a:z] for a, z in zip(starts, ends, strict=True)]
                columns = [
                    pa.array([row["part"]] * len(cut), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"]), pa.array(ends - starts),
                    pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                ]
                names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    found = rows.mapInArrow(documents, shape + (", token_ids array<long>" if with_ids else ""))
    return found.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("first")).drop("part", "first")
