"""Bounded training samples of labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of the longest texts that a fit learns from, unless told otherwise.
LONGEST = 20_000


def training_sample(docs: DataFrame, labels: DataFrame, size: int, longest: int = LONGEST) -> tuple[pa.Array, list[int]]:
    """Texts and 0/1 labels of at most ``size`` documents of each label, without texts of more
    than ``longest`` characters: together they bound what reaches the driver.

    ``labels`` has doc_id and label. The choice depends on a hash of doc_id alone, so it
    is the same however the tables are partitioned."""
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    order = F.xxhash64("doc_id")
    drawn = [known.where(F.col("label") == x).orderBy(order, "doc_id").limit(size) for x in (0, 1)]
    # At most 2 * size rows of two numbers.
    chosen = F.broadcast(drawn[0].union(drawn[1]).dropDuplicates(["doc_id"]))
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text").join(chosen, "doc_id")
    found = texts.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").select("text", "label").toArrow()
    return found["text"].combine_chunks(), found["label"].to_pylist()
