"""Packing of documents into training sequences, shortest pack first.

Documents are cut into full sequences and a remainder. The remainders are packed by the
histogram of their lengths, which has one entry for each length up to the limit however
many documents there are: the longest lengths are placed first, each into the emptiest
packs that have room, and packs with the same contents are one pattern with a count.
Documents then take their places in the patterns by their rank among equal lengths."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.textbatch import slices
from tessera.llm.word_tokens import encoder_source, per_text

#: Rows of one length are ranked in so many groups side by side.
RANK_GROUPS = 256


def packing_patterns(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a sequence) with their counts that hold every length of the
    histogram as often as it says. Lengths are from 1 to ``limit``."""
    packs: dict[int, Counter] = {}
    emptiest: list[int] = []

    def add(pattern: tuple[int, ...], used: int, count: int) -> None:
        if used not in packs:
            packs[used] = Counter()
            heapq.heappush(emptiest, used)
        packs[used][pattern] += count

    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left and emptiest and emptiest[0] + length <= limit:
            used = emptiest[0]
            pattern, count = packs[used].popitem()
            taken = min(left, count)
            if count > taken:
                packs[used][pattern] = count - taken
            if not packs[used]:
                del packs[used]
                heapq.heappop(emptiest)
            add((*pattern, length), used + length, taken)
            left -= taken
        if left:
            add((length,), length, left)
    return [x for by_pattern in packs.values() for x in by_pattern.items()]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int) -> DataFrame:
    """Every document's ids, with ``end_id`` last, cut into spans of ``limit`` and the
    rest: doc_id, start, length, ids_crc32 and doc_tokens."""
    encoder = encoder_source(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                ids, bounds = encoder().encode(rows.column(1))
                found = [
                    (name, at, min(limit, len(own) - at), zlib.crc32(own[at : at + limit]), len(own))
                    for name, own in zip(rows.column(0).to_pylist(), per_text(ids, bounds, end_id), strict=True)
                    for at in range(0, len(own), limit)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limit: int = 2048) -> DataFrame:
    """Place all of ``docs`` (doc_id, text) in sequences of at most ``limit`` ids.

    One row for each piece: doc_id, start (ids of the document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset, its place in the sequence. The pieces
    of a sequence follow one another without a gap. A null text counts as empty and
    takes one id, the end id. Rows that repeat a doc_id are packed one by one. Other
    columns are ignored."""
    pieces = stage(document_pieces(docs, tokenizer, end_id, limit), "pieces")
    # At most one row for each length up to the limit.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    first, keys, sequence, offset = 0, [], [], []
    taken: Counter = Counter()
    for pattern, count in packing_patterns(histogram, limit):
        at = 0
        for length in pattern:
            keys.append((length, taken[length]))
            sequence.append(first)
            offset.append(at)
            taken[length] += count
            at += length
        first += count
    order = sorted(range(len(keys)), key=keys.__getitem__)
    begins = np.array([keys[i][0] << 44 | keys[i][1] for i in order], np.int64)
    sequences, offsets = np.array(sequence, np.int64)[order], np.array(offset, np.int64)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << 44 | rank.to_numpy()
        slot = np.searchsorted(begins, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + key - begins[slot], "offset": offsets[slot]})

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("group", group)
    sizes = grouped.groupBy("length", "group").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start")) - 1
    ranked = grouped.withColumn("own", own).join(sizes.select("length", "group", earlier.alias("earlier")), ["length", "group"])
    return ranked.withColumn("place", place("length", F.col("own") + F.col("earlier"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"
    )
