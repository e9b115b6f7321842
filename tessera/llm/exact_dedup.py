"""Exact duplicates found through a cuckoo-filter index of text digests.

The index is split by digest into buckets, each a small cuckoo filter beside the stored
keys of its live digests. The filter answers most lookups of new texts without touching
the keys; a hit is verified against them. Live digests can be inserted and deleted, and
a filter that overflows is rebuilt at twice the size from the stored keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

SLOTS = 4
MAX_MOVES = 200
#: Live digests that one bucket of the index should hold at most.
BUCKET_KEYS = 200_000
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class CuckooFilter:
    """A set of digests in 16-bit fingerprints, with rare false hits and no misses."""

    def __init__(self, capacity: int):
        self.rows = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.9))))
        self.table = [0] * (self.rows * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        one = int.from_bytes(digest[10:16], "little") & (self.rows - 1)
        return mark, one, self._other(one, mark)

    def _other(self, row: int, mark: int) -> int:
        return row ^ ((mark * 0x5BD1E995) >> 7 & (self.rows - 1))

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return mark in self.table[one * SLOTS : one * SLOTS + SLOTS] or mark in self.table[two * SLOTS : two * SLOTS + SLOTS]

    def _put(self, row: int, old: int, new: int) -> bool:
        for i in range(row * SLOTS, row * SLOTS + SLOTS):
            if self.table[i] == old:
                self.table[i] = new
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """False if there was no room; the filter has then lost a fingerprint and must
        be rebuilt from the stored keys."""
        mark, row, two = self._places(digest)
        if self._put(row, 0, mark) or self._put(two, 0, mark):
            return True
        for move in range(MAX_MOVES):
            at = row * SLOTS + move % SLOTS
            mark, self.table[at] = self.table[at], mark
            row = self._other(row, mark)
            if self._put(row, 0, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one fingerprint of a digest that was inserted before."""
        mark, one, two = self._places(digest)
        if not self._put(one, mark, 0):
            self._put(two, mark, 0)


class DigestIndex:
    """Live digests with the number of their rows and the row that stays for each."""

    def __init__(self, capacity: int = 1024):
        self.filter = CuckooFilter(capacity)
        self.capacity = capacity
        self.keys: dict[bytes, tuple[int | None, int]] = {}

    def _insert(self, digest: bytes) -> None:
        if len(self.keys) > self.capacity or not self.filter.insert(digest):
            self._resize()

    def _resize(self) -> None:
        while True:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            if all(map(self.filter.insert, self.keys)):
                return

    def add(self, digest: bytes, row: int | None, count: int = 1) -> None:
        """Count ``count`` more rows of a digest, the largest of which is ``row``."""
        if digest in self.filter and digest in self.keys:
            kept, size = self.keys[digest]
            self.keys[digest] = (row if kept is None or row is not None and row > kept else kept, size + count)
        else:
            self.keys[digest] = (row, count)
            self._insert(digest)

    def remove(self, digest: bytes, count: int = 1) -> None:
        """Take ``count`` rows of a digest away; without rows it is live no longer."""
        if digest in self.filter and digest in self.keys:
            kept, size = self.keys[digest]
            if size > count:
                self.keys[digest] = (kept, size - count)
            else:
                del self.keys[digest]
                self.filter.delete(digest)


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), A_TO_Z, A_TO_Z.lower())


def _add_all(index: DigestIndex, batch: pa.RecordBatch) -> None:
    for digest, row, count in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
        index.add(digest, row, count)


def _entries(index: DigestIndex) -> Iterator[pa.RecordBatch]:
    if index.keys:
        rows, counts = zip(*index.keys.values(), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(index.keys), pa.binary()), pa.array(rows, pa.int64()), pa.array(counts, pa.int64())],
            ["digest", "keep_id", "group_size"],
        )


def live_digests(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) for every distinct digest of (digest, doc_id).

    Each task first gathers the rows it reads in an index of its own, so a digest that a
    third of all rows share reaches its bucket as one row from each task."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            _add_all(index, batch)
            if len(index.keys) >= BUCKET_KEYS:
                yield from _entries(index)
                index = DigestIndex()
        yield from _entries(index)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, bucket = DigestIndex(), None
        for batch in batches:
            marks = batch.column(3).to_numpy()
            cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1), len(marks)]
            for a, z in zip(cuts[:-1], cuts[1:], strict=True):
                if z > a and marks[a] != bucket:
                    yield from _entries(index)
                    index, bucket = DigestIndex(), marks[a]
                _add_all(index, batch.slice(a, z - a))
        yield from _entries(index)

    shape = "digest binary, keep_id long, group_size long"
    partial = stage(digests.select("digest", "doc_id", F.lit(1).cast("long")).mapInArrow(gather, shape), "digests")
    buckets = max(1, -(-partial.count() // BUCKET_KEYS))
    bucket = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(buckets))
    return (
        partial.withColumn("bucket", bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge, shape)
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, digest (SHA-256 of the
    text with A-Z in lower case), keep_id, group_size and kept.

    Of rows with equal texts the one with the largest doc_id stays. Null counts as an
    empty text. Rows without doc_id stay only where no row of the group has one; rows
    that repeat a doc_id and its text are all marked alike. Other columns are ignored."""
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
    )
    digests = stage(digests, "digests")
    return digests.join(live_digests(digests), "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
