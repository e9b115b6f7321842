"""Near-duplicate groups from bottom-k sketches, confirmed on full shingle sets.

One hash function orders all shingles; a text's sketch is its ``SKETCH`` smallest
values. Inverted lists of retained values (the ``INDEXED`` smallest, two neighbours at
a time, which keeps lists of frequent phrases short) yield candidate pairs. The
smallest values of both sketches together estimate the similarity and filter the
candidates, and the exact Jaccard similarity of the full sets decides.

Texts with equal shingle sets are one class from the start, so copies cost nothing
later. In lists of more than ``SHORT_LIST`` classes, all are first compared with two of
them only; after linked texts are merged, those that are still apart in such a list and
may be linked are compared in full, in blocks. At a similarity of exactly 0.8, two sets
share no list or are parted by the estimate with a probability of about 3 in a million in
all, less above that, and never if their union has up to INDEXED shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.staging import stage
from tessera.llm.textbatch import lower_ascii, mix, slices, span_hashes, utf8, word_spans

SKETCH = 64
INDEXED = 16
SHORT_LIST = 16
BLOCK = 1024
#: Six standard deviations of an estimate from 64 values at a similarity of 0.8.
MARGIN = 0.3


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles. Fewer
    words count as one shingle; a text without words has none."""
    data, bounds = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, bounds)
    hashes = span_hashes(data, starts, ends)
    odd = np.uint64(0x9E3779B97F4A7C15)
    rolled = hashes
    for k in range(1, words):
        rolled = mix(rolled[:-1] * odd + hashes[k:]) if len(rolled) > 1 else rolled[:0]
    for a, z in zip(first[:-1], first[1:], strict=True):
        if z - a >= words:
            own = np.sort(rolled[a : z - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif z > a:
            yield np.frombuffer(hashlib.blake2b(hashes[a:z].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield hashes[:0]


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch): the size and a 128-bit digest of each
    text's shingle set, and its smallest hashes as unsigned 64-bit integers."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [
                    (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:SKETCH].tobytes())
                    for s in shingle_sets(part.column(1), words)
                ]
                size, digest, low = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(low, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        make, "doc_id long, n_shingles long, set_id binary, sketch binary"
    )


def _list_keys(classes: DataFrame) -> DataFrame:
    """(key, node): the inverted lists that a class belongs to."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [], []
            for node, low in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                v = np.frombuffer(low, np.uint64)[:INDEXED]
                keys.append(mix(v[:-1] * np.uint64(3) + v[1:]))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"]
                )

    return classes.select("node", "sketch").mapInArrow(make, "key long, node long")


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row. Rows hold ascending values, filled
    up with the largest 64-bit number. Of the smallest values of a union, the share that
    lies in both sketches estimates the share of the union that lies in both sets."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    filler = both == np.iinfo(np.uint64).max
    repeat = np.zeros(both.shape, bool)
    repeat[:, 1:] = (both[:, 1:] == both[:, :-1]) & ~filler[:, 1:]
    rank = np.cumsum(~repeat & ~filler, axis=1)
    seen = (rank <= a.shape[1]) & ~filler
    return (repeat & seen).sum(axis=1) / np.maximum(1, (~repeat & seen).sum(axis=1))


def _matrix(column: pd.Series | list) -> np.ndarray:
    out = np.full((len(column), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    for i, low in enumerate(column):
        v = np.frombuffer(low, np.uint64)
        out[i, : len(v)] = v
    return out


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose sketches allow the wanted similarity."""
    side = lambda x: classes.select(F.col("node").alias(x), F.col("sketch").alias(f"low_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(_sizes_allow(threshold))

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(estimate(_matrix(a), _matrix(b)))

    return joined.where(similarity("low_a", "low_b") >= threshold - MARGIN).select("a", "b")


def _sizes_allow(threshold: float) -> Column:
    return F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(threshold - 1e-9)


def full_sets(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(node, shingles) with the whole shingle set of each of the distinct ``nodes``.
    ``docs`` has one text for each node."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    wanted = docs.join(nodes.select(F.col("node").alias("doc_id")), "doc_id").select("doc_id", "text")
    return stage(wanted.mapInArrow(full, "node long, shingles binary"), "shingles")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets overlap by ``percent`` of their
    union or more, in whole-number arithmetic."""

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, np.uint64)
        return pd.Series([len(np.intersect1d(read(x), read(y), assume_unique=True)) for x, y in zip(a, b, strict=True)])

    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, words)
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))
    total = (F.length("set_a") + F.length("set_b")) / 8
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("both", common("set_a", "set_b"))
        .where(F.col("both") * 100 >= (total - F.col("both")) * percent)
        .select("a", "b")
    )


class _Groups:
    """Disjoint groups of the places 0, 1, ... that start with equal ``labels``."""

    def __init__(self, labels: np.ndarray):
        self.of = np.unique(labels, return_inverse=True)[1]

    def join(self, a: int, b: int) -> bool:
        """Join the groups of two places; false if they are one already."""
        if self.of[a] == self.of[b]:
            return False
        self.of[self.of == self.of[b]] = self.of[a]
        return True


def _block_pairs(rows: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """``rows`` for every two blocks (i, j) of their group, with their own block in
    ``own``. ``sizes`` has the number of rows of each group that is wanted."""
    cut = rows.join(sizes, group).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("size", "blocks", "other")


def _suspects(lists: DataFrame, roots: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Classes that share a long list with a class of another component that they may be
    linked with, as pairs (a, b) that tie all of them together."""
    placed = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    blocks = _block_pairs(placed, "key", sizes.where("low < high").select("key", "size"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, node, root, own = _matrix(group["sketch"]), *(group[c].to_numpy() for c in ("node", "root", "own"))
        right, tied, found = np.flatnonzero(own == group["j"].iat[0]), _Groups(node), []
        for at in np.flatnonzero(own == group["i"].iat[0]):
            other = right[(root[right] != root[at]) & (tied.of[right] != tied.of[at])]
            # Most pairs share almost no value: count common ones before estimating.
            other = other[np.isin(low[other, :INDEXED], low[at]).sum(axis=1) >= 2]
            likely = estimate(np.broadcast_to(low[at], (len(other), SKETCH)), low[other]) >= threshold - MARGIN
            found += [(node[at], node[x]) for x in other[likely] if tied.join(at, x)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    columns = blocks.join(classes.select("node", "sketch"), "node").select("key", "i", "j", "own", "node", "root", "sketch")
    return columns.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def _missing_links(suspects: DataFrame, roots: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between components, as few as join all that belong together. All
    full sets of a group of suspects are compared, block by block."""
    groups = stage(connected_components(suspects).withColumnRenamed("root", "suspects"), "suspects")
    placed = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    blocks = _block_pairs(placed, "suspects", groups.groupBy("suspects").agg(F.count("*").alias("size")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        node, own = group["node"].to_numpy(), group["own"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        size = np.array([len(x) for x in sets])
        begins = np.append(0, np.cumsum(size))
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        right, joined, found = np.flatnonzero(own == group["j"].iat[0]), _Groups(group["root"].to_numpy()), []
        for at in np.flatnonzero(own == group["i"].iat[0]):
            if (joined.of[right] == joined.of[at]).all():
                continue
            mine = np.zeros(int(number.max()) + 1, np.int32)
            mine[number[begins[at] : begins[at + 1]]] = 1
            both = np.add.reduceat(mine[number], begins[:-1])
            close = both * 100 >= (size + size[at] - both) * percent
            found += [(node[at], node[x]) for x in right[close[right]] if joined.join(at, x)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    columns = blocks.join(full_sets(groups.select("node"), docs, words), "node")
    columns = columns.select("suspects", "i", "j", "own", "node", "root", "shingles")
    return columns.groupBy("suspects", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id
    and kept.

    Texts are linked when their sets of distinct ``words``-word shingles overlap by
    ``percent`` of their union or more; words are separated by ASCII white space and
    compared without regard to the case of A-Z. component_id is the smallest doc_id
    reachable over links and kept marks the row that bears it. A text without words,
    null ones included, is linked with nothing. Rows that repeat a doc_id count as one
    document. A row without doc_id has no component and is kept. Other columns of
    ``docs`` are ignored."""
    threshold = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stage(sketches(docs, words), "sketches")
    with_words = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stage(
        with_words.groupBy("set_id").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ),
        "classes",
    )
    keys = _list_keys(classes)
    summary = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("low"), F.max("node").alias("high"))
    lists = stage(keys.join(summary.where("size > 1"), "key"), "lists")
    short = lists.where(F.col("size") <= SHORT_LIST)
    pairs = (
        short.select("key", F.col("node").alias("a"))
        .join(short.select("key", F.col("node").alias("b")), "key")
        .select("a", "b")
        .union(lists.where(F.col("size") > SHORT_LIST).select(F.col("low"), F.col("node")))
        .union(lists.where(F.col("size") > SHORT_LIST).select(F.col("node"), F.col("high")))
        .where("a < b")
        .distinct()
    )
    texts = docs.join(classes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = stage(confirmed(stage(_likely(pairs, classes, threshold), "pairs"), texts, words, percent), "confirmed")
    roots = connected_components(links)
    long_lists = lists.where(F.col("size") > SHORT_LIST).select("key", "node")
    suspects = stage(_suspects(long_lists, roots, classes, threshold), "pairs")
    if not suspects.isEmpty():
        links = links.union(stage(_missing_links(suspects, roots, texts, words, percent), "confirmed"))
        roots = connected_components(links)
    member = classes.select("set_id", "node").join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("root"))
    return sketched.join(member, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
