"""Trie of shared conversation beginnings: who begins alike, for how long, and what storing or
computing each beginning once would save.

Conversations are sorted by their turns and cut into shards. A shard's trie is written as
balanced parentheses, one pair for each node, so that the counts of a subtree are differences
of running sums between its two parentheses. Nodes that neighbouring shards share lie on
the border between them, a path from the root; only these are merged across shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.operators.reshape import range_parts

#: Conversations in a shard.
SHARD_ROWS = 20_000
#: Bytes of the mark that stands for a turn.
MARK = 16
#: Parentheses in a block of the excess index.
BLOCK = 64


class Parentheses:
    """A string of balanced parentheses with the least excess of every block, and of every
    pair of blocks, pair of pairs and so on above them."""

    def __init__(self, steps: np.ndarray):
        """``steps`` is 1 for each opening parenthesis and -1 for each closing one."""
        blocks = 1 << max(0, int(-(-len(steps) // BLOCK) - 1).bit_length())
        self.excess = np.cumsum(steps)
        # What lies beyond the end never stops a search short of it.
        self.blocks = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        self.blocks[: len(steps)] = self.excess
        self.blocks = self.blocks.reshape(blocks, BLOCK)
        least = [self.blocks.min(axis=1)]
        while len(least[-1]) > 1:
            least.append(least[-1].reshape(-1, 2).min(axis=1))
        self.least = least

    def close(self, opening: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each opening one: the first after it
        whose excess is below its own."""
        result = np.empty(len(opening), np.int64)
        for a in range(0, len(opening), 1 << 16):
            result[a : a + (1 << 16)] = self._close(opening[a : a + (1 << 16)])
        return result

    def _close(self, opening: np.ndarray) -> np.ndarray:
        target = self.excess[opening] - 1
        block = opening // BLOCK
        low = (self.blocks[block] <= target[:, None]) & (np.arange(BLOCK) > (opening % BLOCK)[:, None])
        far = np.flatnonzero(~low.any(axis=1))
        # Up to the first subtree of blocks to the right that reaches the target, then down.
        node, level = block[far], np.zeros(len(far), np.int64)
        open_ = np.arange(len(far))
        for height, least in enumerate(self.least):
            right = node[open_] + 1
            found = (node[open_] % 2 == 0) & (right < len(least)) & (least[np.minimum(right, len(least) - 1)] <= target[far[open_]])
            node[open_[found]] += 1
            level[open_[found]] = height
            open_ = open_[~found]
            node[open_] //= 2
        for height in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(level == height)
            left = node[down] * 2
            node[down] = left + (self.least[height - 1][left] > target[far[down]])
            level[down] = height - 1
        block[far] = node
        low[far] = self.blocks[node] <= target[far, None]
        return block * BLOCK + low.argmax(axis=1)


def _shared(a: bytes | None, b: bytes | None) -> int:
    """The number of turns that two paths have in common from the start."""
    if a is None or b is None:
        return 0
    n, most = 0, min(len(a), len(b))
    while n < most and a[n : n + MARK] == b[n : n + MARK]:
        n += MARK
    return n // MARK


def _key(path: bytes, depth: int) -> bytes:
    """A digest that names the node ``depth`` turns down a path."""
    return hashlib.md5(path[: depth * MARK]).digest()


def shard_nodes(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The nodes of a shard's trie.

    ``rows`` (path, sizes, conv_id) are in order; ``before`` and ``after`` are the paths next
    to the shard. A node that one of them has too is marked by its ``key`` and counts here
    only what is new in this shard. The ids of conversations that end at a node are text."""
    paths, sizes = rows["path"].tolist(), rows["sizes"].tolist()
    # One entry for each node in the order of their opening, and its parenthesis.
    parent, depth, size, owner, at = [], [], [], [], []
    end, steps, spine = np.empty(len(paths), np.int64), [], []
    last = None
    for i, path in enumerate(paths):
        turns = len(path) // MARK
        common = _shared(last, path)
        if last is None:
            common = -1
        steps.extend([-1] * (len(spine) - common - 1))
        del spine[common + 1 :]
        for d in range(common + 1, turns + 1):
            parent.append(spine[-1] if spine else -1)
            spine.append(len(depth))
            depth.append(d)
            size.append(sizes[i][d - 1] if d else 0)
            owner.append(i)
            at.append(len(steps))
            steps.append(1)
        end[i] = spine[-1]
        last = path
    steps.extend([-1] * len(spine))
    parent, depth, size, owner, at = (np.array(x, np.int64) for x in (parent, depth, size, owner, at))

    left, right = _shared(before, paths[0]), _shared(paths[-1], after)
    border = np.zeros(len(depth), bool)
    old = np.zeros(len(depth), bool)
    if before is not None:
        # The first conversation opens the nodes of its path one after the other.
        old[: left + 1] = border[: left + 1] = True
    if after is not None:
        border[spine[: right + 1]] = True

    steps = np.array(steps, np.int64)
    close = Parentheses(steps).close(at)
    sums = lambda values: np.append(0, np.cumsum(values))
    inside = lambda total: total[close + 1] - total[at]
    placed = lambda values: np.bincount(at, values, len(steps)).astype(np.int64)
    ended = np.bincount(end, minlength=len(depth))
    n_convs = inside(sums(placed(ended)))
    # A pair "()" is a leaf, unless it lies on a border, where other shards may have more.
    leaf = np.append((steps[:-1] == 1) & (steps[1:] == -1), False)
    leaf[at[border]] = False
    saved = n_convs * size - np.where(old, 0, size)
    conv_id = rows["conv_id"].to_numpy()
    # Members of a subtree stand in a row, from the one that opened it.
    span = np.stack([owner, owner + n_convs], axis=1).ravel()
    smallest = np.minimum.reduceat(np.append(conv_id, np.iinfo(np.int64).max), span)[::2]
    # Conversations with one path stand in a row, by conv_id.
    ids = [str(i) for i in conv_id]
    runs = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    ends = np.full(len(depth), "", object)
    for a, z in zip(runs, np.append(runs[1:], len(end)), strict=True):
        ends[end[a]] = ",".join(ids[a:z])

    keys, up = np.full(len(depth), None, object), np.full(len(depth), None, object)
    for node in np.flatnonzero(border):
        path = paths[owner[node]]
        keys[node] = _key(path, depth[node])
        if ended[node]:
            up[node] = [_key(path, d) for d in range(depth[node] + 1)]
    new = ~old & (parent >= 0)
    return pd.DataFrame({
        "node": np.arange(len(depth)), "parent": parent, "parent_id": pd.array(np.where(parent < 0, 0, smallest[parent]), "Int64"),
        "parent_shared": border[parent] & (parent >= 0), "key": keys, "up": up, "depth": depth, "conv_id": smallest, "n_convs": n_convs,
        "n_children": np.bincount(parent[new], minlength=len(depth)), "n_leaves": inside(sums(leaf)), "saved": inside(sums(placed(saved))),
        "ends": [text if key is not None else hashlib.sha256(text.encode()).hexdigest() for text, key in zip(ends, keys, strict=True)],
    })


NODES = (
    "part int, block long, node long, parent long, parent_id long, parent_shared boolean, key binary, up array<binary>, depth long, conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved long, ends string"
)


def _shards(turns: DataFrame) -> DataFrame:
    """Nodes of all shards."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    written = F.concat(F.octet_length(value("role")), F.lit(":"), value("role"), value("text"))
    mark = F.when(F.col("place").isNotNull(), F.struct("place", F.md5(written).alias("mark"), F.char_length(value("text")).alias("size")))
    held = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), mark.alias("turn"))
    listed = held.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = listed.select(F.unhex(F.array_join("turns.mark", "")).alias("path"), F.col("turns.size").alias("sizes"), "conv_id")
    ranged = range_parts(paths, [F.col("path"), F.col("conv_id")])
    ranged = ranged.withColumn("block", F.floor(F.col("_pos") / SHARD_ROWS)).withColumnRenamed("_part", "part")
    # One row for each shard: the last path before it and the first one after it.
    borders = ranged.groupBy("part", "block").agg(F.min_by("path", "_pos").alias("first"), F.max_by("path", "_pos").alias("last"))
    order = Window.orderBy("part", "block")
    borders = borders.select("part", "block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def build(key: tuple, rows: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
        nodes = shard_nodes(rows.sort_values("_pos"), border["before"][0], border["after"][0])
        nodes.insert(0, "part", key[0])
        nodes.insert(1, "block", key[1])
        return nodes

    return ranged.groupBy("part", "block").cogroup(borders.groupBy("part", "block")).applyInPandas(build, NODES)


def _joined_digests(pieces: DataFrame) -> DataFrame:
    """(key, ends): SHA-256 of the ids of all shards in order. The texts of a node stream
    through one task, which holds a batch of them at a time."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, empty = None, None, True
        for batch in batches:
            done = []
            for this, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if this != key:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state, empty = this, hashlib.sha256(), True
                if text:
                    state.update(text.encode() if empty else b"," + text.encode())
                    empty = False
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends"])

    ordered = pieces.repartition("key").sortWithinPartitions("key", "part", "block")
    return ordered.select("key", "ends").mapInArrow(digest, "key binary, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has columns conv_id, place, role and text; a conversation's turns are ordered by
    ``place``, ties by content. Null roles and texts count as empty. A row without place
    stands for a conversation without that turn, rows without conv_id are ignored, and other
    columns too. A task holds marks of 16 bytes for a conversation's turns, not their texts.

    Returned: conv_id, the smallest of the conversations that begin so; depth, the number of
    turns; parent_conv_id, the conv_id of the beginning one turn shorter; n_convs; n_children;
    n_leaves, the beginnings under it that none continues; saved_tokens, the characters saved in
    all if each beginning under it is kept once; ends_sha256, a digest of the ids of the
    conversations that end here."""
    nodes = stage(_shards(turns), "trie-nodes")
    shared = nodes.where("key is not null")
    merged = shared.groupBy("key").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.max("up").alias("up"),
    )
    merged = stage(merged.join(_joined_digests(shared), "key"), "trie-borders")
    # What no shard continues is a leaf of itself and of all above it.
    leaves = merged.where("n_children = 0").select(F.explode("up").alias("key")).groupBy("key").agg(F.count("*").alias("more"))
    merged = merged.join(leaves, "key", "left").withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more", F.lit(0)))

    # Where the parent lies on a border, its smallest conversation is only known now. Shards
    # keep the children of one parent apart, however many it has.
    place = ["part", "block", "parent"]
    parents = shared.select("part", "block", F.col("node").alias("parent"), "key").join(merged.select("key", F.col("conv_id").alias("parent_conv_id")), "key").drop("key")
    inner = nodes.where("key is null")
    below = inner.where("parent_shared").join(parents, place)
    above = shared.where("parent_shared").join(parents, place).groupBy("key").agg(F.min("parent_conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256")]
    whole = inner.where("not parent_shared").withColumn("parent_conv_id", F.when(F.col("parent") >= 0, F.col("parent_id")))
    return whole.select(*columns).union(below.select(*columns)).union(merged.join(above, "key", "left").select(*columns))
