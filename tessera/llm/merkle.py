"""Merkle manifest of a dataset: one digest that stands for all rows, and for each row the
path that proves it belongs to it.

The rows of every source form a tree, and the roots of the sources form another one above
them. Trees are built level by level: every node finds the others of its run by joining on
their computed places, and the first node of a run emits the parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.operators.reshape import range_parts

#: Nodes that share a parent.
FANOUT = 3
PATH = "array<struct<before:array<binary>,after:array<binary>>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written as its number of bytes, a colon and itself, or
    as a dash if null, so that different rows are never written alike."""
    text = [c.cast("string") for c in columns]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in text]))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _text(digests: Column) -> Column:
    """Digests as hexadecimal text, one after the other."""
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def _level(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the digests before and after each in its run."""
    slot = F.col("place") % FANOUT
    level = nodes
    for step in range(1, FANOUT):
        other = nodes.select("tree", F.col("place").alias("sought"), F.col("digest").alias(f"other{step}"))
        level = level.withColumn("sought", F.col("place") - slot + (slot + step) % FANOUT).join(other, ["tree", "sought"], "left").drop("sought")
    # The node ``step`` places on, or from the start of the run again, stands before it if it wrapped.
    others = lambda wrapped: F.array_compact(F.array(*[
        F.when((slot + step >= FANOUT) == F.lit(wrapped), F.col(f"other{step}")) for step in range(1, FANOUT)
    ]))
    return level.select("tree", "place", "size", "digest", others(True).alias("before"), others(False).alias("after"))


def merkle_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roots (tree, root) and the paths (tree, place, path) of trees over ``leaves``.

    ``leaves`` has one row (tree, place, size, digest) for each leaf, placed from 0 to
    ``size`` - 1 in its tree. A single leaf is its own root. A path holds, from the leaf up,
    the digests before and after the node in each run."""
    levels, roots = [], []
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", "place", "size", "digest")
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.col("digest").alias("root")))
        if most <= 1:
            break
        levels.append(stage(_level(nodes.where("size > 1")), "tree-level"))
        run = F.concat(F.array("digest"), "after")
        nodes = levels[-1].where(F.col("place") % FANOUT == 0).select(
            "tree", (F.col("place") / FANOUT).cast("long").alias("place"), F.ceil(F.col("size") / FANOUT).cast("long").alias("size"),
            _digest(_text(run)).alias("digest"),
        )
        most = -(-most // FANOUT)
    top = roots[0]
    for found in roots[1:]:
        top = top.union(found)
    # From the top down, each node's own step comes before the path of its parent.
    paths = None
    for level in reversed(levels):
        step = F.array(F.struct("before", "after")).cast(PATH)
        if paths is None:
            paths = level.select("tree", "place", step.alias("path"))
        else:
            above = paths.select("tree", F.col("place").alias("parent"), F.col("path").alias("upper"))
            level = level.withColumn("parent", (F.col("place") / FANOUT).cast("long")).join(above, ["tree", "parent"], "left")
            paths = level.select("tree", "place", F.concat(step, F.coalesce("upper", F.array().cast(PATH))).alias("path"))
    single = leaves.where("size = 1").select("tree", "place", F.array().cast(PATH).alias("path"))
    return top, single if paths is None else paths.union(single)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    up = lambda d, step: _digest(_text(F.concat(step["before"], F.array(d), step["after"])))
    return F.aggregate(path, digest, up)


def path_text(path: Column) -> Column:
    """All digests of a path as hexadecimal text, level by level and left to right."""
    return _text(F.flatten(F.transform(path, lambda step: F.concat(step["before"], step["after"]))))


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, leaf) with subroot, root and path.

    ``leaf`` is the digest of a row, as ``row_digest`` gives it. Rows stand in their source's
    tree by doc_id, nulls first, and equal doc_ids by digest; sources stand in order, null
    first. ``folded(leaf, path)`` leads to ``root`` as long as the row is unchanged. Further
    columns are kept; those named subroot, root or path are replaced."""
    carried = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    held = stage(rows.select("doc_id", "source", "leaf", F.struct(*carried).alias("row")), "leaves")
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf").asc_nulls_first()]
    placed = range_parts(held, order)
    # A source with a third of all rows spreads over many parts: each part knows how many
    # rows of the source stand in earlier ones.
    source = F.struct("source")
    runs = placed.groupBy(source.alias("key"), "_part").agg(F.count("*").alias("rows"), F.min("_pos").alias("first"))
    by_source = Window.partitionBy("key")
    before = F.sum("rows").over(by_source.orderBy("_part")) - F.col("rows")
    runs = runs.select("key", "_part", (before - F.col("first")).alias("shift"), F.sum("rows").over(by_source).alias("size"))
    sources = runs.select("key", "size").distinct()
    ranked = range_parts(sources, [F.col("key.source").asc_nulls_first()])
    earlier = ranked.groupBy("_part").agg(F.count("*").alias("rows"))
    earlier = earlier.select("_part", (F.sum("rows").over(Window.orderBy("_part")) - F.col("rows")).alias("earlier"))
    ranked = ranked.join(earlier, "_part").select("key", (F.col("earlier") + F.col("_pos")).alias("tree"))
    runs = runs.join(ranked, "key").select("key", "_part", "shift", "size", "tree")
    leaves = placed.withColumn("key", source).join(runs, ["key", "_part"])
    leaves = stage(leaves.select("tree", (F.col("_pos") + F.col("shift")).alias("place"), "size", F.col("leaf").alias("digest"), "row"), "placed-leaves")

    subroots, paths = merkle_trees(leaves)
    subroots = stage(subroots, "subroots")
    number = subroots.count()
    tops, upper = merkle_trees(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(number).cast("long").alias("size"), F.col("root").alias("digest")))
    above = subroots.withColumnRenamed("root", "subroot").join(upper.select(F.col("place").alias("tree"), F.col("path").alias("upper")), "tree")
    above = above.crossJoin(tops.select("root"))  # a single row
    found = leaves.drop("size", "digest").join(paths, ["tree", "place"]).join(above, "tree")
    return found.select("row.*", "subroot", "root", F.concat("path", "upper").alias("path"))
