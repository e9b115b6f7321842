"""Reshaping (wide to long, pivot) and dense id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import ensure_checkpoint_dir


def wide_to_long(df: DataFrame, id_cols: list[str], value_cols: list[str], var_out: str, value_out: str) -> DataFrame:
    """One row per id and non-NULL cell of ``value_cols`` (an UNPIVOT): ``var_out``
    names the source column, ``value_out`` holds the cell. NULL cells give no row."""
    long = df.unpivot(id_cols, value_cols, var_out, value_out)
    return long.where(F.col(value_out).isNotNull())


def pivot_values(df: DataFrame, key: str, category: str, value: str, values: list | None = None) -> DataFrame:
    """One column per category holding the group's largest value, NULL where absent."""
    return df.groupBy(key).pivot(category, values).agg(F.max(value))


def range_parts(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order``: ``_part`` numbers the ranges in order and
    ``_pos`` numbers the rows of a range, from 0. Rows that tie share a range.

    The result is checkpointed, so the range bounds (drawn from a sample) stay fixed for
    all that is computed from it. A key with many rows spreads over many ranges."""
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count the range shuffle uses the session's shuffle
    # partitions, and adaptive execution merges small neighbouring ranges, so a tiny
    # key table does not become thousands of empty tasks; merged ranges stay in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )


def rank_rows(keys: DataFrame, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row of ``keys`` in ``order`` order.

    Rows that tie in ``order`` get consecutive positions in arbitrary order. ``out``
    must not be ``_part`` or ``_pos``.
    Each row's position inside its range plus the sizes of all earlier ranges is its
    global position. The result is the same whatever partitioning or bounds were used;
    only one small table of range sizes reaches the driver.
    """
    tagged = range_parts(keys, order, partitions)
    sizes = {r["_part"]: r["c"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect()}
    parts = max(sizes) + 1 if sizes else 0
    offsets, running = [], 0
    for p in range(parts):
        offsets.append(running)
        running += sizes.get(p, 0)
    if parts == 0:
        return tagged.drop("_part", "_pos").withColumn(out, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    return tagged.withColumn(out, offset + F.col("_pos")).drop("_part", "_pos")


def dense_ids(df: DataFrame, col: str, out: str, descending_counts: bool = False) -> DataFrame:
    """An id table mapping every distinct non-NULL value of ``col`` to 0 … n − 1 in
    ascending order (binary, i.e. Unicode code-point order for text)."""
    keys = df.select(col).where(F.col(col).isNotNull()).distinct()
    ids = rank_rows(keys, [F.col(col).asc()], out)
    return ids.withColumn(out, F.col(out).cast("int"))


def attach_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Inner-join an id table to the rows it labels."""
    return df.join(ids, key, "inner")
