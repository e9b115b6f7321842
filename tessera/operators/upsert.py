"""Keyed upserts into stored tables: the newest version of every key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import row_fingerprint
from tessera.operators.dedup import latest_per_key
from tessera.sources.store import latest_version, write_version


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The newest row per key over a stored table and a batch.

    Rows are compared by ``order`` (descending, lexicographic). A stored row wins
    against an equally new batch row; remaining ties go to the larger row
    fingerprint, so the outcome never depends on how rows were split into batches or
    in which order they arrived. Exact repeats collapse to one row."""
    cols = batch.columns
    staged = batch.select(*cols, F.lit(0).alias("_stored"))
    if stored is not None:
        staged = stored.select(*cols, F.lit(1).alias("_stored")).unionByName(staged)
    staged = staged.withColumn("_fp", row_fingerprint(*cols))
    ranking = [F.col(o).desc_nulls_last() for o in order] + [F.col("_stored").desc(), F.col("_fp").desc()]
    return latest_per_key(staged, keys, ranking).select(*cols)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    order: list[str],
    number: int | None = None,
    token: str | None = None,
) -> str:
    """Apply ``batch`` to the table at ``path`` and commit the result as a new version.

    The previous version is never modified, so a stop at any point leaves either the
    old or the new table, and re-applying a batch changes nothing."""
    latest = latest_version(spark, path)
    stored = spark.read.schema(batch.schema).parquet(latest[1]) if latest else None
    merged = merge_latest(stored, batch, keys, order)
    return write_version(merged, path, number=number, token=token)
