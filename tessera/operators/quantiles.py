"""Quantiles of a growing table from stored daily summaries.

A summary is a KLL sketch of the values of one group on one day. Sketches merge without
loss of their error bound, so any span of days and any coarser grouping is answered from
them, and new data costs no more than its own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import committed_versions, latest_version, write_version

#: Values a sketch keeps at most per level. The rank of a quantile is then off by about
#: 0.25 % of the group (99 % of the time); smaller groups are exact.
SKETCH_SIZE = 2048


def store_days(df: DataFrame, path: str, day: str, groups: list[str], value: str) -> None:
    """Summarise the days that ``df`` holds and add them to the table at ``path``.

    Earlier summaries are neither read nor changed. A day that was stored before is
    replaced as a whole, with groups that it no longer has."""
    latest = latest_version(df.sparkSession, path)
    delivery = latest[0] + 1 if latest else 0
    valued = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    summaries = valued.groupBy(F.col(day).alias("day"), *groups).agg(
        F.lit(delivery).cast("bigint").alias("delivery"), F.count("*").alias("rows"),
        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
    )
    write_version(summaries, path, number=delivery)


def stored_quantiles(spark: SparkSession, path: str, groups: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Row counts and quantiles over all stored days on every level of ``groups``: all of
    them, then one fewer from the right each time, down to a single row for everything.

    ``depth`` is the number of columns that a row is grouped by; the others are null."""
    summaries = spark.read.parquet(*[folder for _, folder in committed_versions(spark, path)])
    newest = summaries.groupBy("day").agg(F.max("delivery").alias("delivery"))
    merged = summaries.join(newest, ["day", "delivery"]).rollup(*groups).agg(
        F.grouping_id().alias("_level"), F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("_sketch")
    )
    found = {name: F.kll_sketch_get_quantile_double("_sketch", F.lit(q)) for name, q in quantiles.items()}
    depth = F.lit(len(groups)) - F.bit_count("_level")
    return merged.select(depth.alias("depth"), *groups, "rows", *[c.alias(name) for name, c in found.items()])
