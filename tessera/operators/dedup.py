"""Latest-version selection and duplicate audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep, for every key, the first row in ``order_by`` order (e.g. newest first).

    ``row_number() == 1`` is planned as a WindowGroupLimit: each map task keeps only
    its best row per key before the shuffle, so repeated versions never cross the
    network. Ties are broken arbitrarily.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """The newest version (greatest ``modified_at``) of every ``listing_no``."""
    return latest_per_key(listings, ["listing_no"], [F.col("modified_at").desc()])


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (NULL equals NULL) with its multiplicity
    ``_copies``. A hash aggregate with map-side combining, so repeats collapse
    before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def version_audit(df: DataFrame, key: str) -> DataFrame:
    """Repeated-row and multi-version counts of a raw feed keyed by ``key``.

    Returns one row: rows, distinct_rows, repeated_rows, listings (distinct keys),
    multi_version_listings (keys with two or more distinct rows) and max_versions.
    """
    per_row = distinct_row_counts(df)
    per_key = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies")
    )
    return per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("copies") - F.col("versions")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count(key).cast("bigint").alias("listings"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("multi_version_listings"),
        F.coalesce(F.max("versions"), F.lit(0)).cast("bigint").alias("max_versions"),
    )
