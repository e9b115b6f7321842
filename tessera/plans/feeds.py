"""Batch ingest and upsert jobs over the raw listing and rating feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_valid_rating, parse_iso_date
from tessera.operators.upsert import upsert
from tessera.sources import read_table, table_path
from tessera.sources.store import input_fingerprint, latest_version, version_token, write_version
from tessera.sources.tables import SCHEMAS, table_file

LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]


def listing_rejection(df: DataFrame) -> DataFrame:
    """Name the first validation rule a row fails, checked in the order list_date,
    list_price, days_on_market (NULL when the row is valid). The row stays as it came."""
    reason = (
        F.when(parse_iso_date("list_date").isNull(), F.lit("list_date"))
        .when(~F.coalesce(F.col("list_price") > 0, F.lit(False)), F.lit("list_price"))
        .when(F.col("days_on_market") < 0, F.lit("days_on_market"))
    )
    return df.withColumn("rejected_by", reason)


def listing_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listing export with its declared schema, validate every row and
    write the distinct valid rows partitioned by list year; rejected rows go to a
    quarantine table with the rule they failed.

    The written version carries a fingerprint of the input files, so a rerun over the
    same input finds it and leaves the table as it is."""
    source = table_file(data_dir, "listings")
    stamp = input_fingerprint(spark, source)
    # A new name for each attempt: one that broke off leaves a folder behind.
    token = f"{stamp}-{uuid.uuid4().hex[:8]}"
    base = table_path(spark, "listing_feed", data_dir)
    clean_path, quarantine_path = f"{base}/clean", f"{base}/quarantine"

    latest = latest_version(spark, clean_path)
    if latest is None or version_token(latest[1]).split("-")[0] != stamp:
        checked = listing_rejection(read_table(spark, data_dir, "listings"))
        quarantine = checked.where(F.col("rejected_by").isNotNull()).distinct()
        write_version(quarantine, quarantine_path, token=token)
        valid = checked.where(F.col("rejected_by").isNull()).drop("rejected_by")
        valid = valid.withColumn("list_date", parse_iso_date("list_date")).distinct()
        valid = valid.withColumn("list_year", F.year("list_date"))
        write_version(valid, clean_path, partition_by=["list_year"], token=token)
        latest = latest_version(spark, clean_path)
    return spark.read.parquet(latest[1]).select(*LISTING_COLUMNS)


def listing_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing feed into the stored current-listings table (newest
    ``modified_at`` per listing number wins) and return the table."""
    path = table_path(spark, "current_listings", data_dir)
    batch = read_table(spark, data_dir, "listings")
    written = upsert(spark, path, batch, ["listing_no"], ["modified_at"])
    return spark.read.schema(SCHEMAS["listings"]).parquet(written)


def rating_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid ratings into the stored current-ratings table (latest
    ``rated_at``, then ``loaded_at``, per user and movie wins) and return it."""
    path = table_path(spark, "current_ratings", data_dir)
    batch = read_table(spark, data_dir, "ratings").where(is_valid_rating("rating"))
    written = upsert(spark, path, batch, ["user_id", "movie_id"], ["rated_at", "loaded_at"])
    return spark.read.schema(SCHEMAS["ratings"]).parquet(written)

