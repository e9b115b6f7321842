"""Streaming ingest, upsert and aggregation over the listing and rating feeds.

Each job reads its feed with a declared schema through Spark's file stream source
and applies every micro-batch inside ``foreachBatch``. A micro-batch appends its own
result as a version numbered by its id: a batch replayed after a crash finds its
version committed and is skipped, and a batch interrupted mid-write left no committed
version and is written again. Together with the source offsets in the checkpoint this
gives exactly-once results. Tables that hold a current state take up all new versions
once, at the end of a run. ``availableNow`` triggers process everything that has
arrived and stop; a scheduler can run the same job again to pick up new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import is_valid_rating, row_fingerprint
from tessera.operators.ratings import late_flag
from tessera.operators.upsert import merge_latest
from tessera.sources import table_path
from tessera.sources.store import hadoop_path, committed_versions, latest_version, read_all_versions, write_version
from tessera.sources.tables import SCHEMAS

RATING_COLUMNS = [f.name for f in SCHEMAS["ratings"].fields]
QUARANTINE_SCHEMA = T.StructType(SCHEMAS["ratings"].fields + [T.StructField("rejected_by", T.StringType())])
DAILY_SCHEMA = "movie_id bigint, day date, ratings bigint, rating_sum double"
SEEN_SCHEMA = "h1 bigint, h2 bigint, month string, batch bigint"


def feed_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """The stream source path of a feed: its folder, or a glob naming exactly the one
    file when the feed is delivered as a single file."""
    base = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, p = hadoop_path(spark, base)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return base
    return base[:-1] + "[t]"


def read_feed(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_source(spark, data_dir, name))


def _committed_numbers(spark: SparkSession, path: str) -> set[int]:
    return {n for n, _ in committed_versions(spark, path)}


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _fold(spark: SparkSession, changes: str, table: str, schema, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Merge the versions of ``changes`` that are newer than ``table`` into it. The new
    version of ``table`` bears the number of the last one, so a run that breaks off here
    is made up for by the next."""
    latest = latest_version(spark, table)
    new = [(n, folder) for n, folder in committed_versions(spark, changes) if latest is None or n > latest[0]]
    if new:
        read = spark.read.schema(schema)
        stored = read.parquet(latest[1]) if latest else None
        write_version(merge(stored, read.parquet(*[folder for _, folder in new])), table, number=new[-1][0])


# ---------------------------------------------------------------- listings

def listing_upsert_stream(spark: SparkSession, data_dir: str, base: str, max_files: int | None = None) -> None:
    """Keep the current-listings table at ``base``/current up to date from the feed."""
    changes = f"{base}/changes"
    cols = [f.name for f in SCHEMAS["listings"].fields]

    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_latest(stored, batch.select(*cols), ["listing_no"], ["modified_at"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in _committed_numbers(spark, changes):
            write_version(merge(None, batch), changes, number=batch_id)

    _run(read_feed(spark, data_dir, "listings", max_files), apply, f"{base}/_checkpoint")
    _fold(spark, changes, f"{base}/current", SCHEMAS["listings"], merge)


def listing_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing feed into the current-listings table and return the table:
    the newest version of every listing number."""
    base = table_path(spark, "listing_changes", data_dir)
    listing_upsert_stream(spark, data_dir, base)
    latest = latest_version(spark, f"{base}/current")
    if latest is None:
        return spark.createDataFrame([], SCHEMAS["listings"])
    return spark.read.schema(SCHEMAS["listings"]).parquet(latest[1])


# ---------------------------------------------------------------- ratings

def unseen_ratings(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The distinct ratings of a micro-batch that no earlier batch had.

    ``seen`` is a table of row fingerprints by rating month. Only the months of the batch are
    read from it, so neither the state nor the work of a batch grows with the history.
    The fingerprints of this batch are added under its number, which a replay of the
    batch ignores."""
    spark = batch.sparkSession
    month = F.coalesce(F.date_format("rated_at", "yyyy-MM"), F.lit("none"))
    fresh = batch.select(*RATING_COLUMNS, row_fingerprint(*RATING_COLUMNS).alias("_fp"), month.alias("month")).dropDuplicates(["_fp"])
    fs, path = hadoop_path(spark, seen)
    if fs.exists(path):
        # At most one value for each month of the calendar.
        months = [r["month"] for r in fresh.select("month").distinct().collect()]
        before = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col("month").isin(months) & (F.col("batch") < batch_id))
        fresh = fresh.join(before.select(F.struct("h1", "h2").alias("_fp")), "_fp", "left_anti")
    fresh = fresh.persist()
    marks = fresh.select("_fp.*", "month", F.lit(batch_id).cast("bigint").alias("batch"))
    marks.hint("rebalance", "month").write.mode("append").partitionBy("month", "batch").parquet(seen)
    return fresh


def rating_ingest_stream(spark: SparkSession, data_dir: str, base: str, max_files: int | None = None) -> None:
    """Append distinct valid ratings to ``base``/ratings and distinct invalid ones to
    ``base``/quarantine."""
    table, quarantine = f"{base}/ratings", f"{base}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_ratings(batch, batch_id, f"{base}/seen")
        valid = is_valid_rating("rating")
        if batch_id not in _committed_numbers(spark, quarantine):
            write_version(fresh.where(~valid).select(*RATING_COLUMNS, F.lit("rating").alias("rejected_by")), quarantine, number=batch_id)
        if batch_id not in _committed_numbers(spark, table):
            write_version(fresh.where(valid).select(*RATING_COLUMNS), table, number=batch_id)
        fresh.unpersist()

    _run(read_feed(spark, data_dir, "ratings", max_files), apply, f"{base}/_checkpoint")


def rating_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating feed as a stream and return the stored rating table: every
    distinct valid row once (late rows and re-ratings kept)."""
    base = table_path(spark, "rating_feed", data_dir)
    rating_ingest_stream(spark, data_dir, base)
    return read_all_versions(spark, f"{base}/ratings", SCHEMAS["ratings"]).select(*RATING_COLUMNS)


def daily_counts_stream(spark: SparkSession, data_dir: str, base: str, max_files: int | None = None) -> None:
    """Maintain per movie and day counts and rating sums of on-time valid ratings at
    ``base``/daily; late valid rows (loaded more than 48 hours after rating) go to
    ``base``/late instead."""
    changes, late = f"{base}/daily_changes", f"{base}/late"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_ratings(batch.where(is_valid_rating("rating")), batch_id, f"{base}/seen")
        dated = fresh.withColumn("_late", late_flag(48.0))
        if batch_id not in _committed_numbers(spark, late):
            write_version(dated.where("_late").select(*RATING_COLUMNS), late, number=batch_id)
        if batch_id not in _committed_numbers(spark, changes):
            counts = dated.where("not _late").groupBy("movie_id", F.to_date("rated_at").alias("day"))
            write_version(counts.agg(F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum")), changes, number=batch_id)
        fresh.unpersist()

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        counts = (new if stored is None else stored.unionByName(new)).groupBy("movie_id", "day")
        return counts.agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))

    _run(read_feed(spark, data_dir, "ratings", max_files), apply, f"{base}/_checkpoint")
    _fold(spark, changes, f"{base}/daily", DAILY_SCHEMA, merge)


def movie_rating_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rating counts and means per movie from the streamed feed, late arrivals
    diverted to a side table."""
    base = table_path(spark, "movie_days", data_dir)
    daily_counts_stream(spark, data_dir, base)
    latest = latest_version(spark, f"{base}/daily")
    if latest is None:
        return spark.createDataFrame([], "movie_id bigint, day date, ratings bigint, mean_rating double")
    table = spark.read.schema(DAILY_SCHEMA).parquet(latest[1])
    return table.select("movie_id", "day", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


# ---------------------------------------------------------------- sessions

ACTIVITY_SCHEMA = "user_id bigint, period bigint, first timestamp_ntz, last timestamp_ntz, ratings bigint, rating_sum double"


def rating_activity_stream(spark: SparkSession, data_dir: str, base: str, gap_hours: int, max_files: int | None = None) -> None:
    """Keep each user's rating activity by periods of ``gap_hours`` at ``base``/activity;
    valid ratings that arrive more than 48 hours late go to ``base``/late instead.

    Ratings of one period are never further apart than a gap, so they belong to one session
    whatever arrives later. The stored state grows with periods of activity, not ratings."""
    changes, late = f"{base}/activity_changes", f"{base}/late"
    micros = F.unix_micros(F.col("rated_at").cast("timestamp"))

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "period").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum")
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_ratings(batch.where(is_valid_rating("rating")), batch_id, f"{base}/seen")
        dated = fresh.withColumn("_late", late_flag(48.0))
        if batch_id not in _committed_numbers(spark, late):
            write_version(dated.where("_late").select(*RATING_COLUMNS), late, number=batch_id)
        if batch_id not in _committed_numbers(spark, changes):
            rows = dated.where("not _late").select(
                "user_id", F.floor(micros / F.lit(gap_hours * 3_600_000_000)).alias("period"), F.col("rated_at").alias("first"),
                F.col("rated_at").alias("last"), F.lit(1).cast("bigint").alias("ratings"), F.col("rating").alias("rating_sum"),
            )
            write_version(combined(rows), changes, number=batch_id)
        fresh.unpersist()

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return combined(new if stored is None else stored.unionByName(new))

    _run(read_feed(spark, data_dir, "ratings", max_files), apply, f"{base}/_checkpoint")
    _fold(spark, changes, f"{base}/activity", ACTIVITY_SCHEMA, merge)


def sessions(activity: DataFrame, gap_hours: int) -> DataFrame:
    """Sessions of each user: a period whose first rating comes more than ``gap_hours``
    after the last one before it opens a new session. A user has at most one row for each
    period of the calendar, however many ratings."""
    order = Window.partitionBy("user_id").orderBy("period")
    opens = F.col("first") > F.lag("last").over(order) + F.make_dt_interval(hours=F.lit(gap_hours))
    marked = activity.withColumn("_opens", F.coalesce(opens.cast("int"), F.lit(0)))
    grouped = marked.withColumn("_session", F.sum("_opens").over(order)).groupBy("user_id", "_session")
    return grouped.agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("ratings").alias("ratings"),
        (F.sum("rating_sum") / F.sum("ratings")).alias("mean_rating"),
    ).drop("_session")


def rating_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """Sessions of ratings per user from the streamed feed. A rating more than ``gap_hours``
    after the user's one before starts a new session; late arrivals are diverted to a side
    table and touch no session."""
    base = table_path(spark, f"rating_sessions_{gap_hours}h", data_dir)
    rating_activity_stream(spark, data_dir, base, gap_hours)
    latest = latest_version(spark, f"{base}/activity")
    activity = spark.read.schema(ACTIVITY_SCHEMA).parquet(latest[1]) if latest else spark.createDataFrame([], ACTIVITY_SCHEMA)
    return sessions(activity, gap_hours)
