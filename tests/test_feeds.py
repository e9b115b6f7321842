"""Upserts, ingest and streaming jobs: order and batching independence, restarts and
replays, validation and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import diff
from tessera.functions import parse_iso_date
from tessera.operators.upsert import upsert
from tessera.plans import feeds
from tessera.sources import read_table, table_path
from tessera.sources.store import committed_versions, latest_version, read_all_versions
from tessera.sources.tables import SCHEMAS
from tessera.streaming import feeds as stream_feeds


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_any_order_any_split_twice(spark, sf001, scratch_dir):
    listings = read_table(spark, sf001, "listings")
    whole = upsert(spark, f"{scratch_dir}/a", listings, ["listing_no"], ["modified_at"])
    parts = listings.randomSplit([0.3, 0.3, 0.4], seed=3)
    for p in reversed(parts):
        upsert(spark, f"{scratch_dir}/b", p, ["listing_no"], ["modified_at"])
    upsert(spark, f"{scratch_dir}/b", parts[0], ["listing_no"], ["modified_at"])
    split = latest_version(spark, f"{scratch_dir}/b")[1]
    a, b = diff(_rows(spark.read.parquet(whole)), _rows(spark.read.parquet(split)))
    assert not a and not b
    assert spark.read.parquet(whole).count() == listings.select("listing_no").distinct().count()


def test_older_version_never_overwrites(spark, scratch_dir):
    schema = "k int, t int, v string"
    new = spark.createDataFrame([(1, 5, "new")], schema)
    old = spark.createDataFrame([(1, 3, "old"), (2, 1, "x")], schema)
    upsert(spark, scratch_dir, new, ["k"], ["t"])
    path = upsert(spark, scratch_dir, old, ["k"], ["t"])
    assert sorted(_rows(spark.read.parquet(path))) == [(1, 5, "new"), (2, 1, "x")]


def test_listing_ingest_law_and_rerun(spark, sf001):
    out = feeds.listing_feed_ingest(spark, sf001)
    raw = read_table(spark, sf001, "listings")
    checked = feeds.listing_rejection(raw)
    rejected = checked.where(F.col("rejected_by").isNotNull()).distinct()
    valid = checked.where(F.col("rejected_by").isNull()).drop("rejected_by")
    assert out.count() == valid.withColumn("list_date", parse_iso_date("list_date")).distinct().count()
    quarantine = latest_version(spark, f"{table_path(spark, 'listing_feed', sf001)}/quarantine")[1]
    a, b = diff(_rows(spark.read.parquet(quarantine)), _rows(rejected))
    assert not a and not b and rejected.where("list_date = 'unknown'").count() > 0
    assert out.where(F.col("list_date").isNull() | (F.col("list_price") <= 0) | (F.col("days_on_market") < 0)).count() == 0
    again = feeds.listing_feed_ingest(spark, sf001)
    a, b = diff(_rows(out), _rows(again))
    assert not a and not b


def _split_feed(spark, src, name, folder, parts):
    """Write a table as several files of a feed folder, returning the folder."""
    df = read_table(spark, src, name)
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_listing_stream_restart_equals_batch(spark, sf0001, scratch_dir):
    # A feed folder that grows between runs: the second run only sees new files.
    feed = f"{scratch_dir}/feed"
    df = read_table(spark, sf0001, "listings")
    first, second = df.randomSplit([0.5, 0.5], seed=5)
    first.write.mode("append").parquet(f"{feed}/listings.parquet")
    base = f"{scratch_dir}/state"
    stream_feeds.listing_upsert_stream(spark, feed, base, max_files=1)
    second.write.mode("append").parquet(f"{feed}/listings.parquet")
    stream_feeds.listing_upsert_stream(spark, feed, base, max_files=1)
    stream_feeds.listing_upsert_stream(spark, feed, base, max_files=1)
    got = spark.read.parquet(latest_version(spark, f"{base}/current")[1])
    want = feeds.listing_current_merge(spark, sf0001)
    a, b = diff(_rows(got.select(*want.columns)), _rows(want))
    assert not a and not b


def test_rating_stream_ingest_is_exactly_once(spark, sf0001, scratch_dir):
    feed = f"{scratch_dir}/feed"
    df = read_table(spark, sf0001, "ratings")
    first, second = df.randomSplit([0.5, 0.5], seed=9)
    first.write.mode("append").parquet(f"{feed}/ratings.parquet")
    base = f"{scratch_dir}/state"
    stream_feeds.rating_ingest_stream(spark, feed, base)
    # the same rows again in a later file: exact repeats must not be stored twice
    second.union(first.limit(50)).write.mode("append").parquet(f"{feed}/ratings.parquet")
    stream_feeds.rating_ingest_stream(spark, feed, base)
    got = read_all_versions(spark, f"{base}/ratings", SCHEMAS["ratings"])
    from tessera.functions import is_valid_rating

    want = df.where(is_valid_rating("rating")).distinct()
    a, b = diff(_rows(got), _rows(want))
    assert not a and not b
    bad = read_all_versions(spark, f"{base}/quarantine", stream_feeds.QUARANTINE_SCHEMA)
    assert bad.where(is_valid_rating("rating")).count() == 0 and bad.count() > 0


def test_daily_counts_stream_divert_late(spark, sf0001, scratch_dir):
    feed = _split_feed(spark, sf0001, "ratings", f"{scratch_dir}/feed", 3)
    base = f"{scratch_dir}/state"
    stream_feeds.daily_counts_stream(spark, feed, base, max_files=1)
    daily = spark.read.parquet(latest_version(spark, f"{base}/daily")[1])
    late = read_all_versions(spark, f"{base}/late", SCHEMAS["ratings"])
    from tessera.functions import is_valid_rating

    valid = read_table(spark, sf0001, "ratings").where(is_valid_rating("rating")).distinct()
    assert daily.agg(F.sum("ratings")).first()[0] + late.count() == valid.count()


def test_sessions_over_restarts_equal_one_run(spark, sf0001, scratch_dir):
    whole = stream_feeds.rating_sessions(spark, sf0001)
    feed = f"{scratch_dir}/feed"
    parts = read_table(spark, sf0001, "ratings").randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [*parts, parts[0]]:
        part.coalesce(2).write.mode("append").parquet(f"{feed}/ratings.parquet")
        stream_feeds.rating_activity_stream(spark, feed, f"{scratch_dir}/state", 24, max_files=1)
    activity = spark.read.parquet(latest_version(spark, f"{scratch_dir}/state/activity")[1])
    a, b = diff(_rows(stream_feeds.sessions(activity, 24)), _rows(whole))
    assert not a and not b


def test_a_gap_of_exactly_the_limit_stays_in_the_session(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    hours = [("2020-01-01T10:00", "2020-01-01T12:00"), ("2020-01-02T12:00", "2020-01-02T12:00"), ("2020-01-03T12:00:01", "2020-01-03T13:00")]
    rows = [(1, i, at(a), at(b), 2, 6.0) for i, (a, b) in enumerate(hours)]
    found = stream_feeds.sessions(spark.createDataFrame(rows, stream_feeds.ACTIVITY_SCHEMA), 24).collect()
    assert sorted((r["session_start"], r["session_end"], r["ratings"]) for r in found) == [
        (at("2020-01-01T10:00"), at("2020-01-02T12:00"), 4), (at("2020-01-03T12:00:01"), at("2020-01-03T13:00"), 2)
    ]


def test_replayed_batch_changes_nothing(spark, sf0001, scratch_dir):
    # The replay of a batch whose fingerprints were stored, but not its rows.
    batch = read_table(spark, sf0001, "ratings")
    first = stream_feeds.unseen_ratings(batch, 0, f"{scratch_dir}/seen")
    again = stream_feeds.unseen_ratings(batch, 0, f"{scratch_dir}/seen")
    assert first.count() == again.count() == batch.distinct().count()
    assert stream_feeds.unseen_ratings(batch, 1, f"{scratch_dir}/seen").isEmpty()


def test_micro_batches_do_not_rewrite_the_table(spark, sf0001, scratch_dir):
    feed = _split_feed(spark, sf0001, "listings", f"{scratch_dir}/feed", 3)
    stream_feeds.listing_upsert_stream(spark, feed, scratch_dir, max_files=1)
    assert len(committed_versions(spark, f"{scratch_dir}/changes")) == 3
    assert len(committed_versions(spark, f"{scratch_dir}/current")) == 1
