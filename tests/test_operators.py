"""Edge cases of the operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import coordinate_key, is_valid_rating, numeric_text, parse_iso_date
from tessera.functions.columns import row_fingerprint
from tessera.operators import clean, features, joins, reshape, sequence
from tessera.operators import ratings as rating_ops
from tessera.operators.dedup import latest_per_key, version_audit


def test_exclude_values_keeps_nulls(spark):
    df = spark.createDataFrame([("yes",), ("no",), (None,)], "a string")
    got = sorted(clean.exclude_values(df, "a", ["yes"]).collect(), key=lambda r: (r.a is None, r.a))
    assert [r.a for r in got] == ["no", None]


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0], [5.0]])
def test_filter_outliers_needs_spread(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert clean.filter_outliers(df, "x", 3.0).count() == 0


def test_filter_outliers_one_pass_strict(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 3, 4, 100, None]], "x double")
    # mean 22, sd ≈ 43.6: bounds ≈ (-109, 153) keep all five values; NULL drops out.
    assert clean.filter_outliers(df, "x", 3.0).count() == 5
    assert clean.filter_outliers(df, "x", 1.0).count() == 4


def test_drop_sparse_columns_threshold(spark):
    from tessera.plans.listings import drop_sparse, sparse_column_report

    rows = [(1, None, None), (2, None, None), (3, None, None), (4, 1, None), (5, 1, 1)]
    df = spark.createDataFrame(rows, "k int, a int, b int")
    assert drop_sparse(df, 0.6).columns == ["k", "a"]
    empty = spark.createDataFrame([], "k int, a int")
    assert drop_sparse(empty, 0.6).columns == ["k", "a"]
    report = {r.column_name: r for r in sparse_column_report(empty).collect()}
    assert report["a"].null_share is None and report["a"].kept


def test_safe_division_and_days_between(spark):
    df = spark.createDataFrame([(1, 0), (3, 2)], "a int, b int")
    got = [r.r for r in features.ratio_features(df, {"r": ("a", "b")}).orderBy("a").collect()]
    assert got == [None, 1.5]


def test_percent_scale_multiply_then_round(spark):
    df = spark.createDataFrame([(v,) for v in [0, 25, 50, 100]], "d int")
    got = [r.p for r in features.percent_scale(df, "d", "p").orderBy("d").collect()]
    assert got == [0.0, 25.0, 50.0, 100.0]
    lit = [r.p for r in features.percent_scale(df, "d", "p", round_first=True).orderBy("d").collect()]
    assert lit == [0.0, 0.0, 100.0, 100.0]


def test_min_max_scale_nulls_and_constant(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 3.0), (6.0, 3.0), (None, 3.0)], "x double, c double")
    got = features.min_max_scale(df, ["x", "c"]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert [r.scaled_x for r in got] == [0.0, 0.5, 1.0, None]
    assert all(r.scaled_c is None for r in got)


def test_reflect_inverse_log(spark):
    df = spark.createDataFrame([(2000,), (2016,), (2017,)], "y int")
    got = features.reflect_inverse_log(df, "y", "r", "adj").orderBy("y").collect()
    assert [r.r for r in got] == [18, 2, 1]
    assert got[0].adj == pytest.approx(0.345976, abs=1e-6)
    assert got[1].adj == pytest.approx(1.442695, abs=1e-6)
    assert got[2].adj is None


def test_weekday_and_threshold_flag(spark):
    from tessera.plans.listings import weekday_flags

    df = spark.createDataFrame([("2024-01-05",), ("2024-01-06 10:00:00",), (" 2024-01-07 ",), ("1/7/2024",), (None,)], "list_date string")
    got = weekday_flags(df).collect()
    assert [r.weekday for r in got] == [6, 7, 1, None, None]
    assert [r.listed_on_weekend for r in got] == [1.0, 1.0, 0.0, 0.0, 0.0]
    assert [r.is_weekend for r in got] == [False, True, True, None, None]


def test_parse_iso_date_rejects_other_text(spark):
    texts = ["2019-02-30", "2019-1-5", "unknown", "", "2019-01-05 junk", "2019-01-05T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()] == [None] * len(texts)


def test_pattern_flag_first_rule_wins(spark):
    from tessera.plans.listings import GARAGE_RULES

    df = spark.createDataFrame(
        [("Attached Garage, Detached Garage",), ("Detached Garage",), ("Carport",), (None,)], "g string"
    )
    got = [r.f for r in features.pattern_flag(df, "g", GARAGE_RULES, "f").collect()]
    assert got == [1, 0, None, None]


def test_explode_tags_positions_and_empties(spark):
    df = spark.createDataFrame([(1, "p, q"), (2, None), (3, ""), (4, "p, p"), (5, "a,b")], "k int, g string")
    got = sorted((r.k, r.pos, r.tag) for r in features.explode_tags(df, "g", ", ", "pos", "tag").collect())
    assert got == [(1, 0, "p"), (1, 1, "q"), (3, 0, ""), (4, 0, "p"), (4, 1, "p"), (5, 0, "a,b")]


def test_coordinate_join_matches_rounded_and_keeps_rows(spark):
    listings = spark.createDataFrame(
        [(1, 44.123456, -93.000014), (2, 44.123456, -93.000014), (3, None, -93.0), (4, 44.9, -93.9)],
        "listing_no int, latitude double, longitude double",
    )
    walk = spark.createDataFrame(
        [(" 44.12346 ", "-93.00001", 50), ("44.12346", "-93.00001", None), ("44.9", "NA", 7)],
        "latitude string, longitude string, walk_score int",
    )
    out = joins.join_on_coordinates(listings, walk)
    counts = {r.listing_no: r.c for r in out.groupBy("listing_no").count().withColumnRenamed("count", "c").collect()}
    assert counts == {1: 2, 2: 2, 3: 1, 4: 1}
    assert out.where("listing_no = 4").first().matched is False


def test_join_audits_count_without_fanning_out(spark):
    listings = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "latitude double, longitude double")
    walk = spark.createDataFrame([("1", "2", None), ("5", "2", 1), ("5", "2", 2)], "latitude string, longitude string, walk_score int")
    fan = {r.key_choice: r.output_rows for r in joins.audit_join_fanout(listings, walk).collect()}
    assert fan == {"both": 2, "longitude_only": 4}
    match = {r.key_choice: r for r in joins.audit_join_matches(listings, walk).collect()}
    assert match["rounded"].matched == 1 and match["rounded"].null_score == 1 and match["rounded"].unmatched == 1


def test_previous_dates_and_gaps(spark):
    days = ["2024-01-01", "2024-01-08", "2024-01-16", "2024-01-16"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "report_date date")
    gaps = sorted((r.gap_days is None, r.gap_days, r.occurrences) for r in sequence.gap_counts(df, "report_date").collect())
    assert gaps == [(False, 0, 1), (False, 7, 1), (False, 8, 1), (True, None, 1)]
    prev = sorted(
        (r.report_date, r.days_between is None, r.days_between) for r in sequence.previous_dates(df, "report_date").collect()
    )
    assert [p[2] for p in prev] == [None, 7, 0, 8] or [p[2] for p in prev] == [None, 7, 8, 0]


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n long")
    got = sequence.expand_counts(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 25, "b": 1}


def test_wide_to_long_drops_empty_cells(spark):
    df = spark.createDataFrame([("u", 1.0, None), ("v", None, None)], "user_name string, a double, b double")
    got = reshape.wide_to_long(df, ["user_name"], ["a", "b"], "movie", "rating").collect()
    assert [(r.user_name, r.movie, r.rating) for r in got] == [("u", "a", 1.0)]


@pytest.mark.parametrize("parts", [1, 8])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    labels = ["b", "a", "b", None, "Z", "é", "a "]
    df = spark.createDataFrame([(x,) for x in labels], "s string").repartition(parts)
    got = {r.s: r.i for r in reshape.dense_ids(df, "s", "i").collect()}
    assert got == {"Z": 0, "a": 1, "a ": 2, "b": 3, "é": 4}


def test_rank_rows_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    ranked = reshape.rank_rows(df, [F.col("k").asc()], "r", partitions=9)
    assert ranked.where(F.col("r") != F.col("k")).count() == 0


def test_valid_rating_grid(spark):
    vals = [0.5, 5.0, 2.5, 0.0, 5.5, 1.25, -1.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    assert [r.ok for r in df.select(is_valid_rating("r").alias("ok")).collect()] == [True, True, True] + [False] * 6


def test_numeric_text_and_coordinate_key(spark):
    df = spark.createDataFrame([(" 44.5 ",), ("NA",), ("NaN",), ("1e5",), ("-93.",)], "t string")
    assert [r.v for r in df.select(numeric_text("t").alias("v")).collect()] == [44.5, None, None, None, -93.0]
    nums = spark.createDataFrame([(1.0000049,), (-2.0000051,), (float("nan"),)], "x double")
    assert [r.k for r in nums.select(coordinate_key("x").alias("k")).collect()] == [1.0, -2.00001, None]


def test_keyed_sample_and_split_are_layout_free(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"))
    a = {r.k for r in clean.sample_by_key(df.repartition(3), 0.5, 7, ["k"]).collect()}
    b = {r.k for r in clean.sample_by_key(df.repartition(11), 0.5, 7, ["k"]).collect()}
    assert a == b and abs(len(a) - 10000) <= 4 * math.sqrt(0.25 * 20000)
    sides = clean.split_by_key(df, [0.8, 0.2], 42, ["k"], ["train", "test"]).groupBy("side").count().collect()
    counts = {r.side: r["count"] for r in sides}
    assert counts["train"] + counts["test"] == 20000
    assert abs(counts["test"] - 4000) <= 4 * math.sqrt(0.16 * 20000)


def test_latest_per_key_and_version_audit(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("t").desc()]).collect())
    assert got == [(1, 2, "b"), (2, 1, "c")]
    audit = version_audit(df, "k").first()
    assert (audit.rows, audit.distinct_rows, audit.repeated_rows, audit.listings, audit.multi_version_listings, audit.max_versions) == (4, 3, 1, 2, 1, 2)


def test_binarize_threshold(spark):
    df = spark.createDataFrame([(6,), (7,), (1,), (None,)], "d int")
    assert [r.b for r in features.binarize(df, "d", 5.0, "b").collect()] == [1.0, 1.0, 0.0, 0.0]


@pytest.mark.parametrize("parts", [1, 6])
def test_previous_value_global_matches_window(spark, parts):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select((F.col("id") * 37 % 3000).alias("t"), (F.col("id") % 11).alias("v"))
    got = sequence.previous_value(df.repartition(parts), "v", ["t"], "prev")
    want = df.withColumn("prev", F.lag("v", 1).over(Window.orderBy("t")))
    assert got.select("t", "v", "prev").exceptAll(want.select("t", "v", "prev")).count() == 0
    assert got.count() == 3000


def test_previous_value_partitioned(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 1, 5)], "g string, t int, v int")
    got = sorted(tuple(r) for r in sequence.previous_value(df, "v", ["t"], "p", ["g"]).collect())
    assert got == [("a", 1, 10, None), ("a", 2, 20, 10), ("b", 1, 5, None)]


def test_keyed_train_test_split_frames(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"))
    a, b = clean.train_test_split(df, [0.8, 0.2], 42, ["k"])
    assert a.count() + b.count() == 1000 and a.join(b, "k").count() == 0
    s1 = {r.k for r in clean.sample_rows(df.repartition(4), 0.3, 1, ["k"]).collect()}
    s2 = {r.k for r in clean.sample_rows(df.repartition(9), 0.3, 1, ["k"]).collect()}
    assert s1 == s2


def test_rank_rows_exact_when_adaptive_execution_merges_ranges(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 700).select((F.col("id") * 13 % 700).alias("k")).repartition(5)
        ranked = reshape.rank_rows(df, [F.col("k").asc()], "r")
        assert ranked.where(F.col("r") != F.col("k")).count() == 0 and ranked.count() == 700
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_percent_multiplies_before_dividing(spark):
    df = spark.createDataFrame([(0,), (29,), (200,)], "d int")
    assert [r.p for r in features.percent_scale(df, "d", "p").collect()] == [0.0, 15.0, 100.0]


def test_delay_ignores_the_session_time_zone(spark):
    sql = "select timestamp_ntz'2019-03-10 02:30:00' rated_at, timestamp_ntz'2019-03-10 12:00:00.5' loaded_at"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.sql(sql).select(rating_ops.delay_micros().alias("m")).first().m == 34_200_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_match_audit_of_no_listings(spark):
    none = spark.createDataFrame([], "latitude double, longitude double")
    walk = spark.createDataFrame([("1.0", "2.0", 5)], "latitude string, longitude string, walk_score int")
    rows = joins.audit_join_matches(none, walk).collect()
    assert sorted(tuple(r) for r in rows) == [("rounded", 0, 0, 0, 0, 0), ("unrounded", 0, 0, 0, 0, 0)]


def test_fingerprints_tell_null_positions_apart(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 5, None)], "a int, b int, c int")
    assert df.select(row_fingerprint("a", "b", "c").alias("f")).distinct().count() == 2
