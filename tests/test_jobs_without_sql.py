"""Jobs whose result is approximate or has no SQL statement: checked against a
brute-force computation, their stated error bounds or their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import listings, ratings
from tessera.sources import read_table


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = ratings.approx_distinct_raters(spark, sf001)
    exact = read_table(spark, sf001, "ratings").groupBy("movie_id").agg(
        F.count("*").alias("n"), F.countDistinct("user_id").alias("d")
    )
    j = got.join(exact, "movie_id").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r.rows == r.n
        if r.d < 100:
            assert r.raters == r.d
        else:
            assert abs(r.raters - r.d) <= 0.05 * r.d


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.city: r for r in listings.approx_city_price_quantiles(spark, sf001).collect()}
    df = read_table(spark, sf001, "listings").where(F.col("city").isNotNull() & F.col("list_price").isNotNull())
    groups = df.groupBy("city").agg(F.sort_array(F.collect_list("list_price")).alias("v")).collect()
    assert set(got) == {g.city for g in groups}
    for g in groups:
        n = len(g.v)
        r = got[g.city]
        assert r.rows == n
        for q, val in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            lo = sum(1 for x in g.v if x < val)
            hi = sum(1 for x in g.v if x <= val)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_one_hot_agrees_with_index(spark, sf001):
    idx = listings.school_district_index(spark, sf001)
    vec = listings.school_district_one_hot(spark, sf001)
    k = idx.select("school_index").distinct().where(F.col("school_index").isNotNull()).count()
    j = idx.join(vec, ["listing_no", "modified_at", "school_district"]).collect()
    for r in j:
        if r.school_index is None:
            assert r.school_vec is None
            continue
        assert len(r.school_vec) == k - 1
        ones = [i for i, v in enumerate(r.school_vec) if v == 1.0]
        assert ones == ([] if r.school_index == k - 1 else [int(r.school_index)])


def test_density_curve_law(spark, sf001):
    rows = sorted(listings.bedroom_density_curve(spark, sf001).collect())
    assert len(rows) == 200
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.02)


def test_density_curve_matches_brute_force(spark, sf0001):
    rows = sorted(listings.bedroom_density_curve(spark, sf0001, points=7).collect())
    xs = [float(r.bedrooms) for r in read_table(spark, sf0001, "listings").select("bedrooms").collect() if r.bedrooms is not None]
    import math
    import statistics

    n, s = len(xs), statistics.stdev(xs)
    h = s * n ** -0.2
    lo, hi = min(xs) - 3 * h, max(xs) + 3 * h
    for r in rows:
        g = lo + r.point * (hi - lo) / 6
        want = sum(math.exp(-((g - x) ** 2) / (2 * h * h)) for x in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r.x == pytest.approx(g) and r.density == pytest.approx(want, rel=1e-9)


def test_sample_listings_keeps_whole_listings(spark, sf001):
    s = listings.sample_listings(spark, sf001)
    all_rows = read_table(spark, sf001, "listings")
    chosen = s.select("listing_no").distinct()
    assert all_rows.join(chosen, "listing_no").count() == s.count()
    n_all = all_rows.select("listing_no").distinct().count()
    assert abs(chosen.count() - 0.5 * n_all) <= 4 * (0.25 * n_all) ** 0.5


def test_listing_cleaning_drops_what_it_should(spark, sf001):
    out = listings.listing_cleaning(spark, sf001).cache()
    snapshot = listings.log_price_outlier_filter(spark, sf001)
    kept = listings.exclude_assumable(read_table(spark, sf001, "listings"))
    assert out.count() == listings.clean.filter_outliers(
        listings.with_log_close_price(kept), "log_close_price", 3.0
    ).count()
    assert snapshot.count() >= out.count()
    shares = {r.column_name: r.null_share for r in listings.sparse_column_report(out).collect()}
    assert all(v <= 0.6 for v in shares.values())
    assert "pool_description" not in out.columns
    r = out.agg(F.min("days_pct"), F.max("days_pct")).first()
    assert r[0] >= 0 and r[1] <= 100


def test_listing_features_one_row_per_listing_row(spark, sf001):
    out = listings.listing_features(spark, sf001)
    assert out.count() == read_table(spark, sf001, "listings").count()
    for c in ["lot_size_sqft", "yard_size", "total_sqft", "baths_per_1000_sqft", "assessed_to_list", "weekday",
              "listed_on_weekend", "median_home_value", "bedroom_bucket", "school_index", "school_vec"]:
        assert c in out.columns
    assert {"garage_tags", "garage_tags_slots"} <= set(out.columns)


def test_top_rank_helpers_order(spark, sf001):
    top = ratings.user_top_ratings(spark, sf001).orderBy("rank").collect()
    keys = [(-r.rating, -r.rated_at.timestamp(), r.movie_id) for r in top]
    assert keys == sorted(keys) and [r.rank for r in top] == list(range(1, len(top) + 1))


def test_drop_sparse_columns_writes_reduced_table(spark, sf001):
    from tessera.sources import table_path
    from tessera.sources.store import latest_version

    report = listings.drop_sparse_columns(spark, sf001).collect()
    kept = [r.column_name for r in report if r.kept]
    written = latest_version(spark, table_path(spark, "listings_without_sparse_columns", sf001))
    table = spark.read.parquet(written[1])
    assert table.columns == kept
    assert table.count() == read_table(spark, sf001, "listings").count()
