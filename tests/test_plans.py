"""Physical-plan properties the jobs rely on at scale: scans read only the columns
they need, latest-version selection limits rows before its shuffle, statistics and
audits aggregate map-side, and no job fans a join out just to count it."""

from __future__ import annotations

import re

from tessera.operators import clean
from tessera.plans import listings, ratings
from tessera.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_feature_job_reads_only_its_columns(spark, sf001):
    plan = _plan(listings.lot_and_yard_size(spark, sf001))
    (schema,) = _read_schemas(plan)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == ["acres", "foundation_size", "listing_no", "modified_at"]


def test_point_lookup_reaches_the_scan(spark, sf001):
    df = clean.filter_equals(read_table(spark, sf001, "ratings"), "user_id", 42)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,42)]" in _plan(df)


def test_latest_version_limits_before_shuffle(spark, sf001):
    plan = _plan(ratings.movie_rating_summary(spark, sf001))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    # the partial limit sits below (after, in the printed tree) the exchange on the key
    exchange = plan.find("Exchange hashpartitioning(user_id")
    assert exchange >= 0 and plan.rfind("WindowGroupLimit") > exchange


def test_profiles_are_single_map_side_aggregates(spark, sf001):
    plan = _plan(listings.listing_column_profile(spark, sf001))
    assert plan.count("Exchange") == 1 and "partial_" in plan


def test_exact_median_does_not_hold_groups(spark, sf001):
    plan = _plan(listings.city_year_median_prices(spark, sf001))
    assert "percentile" not in plan.lower() and "median(" not in plan.lower()


def test_statistics_are_scalar_subqueries_not_joins(spark, sf001):
    plan = _plan(listings.log_price_outlier_filter(spark, sf001))
    assert "Subquery" in plan and "Join" not in plan


def test_approximate_distinct_uses_sketches(spark, sf001):
    plan = _plan(ratings.approx_distinct_raters(spark, sf001))
    # Distinct users are listed only for movies whose sketch shows few of them.
    assert "hll_sketch_agg" in plan and "LeftSemi" in plan


def test_density_grid_is_generated_not_joined(spark, sf001):
    plan = _plan(listings.bedroom_density_curve(spark, sf001))
    assert "Join" not in plan and "Generate" in plan


def test_report_lag_orders_distinct_dates_only(spark, sf001):
    from tessera.plans import rates

    plan = _plan(rates.report_gaps(spark, sf001))
    # the single-partition window only ever sees the per-date counts
    assert "partial_count" in plan


def test_keyed_lag_runs_in_ranges(spark, sf001):
    plan = _plan(listings.listing_price_history(spark, sf001))
    # the lag splits a listing's rows by range, and rows are not joined to their predecessors
    assert "hashpartitioning(_part" in plan and "hashpartitioning(listing_no" not in plan and "_seq" not in plan


def test_median_gathers_only_range_totals_by_group(spark, sf001):
    plan = _plan(listings.city_year_median_prices(spark, sf001))
    # counted prices move by range and group; only totals and middle rows move by group
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#\d+(?:, (\w+)#\d+)?", plan)
    assert ("_part", "_group") in exchanges
    for by_group in re.finditer(r"Exchange hashpartitioning\(_group#[^\n]*\n([^\n]*\n)", plan):
        assert "Aggregate" in by_group[1]
