"""Joins along the calendar and on the globe, stored price summaries, price estimates."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from tessera.operators.quantiles import store_days, stored_quantiles
from tessera.plans import pricing
from tessera.sources import read_table, table_path
from tessera.sources.store import read_latest


def _distance(a, b) -> float:
    (la, lo), (lb, lp) = [tuple(map(math.radians, x[:2])) for x in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def _check_quartiles(rows, prices) -> None:
    groups = defaultdict(list)
    for city, district, price in prices:
        for key in (("district", city, district), ("city", city, None), ("all", None, None)):
            groups[key].append(price)
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row["level"], row["city"], row["school_district"]])
        assert row["rows"] == len(values)
        for share, value in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            allowed, target = 1 + 0.01 * len(values), share * len(values)
            assert first <= last and first - allowed <= target <= last + allowed


def test_a_day_delivered_again_replaces_itself(spark, scratch_dir):
    deliver = lambda rows: store_days(spark.createDataFrame(rows, "day int, city string, price double"), f"{scratch_dir}/days", "day", ["city"], "price")
    deliver([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)])
    deliver([(3, None, 9.0)])
    deliver([(1, "a", 5.0), (1, "a", float("nan"))])
    found = stored_quantiles(spark, f"{scratch_dir}/days", ["city"], {"half": 0.5})
    assert {(r["depth"], r["city"], r["rows"], r["half"]) for r in found.collect()} == {
        (1, "a", 2, 3.0), (1, None, 1, 9.0), (0, None, 3, 5.0)
    }


def test_price_estimates(spark, sf001, scratch_dir):
    estimates = pricing.sale_price_model(spark, sf001).toPandas().set_index("listing_no")
    assert estimates.index.is_unique and estimates["predicted_price"].notna().all()
    report = read_latest(spark, f"{table_path(spark, 'sale_price_model', sf001)}/report").first()
    assert report["median_error"] < report["baseline_median_error"] / 4

    # Sale prices of listings that the model is not trained on change no estimate.
    listings = read_table(spark, sf001, "listings")
    late = F.col("listing_no").isin([int(n) for n in estimates.index])
    changed = listings.withColumn("close_price", F.when(late & (F.col("close_price") > 0), F.col("close_price") * 3 + 1).otherwise(F.col("close_price")))
    changed.write.parquet(f"{scratch_dir}/listings.parquet")
    again = pricing.sale_price_model(spark, scratch_dir).toPandas().set_index("listing_no")
    gap = (again["predicted_price"] / estimates["predicted_price"] - 1).abs()
    assert len(again) == len(estimates) and gap.max() < 1e-6
