"""Listing jobs: cleaning, profiling, derived features and encoders.

Every job reads the raw ``listings`` export (one row per listing version, repeats
included) unless it says it works on *current* listings, the newest version of each
listing number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_iso_date
from tessera.operators import clean, encode, features, profile
from tessera.operators.dedup import current_listings, version_audit
from tessera.sources import read_table

ID = ["listing_no", "modified_at"]

# Assumable-mortgage values that mark a listing as carrying an assumable mortgage.
ASSUMABLE_YES = ["Yes w/ Qualifying", "Yes w/No Qualifying"]

# Numeric listing columns described by the column profile.
NUMERIC_COLUMNS = [
    "list_price", "close_price", "assessed_valuation", "taxes", "acres", "foundation_size",
    "sqft_above", "sqft_below", "bedrooms", "baths_total", "year_built", "days_on_market",
]

SQFT_PER_ACRE = 43560.0
BEDROOM_SPLITS = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, float("inf")]
SPARSE_THRESHOLD = 0.6


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


# ---------------------------------------------------------------- filters

def exclude_assumable(df: DataFrame) -> DataFrame:
    """Drop listings carrying an assumable mortgage; an empty field is kept."""
    return clean.exclude_values(df, "assumable_mortgage", ASSUMABLE_YES)


def exclude_assumable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings without an assumable mortgage (exact text match; NULL kept)."""
    return exclude_assumable(_listings(spark, data_dir)).select(*ID, "assumable_mortgage")


def with_log_close_price(df: DataFrame) -> DataFrame:
    return df.withColumn("log_close_price", F.when(F.col("close_price") > 0, F.ln("close_price")))


def log_price_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose log sale price lies strictly within mean ± 3 sample standard
    deviations (one pass; non-positive or missing prices drop out)."""
    df = with_log_close_price(_listings(spark, data_dir).select(*ID, "close_price"))
    return clean.filter_outliers(df, "log_close_price", 3.0)


def sample_listings(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """A repeatable sample of listing numbers (all versions of a chosen listing)."""
    df = _listings(spark, data_dir).select(*ID, "list_price")
    return clean.sample_by_key(df, fraction, seed, ["listing_no"])


def top_priced_listings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most expensive current listings, ties by listing number.

    The sort with a limit keeps a top-n per partition and merges those in one small
    task; only n rows are ever ranked globally."""
    cur = current_listings(_listings(spark, data_dir).select("listing_no", "city", "list_price", "modified_at"))
    priced = cur.where(F.col("list_price").isNotNull())
    top = clean.top_rows(priced, [F.col("list_price").desc(), F.col("listing_no").asc()], n, "rank")
    return top.select("rank", "listing_no", "city", "list_price")


# ---------------------------------------------------------------- profiles

def distinct_assumable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assumable-mortgage values (NULL included) with row counts."""
    return profile.value_counts(_listings(spark, data_dir), "assumable_mortgage", "rows").select(
        "assumable_mortgage", F.col("rows").cast("bigint")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every listing column."""
    return profile.null_profile(_listings(spark, data_dir))


def sparse_column_report(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """The NULL profile with ``kept``: false exactly when the NULL share is strictly
    above ``threshold``. An empty table keeps every column."""
    prof = profile.null_profile(df)
    return prof.withColumn("kept", F.coalesce(~(F.col("null_share") > F.lit(threshold)), F.lit(True)))


def drop_sparse(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """``df`` without its mostly-NULL columns (NULL share strictly above ``threshold``)."""
    return clean.drop_sparse_columns(df, threshold)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listing columns are mostly empty: NULL count, share and the keep flag.

    The listing table without the dropped columns is written beside the report as a
    new version of the ``listings_without_sparse_columns`` table."""
    from tessera.sources import table_path, write_version

    listings = _listings(spark, data_dir)
    report = sparse_column_report(listings).persist()
    dropped = [r["column_name"] for r in report.where(~F.col("kept")).collect()]
    write_version(listings.drop(*dropped), table_path(spark, "listings_without_sparse_columns", data_dir))
    return report


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, extremes and skewness of the numeric columns."""
    return profile.numeric_profile(_listings(spark, data_dir), NUMERIC_COLUMNS)


def _yard(df: DataFrame) -> DataFrame:
    df = features.convert_units(df, "acres", SQFT_PER_ACRE, "lot_size_sqft")
    return features.column_difference(df, "lot_size_sqft", "foundation_size", "yard_size")


def close_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of lot size, foundation size and yard size with sale price."""
    df = _yard(_listings(spark, data_dir))
    return profile.target_correlations(
        df,
        {"acres": F.col("acres"), "foundation_size": F.col("foundation_size"), "yard_size": F.col("yard_size")},
        F.col("close_price"),
    )


def _area_rates(df: DataFrame) -> DataFrame:
    return features.rate_per_total(df, "baths_total", ["sqft_above", "sqft_below"], "total_sqft", "baths_per_1000_sqft")


def sqft_price_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines of sale price on total area and on baths per 1,000 sq ft."""
    df = _area_rates(_listings(spark, data_dir))
    return profile.linear_fit(
        df,
        {"total_sqft": F.col("total_sqft"), "baths_per_1000_sqft": F.col("baths_per_1000_sqft")},
        F.col("close_price"),
    )


def _weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("list_date", parse_iso_date("list_date")).withColumn("weekday", F.dayofweek("list_date"))


def listing_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per weekday of the list date (1 = Sunday), NULL dates as one group."""
    df = _weekday(_listings(spark, data_dir).select("list_date"))
    return profile.value_counts(df, "weekday", "rows").select("weekday", F.col("rows").cast("bigint"))


def bedroom_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of bedroom counts."""
    return profile.histogram(_listings(spark, data_dir), "bedrooms", bins)


def bedroom_density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of bedroom counts on an even grid."""
    return profile.density_curve(_listings(spark, data_dir), "bedrooms", points)


def approx_city_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate list-price quartiles per city (rank error ≤ 0.1% of the group)."""
    df = _listings(spark, data_dir).where(F.col("city").isNotNull() & F.col("list_price").isNotNull())
    out = profile.approx_quantiles(df, "city", "list_price", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], 1000)
    return out.select("city", F.col("rows").cast("bigint"), "p25", "p50", "p75")


def listing_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and multi-version listings in the raw feed."""
    return version_audit(_listings(spark, data_dir), "listing_no")


def city_year_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median list price per city and list year over current listings."""
    cur = current_listings(_listings(spark, data_dir).select("listing_no", "city", "list_date", "list_price", "modified_at"))
    dated = cur.select("city", F.year(parse_iso_date("list_date")).alias("list_year"), "list_price").where(
        F.col("city").isNotNull() & F.col("list_year").isNotNull() & F.col("list_price").isNotNull()
    )
    med = profile.exact_group_median(dated, ["city", "list_year"], "list_price", "median_list_price")
    return med.select("city", F.col("list_year").cast("int"), F.col("rows").cast("bigint").alias("listings"), "median_list_price")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repricing across a listing's versions: every distinct version with the list
    price of the version before it (in modified_at order), the change and the whole
    days since that version; NULL for a listing's first version."""
    from tessera.operators import sequence

    versions = _listings(spark, data_dir).select("listing_no", "modified_at", "list_price").distinct()
    with_prev = sequence.previous_values(
        versions, {"list_price": "previous_price", "modified_at": "_previous_at"}, ["modified_at"], ["listing_no"]
    )
    return with_prev.select(
        "listing_no",
        "modified_at",
        "list_price",
        "previous_price",
        (F.col("list_price") - F.col("previous_price")).alias("price_change"),
        F.datediff(F.to_date("modified_at"), F.to_date("_previous_at")).alias("days_since_previous"),
    )


# ---------------------------------------------------------------- derived features

def lot_and_yard_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot size in square feet and yard size (lot minus foundation)."""
    return _yard(_listings(spark, data_dir)).select(*ID, "lot_size_sqft", "yard_size")


VALUE_RATIOS = {
    "assessed_to_list": ("assessed_valuation", "list_price"),
    "tax_to_list": ("taxes", "list_price"),
    "bed_to_baths": ("bedrooms", "baths_total"),
}


def value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value and taxes relative to list price, bedrooms per bath."""
    return features.ratio_features(_listings(spark, data_dir), VALUE_RATIOS).select(*ID, *VALUE_RATIOS)


def baths_per_thousand_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total living area and bathrooms per 1,000 square feet of it."""
    return _area_rates(_listings(spark, data_dir)).select(*ID, "total_sqft", "baths_per_1000_sqft")


def days_on_market_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on market as a whole percentage of its observed range."""
    df = _listings(spark, data_dir).select(*ID, "days_on_market")
    return features.percent_scale(df, "days_on_market", "days_pct")


SCALED_COLUMNS = ["days_on_market", "list_price", "sqft_above"]


def min_max_scaled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on market, list price and above-ground area scaled to 0-1."""
    df = features.min_max_scale(_listings(spark, data_dir), SCALED_COLUMNS)
    return df.select(*ID, *[f"scaled_{c}" for c in SCALED_COLUMNS])


def year_built_reflection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year built reflected (newest = 1) and its inverse log."""
    df = _listings(spark, data_dir).select(*ID, "year_built")
    return features.reflect_inverse_log(df, "year_built", "reflected_year_built", "adj_year_built")


def weekday_flags(df: DataFrame) -> DataFrame:
    """Parsed list date, weekday (1 = Sunday), the threshold weekend flag (weekday > 5,
    i.e. Friday and Saturday, 1.0/0.0) and the calendar weekend flag."""
    df = features.binarize(_weekday(df), "weekday", 5.0, "listed_on_weekend")
    return df.withColumn("is_weekend", F.col("weekday").isin(1, 7))


def list_weekday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date, weekday and two weekend flags for every listing row."""
    df = weekday_flags(_listings(spark, data_dir).select(*ID, "list_date"))
    return df.select(*ID, "list_date", "weekday", "listed_on_weekend", "is_weekend")


GARAGE_RULES = [("Attached Garage", 1), ("Detached Garage", 0)]


def attached_garage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for an attached garage, 0 for detached only, else NULL."""
    df = _listings(spark, data_dir).select(*ID, "garage_description")
    return features.pattern_flag(df, "garage_description", GARAGE_RULES, "has_attached_garage")


def garage_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per garage tag with its position."""
    df = _listings(spark, data_dir).select(*ID, "garage_description")
    out = features.explode_tags(df, "garage_description", ", ", "position", "tag")
    return out.select(*ID, F.col("position").cast("int"), "tag")


def distinct_garage_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct garage tags with their number of occurrences."""
    tags = _listings(spark, data_dir).select(F.explode(features.split_tags("garage_description")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def garage_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per garage tag for every listing row (long form)."""
    df = _listings(spark, data_dir).select(*ID, "garage_description")
    return encode.multi_hot_long(df, "garage_description", ID)


def bedroom_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedroom counts bucketed at 0, 1, 2, 3, 4, 5, ∞."""
    df = _listings(spark, data_dir).select(*ID, "bedrooms")
    return encode.bucketize(df, "bedrooms", BEDROOM_SPLITS, "bedroom_bucket")


def school_district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """School districts indexed by descending frequency (ties by text)."""
    df = _listings(spark, data_dir).select(*ID, "school_district")
    indexed, _ = encode.frequency_index(df, "school_district", "school_index")
    return indexed.select(*ID, "school_district", "school_index")


def school_district_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot school district with the last category as the all-zero level."""
    df = _listings(spark, data_dir).select(*ID, "school_district")
    indexed, k = encode.frequency_index(df, "school_district", "_idx")
    return indexed.select(*ID, "school_district", encode.one_hot(F.col("_idx"), k).alias("school_vec"))


# ---------------------------------------------------------------- composite jobs

def listing_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listing table: assumable-mortgage rows dropped, log sale price
    outliers removed, days on market as a percentage of its range, year built
    reflected and inverse-logged, and mostly-NULL columns dropped."""
    df = exclude_assumable(_listings(spark, data_dir))
    df = clean.filter_outliers(with_log_close_price(df), "log_close_price", 3.0)
    df = features.percent_scale(df, "days_on_market", "days_pct")
    df = features.reflect_inverse_log(df, "year_built", "reflected_year_built", "adj_year_built")
    return drop_sparse(df)


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready listing feature table, one row per listing row: areas, value
    ratios, list date and weekday flags, the city's prior-year median price, garage tags
    with hashed feature numbers, bedroom bucket and school district index and one-hot vector."""
    from tessera.plans.walk import attach_prior_year_median

    df = _listings(spark, data_dir)
    df = _yard(df)
    df = _area_rates(df)
    df = features.ratio_features(df, VALUE_RATIOS)
    df = weekday_flags(df)
    df = attach_prior_year_median(df, read_table(spark, data_dir, "median_prices"), F.col("list_date"))
    df = encode.hashed_tags(df, "garage_description", "garage_tags")
    df = encode.bucketize(df, "bedrooms", BEDROOM_SPLITS, "bedroom_bucket")
    df, k = encode.frequency_index(df, "school_district", "school_index")
    return df.withColumn("school_vec", encode.one_hot(F.col("school_index"), k))
