"""Declared schemas for the raw tables and a reader that applies them.

Reading with a declared schema (instead of trusting whatever the files say) keeps
job output types stable and lets Spark prune columns before any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LISTING_FIELDS = [
    ("listing_no", T.LongType()),
    ("city", T.StringType()),
    ("list_date", T.StringType()),
    ("list_price", T.DoubleType()),
    ("close_price", T.DoubleType()),
    ("assessed_valuation", T.DoubleType()),
    ("taxes", T.DoubleType()),
    ("acres", T.DoubleType()),
    ("foundation_size", T.IntegerType()),
    ("sqft_above", T.IntegerType()),
    ("sqft_below", T.IntegerType()),
    ("bedrooms", T.IntegerType()),
    ("baths_total", T.IntegerType()),
    ("year_built", T.IntegerType()),
    ("days_on_market", T.IntegerType()),
    ("assumable_mortgage", T.StringType()),
    ("garage_description", T.StringType()),
    ("school_district", T.StringType()),
    ("pool_description", T.StringType()),
    ("fence", T.StringType()),
    ("basement", T.StringType()),
    ("remarks", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("modified_at", T.TimestampNTZType()),
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "listings": _struct(_LISTING_FIELDS),
    "walk_scores": _struct(
        [("latitude", T.StringType()), ("longitude", T.StringType()), ("walk_score", T.IntegerType())]
    ),
    "median_prices": _struct(
        [("city", T.StringType()), ("year", T.IntegerType()), ("median_home_value", T.DoubleType())]
    ),
    "rate_reports": _struct([("report_date", T.StringType()), ("rate_30yr", T.DoubleType())]),
    "movies": _struct(
        [
            ("movie_id", T.LongType()),
            ("title", T.StringType()),
            ("genres", T.StringType()),
            ("release_year", T.IntegerType()),
        ]
    ),
    "ratings": _struct(
        [
            ("user_id", T.LongType()),
            ("movie_id", T.LongType()),
            ("rating", T.DoubleType()),
            ("rated_at", T.TimestampNTZType()),
            ("loaded_at", T.TimestampNTZType()),
            ("source", T.StringType()),
        ]
    ),
}


def table_file(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table; tables with a declared schema are read with it.

    ``ratings_wide`` has one column per movie, so its schema is taken from the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_file(data_dir, name))
