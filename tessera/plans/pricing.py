"""Jobs that judge prices of listings: estimates by a model."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_iso_date
from tessera.operators.dedup import current_listings
from tessera.sources import read_table, table_path, write_version

#: Sales listed before this day train the model.
CUTOFF = "2019-01-01"
AMOUNTS = ["list_price", "assessed_valuation", "taxes", "acres", "foundation_size", "sqft_above"]
COUNTS = ["sqft_below", "bedrooms", "baths_total", "year_built", "days_on_market"]


def price_pipeline() -> Pipeline:
    """Feature preparation and a linear model of the logarithm of a sale price.

    Amounts enter as logarithms, so that errors count in proportion. Missing and impossible
    values take the median of the training rows. The Huber loss keeps the odd mistyped
    price from bending the fit."""
    logs = [f"CASE WHEN {c} > 0 AND NOT isnan({c}) THEN ln({c}) END AS ln_{c}" for c in AMOUNTS]
    numbers = [f"CAST({c} AS DOUBLE) AS n_{c}" for c in COUNTS]
    columns = [*(f"ln_{c}" for c in AMOUNTS), *(f"n_{c}" for c in COUNTS), "listed"]
    listed = "CAST(year(list_date) + month(list_date) / 12 AS DOUBLE) AS listed"
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join([*logs, *numbers, listed])} FROM __THIS__")
    fill = Imputer(strategy="median", inputCols=columns, outputCols=[f"{c}_filled" for c in columns])
    gather = VectorAssembler(inputCols=fill.getOutputCols(), outputCol="features")
    model = LinearRegression(labelCol="ln_close_price", loss="huber", maxIter=25)
    return Pipeline(stages=[prepare, fill, gather, model])


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sale price of every current listing that the model was not trained on.

    The fitted model is saved with its feature preparation, and the estimates are scored
    from the saved copy. The median error on sold listings is written beside that of always
    naming the median sale price."""
    base = table_path(spark, "sale_price_model", data_dir)
    listings = current_listings(read_table(spark, data_dir, "listings")).withColumn("list_date", parse_iso_date("list_date"))
    # Written once, so that of equally new versions of a listing the same one counts throughout.
    listings = spark.read.parquet(write_version(listings, f"{base}/listings"))
    sold = (F.col("close_price") > 0) & ~F.isnan("close_price")
    trains = F.coalesce(sold & (F.col("list_date") < F.lit(CUTOFF).cast("date")), F.lit(False))
    train, rest = listings.where(trains), listings.where(~trains)

    fitted = price_pipeline().fit(train.withColumn("ln_close_price", F.ln("close_price")))
    saved = f"{base}/model-{uuid.uuid4().hex[:12]}"
    fitted.write().save(saved)
    scored = PipelineModel.load(saved).transform(rest)
    estimates = spark.read.parquet(write_version(scored.select("listing_no", "close_price", F.exp("prediction").alias("predicted_price")), f"{base}/estimates"))
    median = lambda c: F.percentile_approx(c, 0.5)
    usual = train.select(median("close_price")).scalar()
    report = estimates.where(sold).agg(
        F.count("*").alias("sold"), median(F.abs(F.col("predicted_price") - F.col("close_price"))).alias("median_error"),
        median(F.abs(usual - F.col("close_price"))).alias("baseline_median_error"),
    )
    write_version(report, f"{base}/report")
    return estimates
