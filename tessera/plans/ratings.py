"""Rating feed analytics: validity, duplicates, lateness, per-movie and per-user
summaries, genre summaries and the matrix reshaping that feeds factorisation.

*Clean ratings* are the valid ratings reduced to each user's current rating of a
movie (see ``tessera.operators.ratings.clean_ratings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_valid_rating
from tessera.operators import clean, reshape
from tessera.operators.ratings import clean_ratings, delay_hours, late_flag, valid_ratings
from tessera.sources import read_table, table_path, write_version

# A movie's genre list uses this marker when it has no genre.
NO_GENRES = "(no genres listed)"
# Apps that ratings come from.
SOURCES = ["web", "ios", "android", "import", "tv"]
# Ratings made on or after this date form the time hold-out.
HOLDOUT_START = "2019-01-01"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    return clean.top_rows(df, order, n, "rank")


def most_active_users(clean: DataFrame, n: int) -> DataFrame:
    """The n users with the most counted rows, ties by smaller id."""
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return counts.orderBy(F.col("c").desc(), "user_id").limit(n).select("user_id")


def user_top_ratings(spark: SparkSession, data_dir: str, user_id: int | None = None, n: int = 20) -> DataFrame:
    """One user's highest current ratings, best first (default: the most active user)."""
    cr = _clean(spark, data_dir)
    if user_id is None:
        who = most_active_users(cr, 1).scalar()
    else:
        who = F.lit(user_id).cast("bigint")
    mine = cr.where(F.col("user_id") == who)
    order = [F.col("rating").desc(), F.col("rated_at").desc(), F.col("movie_id").asc()]
    return _ranked(mine, order, n).select("rank", "user_id", "movie_id", "rating", "rated_at")


def _movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating statistics from clean ratings, with titles."""
    stats = _clean(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    titled = stats.join(_movie_titles(spark, data_dir).select("movie_id", "title"), "movie_id", "left")
    return titled.select(
        "movie_id", "title", F.col("raters").cast("bigint"), "mean_rating", "min_rating", "max_rating",
        "first_rated_at", "last_rated_at",
    )


# HLL sketch size: 2^16 registers give a relative standard error near 0.4%, and
# small sets are held as exact lists of hashed coupons.
HLL_LG_K = 16


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and an HLL estimate of distinct users per movie over the raw feed.

    Sketches are built per partition and merged, so no user list is ever gathered
    for a movie, however many ratings it has."""
    ratings = read_table(spark, data_dir, "ratings")
    agg = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sk")
    )
    found = agg.select("movie_id", F.col("rows").cast("bigint"), F.hll_sketch_estimate("_sk").cast("bigint").alias("_about"))
    # Few raters are counted exactly; the margin is many times the estimate's error.
    few = found.where(F.col("_about") < 120).select("movie_id")
    exact = ratings.join(few, "movie_id", "left_semi").groupBy("movie_id").agg(F.count_distinct("user_id").alias("_exact"))
    return found.join(exact, "movie_id", "left").select("movie_id", "rows", F.coalesce("_exact", "_about").alias("raters"))


def ratings_by_year_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rating rows per calendar year, with one column per source app.
    Unknown and missing sources count under ``other``, so the columns add up."""
    rows = valid_ratings(read_table(spark, data_dir, "ratings")).distinct()
    source = F.when(F.col("source").isin(SOURCES), F.col("source")).otherwise(F.lit("other"))
    counts = rows.groupBy(F.year("rated_at").alias("year"), source.alias("source")).count()
    names = [*SOURCES, "other"]
    wide = clean.fill_nulls(reshape.pivot_values(counts, "year", "source", "count", names), 0, names)
    return wide.withColumn("ratings", sum((F.col(n) for n in names), F.lit(0).cast("bigint")))


def popular_movies_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n movies with the most raters (then higher mean, then smaller id)."""
    stats = _clean(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating")
    )
    order = [F.col("raters").desc(), F.col("mean_rating").desc(), F.col("movie_id").asc()]
    top = _ranked(stats, order, n)
    titled = top.join(_movie_titles(spark, data_dir).select("movie_id", "title"), "movie_id", "left")
    return titled.select("rank", "movie_id", "title", F.col("raters").cast("bigint"), "mean_rating")


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating count, mean rating and active period."""
    stats = _clean(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return stats.select(
        "user_id",
        F.col("movies").cast("bigint"),
        "mean_rating",
        "first_rated_at",
        "last_rated_at",
        F.datediff(F.to_date("last_rated_at"), F.to_date("first_rated_at")).alias("active_days"),
    )


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings counted by value (NULL and NaN are groups of their own), with
    whether the value is valid."""
    counts = read_table(spark, data_dir, "ratings").groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("rating", is_valid_rating("rating").alias("valid"), F.col("rows").cast("bigint"))


def duplicate_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and re-rated user-movie pairs in the raw feed."""
    ratings = read_table(spark, data_dir, "ratings")
    distinct = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_time = distinct.groupBy("user_id", "movie_id", "rated_at").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies")
    )
    per_pair = per_time.groupBy("user_id", "movie_id").agg(
        F.count(F.col("rated_at")).alias("times"), F.sum("versions").alias("versions"), F.sum("copies").alias("copies")
    )
    return per_pair.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("copies") - F.col("versions")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_if(F.col("times") >= 2).cast("bigint").alias("rerated_pairs"),
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies, counted ratings and mean rating per genre.

    Ratings are reduced to per-movie count and sum first, so the genre explode only
    touches one row per catalog movie."""
    per_movie = _clean(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    movies = _movie_titles(spark, data_dir).select("movie_id", "genres")
    genres = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != F.lit(NO_GENRES)))
    exploded = movies.join(per_movie, "movie_id", "left").select(
        F.explode(genres).alias("genre"), F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0.0)).alias("total")
    )
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.sum("n").cast("bigint").alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("n").cast("double")).alias("mean_rating"),
    )


def late_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source app: rows, rows loaded more than 48 hours late and the longest delay."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late_flag(48.0)).cast("bigint").alias("late_rows"),
        F.max(delay_hours()).alias("max_delay_hours"),
    )


def _wide_long(wide: DataFrame) -> DataFrame:
    movies = [c for c in wide.columns if c != "user_name"]
    return reshape.wide_to_long(wide, ["user_name"], movies, "movie", "rating").select(
        "user_name", "movie", F.col("rating").cast("double")
    )


def wide_ratings_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-by-movie matrix as one row per user and rated movie."""
    return _wide_long(read_table(spark, data_dir, "ratings_wide"))


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based ids for the distinct user names, in code-point order."""
    return reshape.dense_ids(read_table(spark, data_dir, "ratings_wide"), "user_name", "user_id")


def rating_matrix_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rating rows from the wide matrix with dense user and movie ids, written
    as the encoded rating table."""
    long = _wide_long(read_table(spark, data_dir, "ratings_wide").distinct())
    users = reshape.dense_ids(long, "user_name", "user_id")
    movies = reshape.dense_ids(long, "movie", "movie_id")
    encoded = reshape.attach_ids(reshape.attach_ids(long, users, "user_name"), movies, "movie").select(
        "user_name", "movie", "rating", "user_id", "movie_id"
    )
    written = write_version(encoded, table_path(spark, "rating_matrix", data_dir))
    return spark.read.parquet(written)


def ratings_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean ratings labelled 'train' (80%) or 'test' (20%) by user-movie pair."""
    cr = _clean(spark, data_dir).select("user_id", "movie_id", "rating")
    return clean.split_by_key(cr, [0.8, 0.2], seed, ["user_id", "movie_id"], ["train", "test"], "side")


def rmse_time_holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a per-movie mean predictor (global mean for unseen movies) on ratings
    made on or after the hold-out date, trained on those before it."""
    cr = _clean(spark, data_dir).select("movie_id", "rating", "rated_at")
    rating, early = F.col("rating"), F.col("rated_at") < F.lit(HOLDOUT_START).cast("timestamp_ntz")
    # Sums per movie give the squared error of any prediction p as squares - 2 p sum + p² n,
    # so the ratings are read once.
    movie = cr.groupBy("movie_id").agg(
        F.count_if(early).alias("trained"),
        F.coalesce(F.sum(F.when(early, rating)), F.lit(0.0)).alias("trained_sum"),
        F.count_if(~early).alias("n"),
        F.coalesce(F.sum(F.when(~early, rating)), F.lit(0.0)).alias("sum"),
        F.coalesce(F.sum(F.when(~early, rating * rating)), F.lit(0.0)).alias("squares"),
    )
    error = lambda p, n, total, squares: squares - 2 * p * total + p * p * n
    mean, unseen = F.try_divide("trained_sum", "trained"), F.col("trained") == 0
    total = movie.agg(
        F.coalesce(F.sum("trained"), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"),
        F.try_divide(F.sum("trained_sum"), F.sum("trained")).alias("mean"),
        F.coalesce(F.sum(error(mean, F.col("n"), F.col("sum"), F.col("squares"))), F.lit(0.0)).alias("seen_error"),
        *[F.coalesce(F.sum(F.when(unseen, F.col(c))), F.lit(0)).alias(f"unseen_{c}") for c in ("n", "sum", "squares")],
    )
    # Without training rows there is no prediction and so no error.
    unseen_error = error(F.col("mean"), F.col("unseen_n"), F.col("unseen_sum"), F.col("unseen_squares"))
    squared = F.greatest(F.col("seen_error") + unseen_error, F.when(F.col("mean").isNotNull(), F.lit(0.0)))
    return total.select("train_rows", "test_rows", F.sqrt(F.try_divide(squared, "test_rows")).alias("rmse"))


def rating_matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full the user-by-movie matrix of clean ratings is: users, movies, counted
    ratings and the filled share ratings / (users × movies), the first check before
    fitting a factorisation (ALS needs enough observed cells per user and movie)."""
    cr = _clean(spark, data_dir).select("user_id", "movie_id")
    stats = cr.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
    )
    return stats.select(
        F.col("users").cast("bigint"),
        F.col("movies").cast("bigint"),
        F.col("ratings").cast("bigint"),
        F.try_divide(F.col("ratings").cast("double"), F.col("users").cast("double") * F.col("movies")).alias("filled_share"),
    )
