"""Lookup joins, coordinate matching and join-quality audits.

Joins are stated declaratively and Catalyst chooses the strategy: a side whose file
size is small is broadcast at planning time, adaptive execution re-plans on actual
shuffle sizes and splits skewed partitions of a sort-merge join. The audits never
materialise a fanned-out join; they multiply per-key counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import coordinate_key, numeric_text


def coordinate_keys(df: DataFrame, lat: str, lon: str, digits: int | None = 5, prefix: str = "_k") -> DataFrame:
    """Add numeric join keys for a stored (double) coordinate pair, rounded to
    ``digits`` decimals halves away from zero, or as stored when ``digits`` is None."""
    if digits is None:
        klat = F.when(~F.isnan(F.col(lat)), F.col(lat))
        klon = F.when(~F.isnan(F.col(lon)), F.col(lon))
    else:
        klat, klon = coordinate_key(lat, digits), coordinate_key(lon, digits)
    return df.withColumns({f"{prefix}_lat": klat, f"{prefix}_lon": klon})


def text_coordinate_keys(df: DataFrame, lat: str, lon: str, prefix: str = "_w") -> DataFrame:
    """Add numeric join keys for a text coordinate pair (trimmed; non-numbers NULL)."""
    return df.withColumns({f"{prefix}_lat": numeric_text(lat), f"{prefix}_lon": numeric_text(lon)})


def join_on_coordinates(
    listings: DataFrame,
    walk: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    walk_lat: str = "latitude",
    walk_lon: str = "longitude",
    digits: int = 5,
) -> DataFrame:
    """Left join of every listing row to the walk rows at the same point.

    The listing coordinates are rounded to ``digits`` decimals; the walk coordinates
    are trimmed text read as numbers. Both numbers must be equal; NULL never matches.
    Walk columns whose names the listings already use come back prefixed ``walk_``
    so no name is ambiguous, and the
    listing's rounded coordinates replace ``lat``/``lon``."""
    left = coordinate_keys(listings, lat, lon, digits)
    right = text_coordinate_keys(walk, walk_lat, walk_lon)
    taken = set(listings.columns)
    right = right.select(
        *[F.col(c).alias(f"walk_{c}" if c in taken else c) for c in walk.columns],
        "_w_lat",
        "_w_lon",
        F.lit(True).alias("_matched"),
    )
    joined = left.join(
        right,
        (F.col("_k_lat") == F.col("_w_lat")) & (F.col("_k_lon") == F.col("_w_lon")),
        "left",
    )
    return joined.withColumns(
        {lat: F.col("_k_lat"), lon: F.col("_k_lon"), "matched": F.coalesce(F.col("_matched"), F.lit(False))}
    ).drop("_k_lat", "_k_lon", "_w_lat", "_w_lon", "_matched")


def join_prior_period(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    date: Column,
    period_year: str,
    value: str,
    out: str,
    lag: int = 1,
) -> DataFrame:
    """Attach the same key's figure for the year ``lag`` years before ``date``.

    Adds list_year, report_year and ``out``; a missing key-year, a NULL key or a NULL
    date give NULL. A left join: one output row per input row as long as ``periods``
    has one row per key and year."""
    dated = df.withColumn("list_year", F.year(date)).withColumn("report_year", F.col("list_year") - F.lit(lag))
    ref = periods.select(F.col(key).alias("_p_key"), F.col(period_year).alias("_p_year"), F.col(value).alias(out))
    joined = dated.join(
        ref, (F.col(key) == F.col("_p_key")) & (F.col("report_year") == F.col("_p_year")), "left"
    )
    return joined.drop("_p_key", "_p_year")


def _all_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def _walk_key_counts(walk: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per walk key: the number of walk rows and of rows with a score."""
    return (
        walk.select(*[c.alias(n) for n, c in keys.items()], "walk_score")
        .where(_all_present(list(keys)))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_walk"), F.count("walk_score").alias("n_scored"))
    )


def audit_join_matches(listings: DataFrame, walk: DataFrame, digits: int = 5) -> DataFrame:
    """Matched and unmatched listing rows for two key choices: coordinates rounded to
    ``digits`` decimals ('rounded') and as stored ('unrounded').

    Walk rows are reduced to counts per point first (one row per key), so the join
    never fans out; the listing rows of both choices go through one join."""
    walk_counts = _walk_key_counts(walk, {"_j_lat": numeric_text("latitude"), "_j_lon": numeric_text("longitude")})
    choices = F.array(
        F.struct(F.lit("rounded").alias("key_choice"), coordinate_key("latitude", digits).alias("_j_lat"),
                 coordinate_key("longitude", digits).alias("_j_lon")),
        F.struct(F.lit("unrounded").alias("key_choice"), F.when(~F.isnan("latitude"), F.col("latitude")).alias("_j_lat"),
                 F.when(~F.isnan("longitude"), F.col("longitude")).alias("_j_lon")),
    )
    keyed = listings.select(F.inline(choices))
    joined = keyed.join(walk_counts, ["_j_lat", "_j_lon"], "left")
    matched = F.coalesce(F.col("n_walk"), F.lit(0)) > 0
    rows = F.greatest(F.coalesce(F.col("n_walk"), F.lit(0)), F.lit(1))

    def counts(choice: str) -> Column:
        mine = F.col("key_choice") == choice
        return F.struct(
            F.lit(choice).alias("key_choice"),
            F.count_if(mine).alias("listing_rows"),
            F.count_if(mine & matched).alias("matched"),
            F.count_if(mine & ~matched).alias("unmatched"),
            F.count_if(mine & matched & (F.col("n_scored") == 0)).alias("null_score"),
            F.coalesce(F.sum(F.when(mine, rows)), F.lit(0)).cast("bigint").alias("output_rows"),
        )

    # One aggregate without groups, so an empty table has a row for each choice too.
    return joined.agg(F.array(counts("rounded"), counts("unrounded")).alias("choices")).select(F.inline("choices"))


def audit_join_fanout(listings: DataFrame, walk: DataFrame, digits: int = 5) -> DataFrame:
    """Rows a left join would produce with both rounded coordinates as keys ('both')
    versus rounded longitude alone ('longitude_only'), from per-key counts on both
    sides: Σ n_left · max(n_right, 1). Nothing is fanned out."""
    out = []
    for choice, keys_l, keys_w in [
        (
            "both",
            {"_a": coordinate_key("latitude", digits), "_b": coordinate_key("longitude", digits)},
            {"_a": numeric_text("latitude"), "_b": numeric_text("longitude")},
        ),
        ("longitude_only", {"_b": coordinate_key("longitude", digits)}, {"_b": numeric_text("longitude")}),
    ]:
        names = list(keys_l)
        left = listings.select(*[c.alias(n) for n, c in keys_l.items()]).groupBy(*names).agg(
            F.count(F.lit(1)).alias("n_left")
        )
        right = (
            walk.select(*[c.alias(n) for n, c in keys_w.items()])
            .where(_all_present(names))
            .groupBy(*names)
            .agg(F.count(F.lit(1)).alias("n_right"))
        )
        joined = left.join(right, names, "left")
        out.append(
            joined.agg(
                F.lit(choice).alias("key_choice"),
                F.coalesce(F.sum("n_left"), F.lit(0)).cast("bigint").alias("listing_rows"),
                F.coalesce(
                    F.sum(F.col("n_left") * F.greatest(F.coalesce(F.col("n_right"), F.lit(0)), F.lit(1))), F.lit(0)
                ).cast("bigint").alias("output_rows"),
            )
        )
    return out[0].unionByName(out[1])
