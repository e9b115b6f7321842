"""Rating validation and the clean-rating view every rating job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_valid_rating
from tessera.operators.dedup import latest_per_key


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is a number from 0.5 to 5.0 in steps of 0.5."""
    return ratings.where(is_valid_rating("rating"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings reduced to the current rating of every user and movie: the row
    with the latest ``rated_at``, then the latest ``loaded_at`` (ties: any one)."""
    return latest_per_key(
        valid_ratings(ratings), ["user_id", "movie_id"], [F.col("rated_at").desc(), F.col("loaded_at").desc()]
    )


def delay_micros():
    """Microseconds from ``rated_at`` to ``loaded_at``, on wall-clock values (no time
    zone, so daylight-saving shifts never distort it)."""
    gap = F.col("loaded_at") - F.col("rated_at")
    part = lambda unit: F.extract(F.lit(unit), gap)
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes.cast("long") * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def late_flag(hours: float = 48.0):
    """True when a rating was loaded more than ``hours`` after it was made."""
    return delay_micros() > F.lit(int(hours * 3600 * 1_000_000))


def delay_hours():
    """Hours from ``rated_at`` to ``loaded_at`` as a double."""
    return delay_micros().cast("double") / F.lit(3600.0 * 1_000_000)
