"""Column expressions shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written as yyyy-MM-dd, optionally followed by one space and a clock time.
ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"

# A plain decimal number: optional sign, digits, optional fraction.
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Date from text reading ``yyyy-MM-dd`` (after trimming), optionally followed by a
    space and a time. Any other text, empty text and NULL give NULL; impossible
    calendar dates such as 2019-02-30 give NULL too."""
    text = F.trim(_col(c))
    day = F.regexp_extract(text, ISO_DATE_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def parse_plain_date(c) -> Column:
    """Date from text that reads ``yyyy-MM-dd`` after trimming, and nothing more."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def numeric_text(c) -> Column:
    """A number read from trimmed text; text that is not a plain decimal gives NULL
    (so markers such as ``NA``, ``NaN`` or ``Infinity`` never match anything)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def coordinate_key(c, digits: int = 5) -> Column:
    """A coordinate rounded to ``digits`` decimals, halves away from zero.

    Spark's ``round`` rounds the decimal value HALF_UP, which for doubles is half away
    from zero; NaN never matches a join key because it is mapped to NULL here."""
    x = _col(c)
    return F.when(~F.isnan(x), F.round(x, digits))


def is_valid_rating(c, low: float = 0.5, high: float = 5.0, step: float = 0.5) -> Column:
    """True for a number between ``low`` and ``high`` that lies on the ``step`` grid.

    NULL and NaN give false (never NULL), so the expression is safe in ``where``."""
    x = _col(c)
    on_grid = (x / F.lit(step)) == F.floor(x / F.lit(step))
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= low) & (x <= high) & on_grid, F.lit(False))


def safe_divide(a, b) -> Column:
    """``a / b`` as a double, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def row_fingerprint(*cols) -> Column:
    """A 128-bit fingerprint of a row's values, as a two-field struct of longs.

    Two independent 64-bit hashes make accidental collisions negligible even over
    trillions of rows, while keeping state and shuffle keys to 16 bytes per row."""
    cs = [_col(c) for c in cols]
    # Hashes skip NULLs; a flag for each column keeps (1, NULL, 5) apart from (1, 5, NULL).
    cs += [c.isNull() for c in cs]
    return F.struct(
        F.xxhash64(*cs).alias("h1"),
        F.xxhash64(F.lit("tessera-row"), *cs).alias("h2"),
    )
