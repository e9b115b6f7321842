"""Derived numeric, date and text columns.

All operators add columns with one ``withColumns`` projection, so a chain of them
collapses into a single code-generated stage. Statistics a formula needs (minimum,
maximum) are scalar subqueries: computed once and injected as literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import safe_divide


def _no_case_collision(df: DataFrame, outs: list[str]) -> None:
    existing = {c.lower(): c for c in df.columns}
    for o in outs:
        if o.lower() in existing and existing[o.lower()] != o:
            raise ValueError(f"output column {o!r} collides with input column {existing[o.lower()]!r}")


def _present(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def convert_units(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """``out = col * factor`` (e.g. acres × 43,560 = square feet)."""
    _no_case_collision(df, [out])
    return df.withColumn(out, F.col(col).cast("double") * F.lit(float(factor)))


def column_difference(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``out = a − b``; may be negative; NULL on a NULL operand."""
    _no_case_collision(df, [out])
    return df.withColumn(out, F.col(a).cast("double") - F.col(b).cast("double"))


def ratio_features(df: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """``out = numerator / denominator`` for each entry; NULL on a NULL operand or a
    zero divisor, so the job never fails on division."""
    _no_case_collision(df, list(ratios))
    return df.withColumns({out: safe_divide(n, d) for out, (n, d) in ratios.items()})


def rate_per_total(
    df: DataFrame, col: str, parts: list[str], total_out: str, rate_out: str, per: float = 1000.0
) -> DataFrame:
    """Sum ``parts`` into ``total_out``, then ``rate_out = col / (total / per)``.

    A NULL part makes both NULL; a zero total makes the rate NULL."""
    _no_case_collision(df, [total_out, rate_out])
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    df = df.withColumn(total_out, total)
    return df.withColumn(rate_out, safe_divide(F.col(col), F.col(total_out).cast("double") / F.lit(per)))


def min_max_scale(df: DataFrame, cols: list[str], prefix: str = "scaled_") -> DataFrame:
    """Add ``<prefix><col> = (x − lo) / (hi − lo)`` for each column.

    lo and hi ignore NULL and NaN; a NULL/NaN value or a constant column gives NULL.
    All extremes come from one merged aggregate."""
    stats = df.select(
        *[F.min(_present(df, c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(_present(df, c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    )
    new = {}
    for i, c in enumerate(cols):
        lo = stats.select(f"lo{i}").scalar().cast("double")
        hi = stats.select(f"hi{i}").scalar().cast("double")
        x = _present(df, c).cast("double")
        new[f"{prefix}{c}"] = F.when(hi > lo, (x - lo) / (hi - lo))
    _no_case_collision(df, list(new))
    return df.withColumns(new)


def percent_scale(df: DataFrame, col: str, out: str, round_first: bool = False) -> DataFrame:
    """Position of ``col`` in its observed range as a whole percentage.

    By default multiply by 100 and then round half away from zero. ``round_first``
    rounds the 0-1 fraction first, which only ever yields 0 or 100."""
    stats = df.select(F.min(_present(df, col)).alias("lo"), F.max(_present(df, col)).alias("hi"))
    lo = stats.select("lo").scalar().cast("double")
    hi = stats.select("hi").scalar().cast("double")
    above = _present(df, col).cast("double") - lo
    # Multiplied before dividing: 29 of 200 is 14.5 only in this order.
    value = F.round(above / (hi - lo)) * 100.0 if round_first else F.round(above * 100.0 / (hi - lo))
    value = F.when(hi > lo, value)
    _no_case_collision(df, [out])
    return df.withColumn(out, value.cast("double"))


def reflect_inverse_log(df: DataFrame, col: str, reflected_out: str, adjusted_out: str) -> DataFrame:
    """Correct left skew: r = max + 1 − x, then 1 / ln r.

    The maximum reflects to 1 and ln 1 = 0, so those rows get NULL."""
    top = df.select(F.max(F.col(col)).alias("m")).scalar()
    reflected = top + F.lit(1) - F.col(col)
    _no_case_collision(df, [reflected_out, adjusted_out])
    df = df.withColumn(reflected_out, reflected.cast(df.schema[col].dataType))
    return df.withColumn(adjusted_out, F.try_divide(F.lit(1.0), F.ln(F.col(reflected_out).cast("double"))))


def pattern_flag(df: DataFrame, col: str, rules: list[tuple[str, int]], out: str) -> DataFrame:
    """Case-sensitive substring rules; the first rule that matches sets the value,
    no match (or NULL text) gives NULL."""
    c = F.col(col)
    expr = None
    for text, value in rules:
        cond = F.instr(c, text) > 0
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(out, expr)


def split_tags(col: str | Column, sep: str = ", ") -> Column:
    """Split text at every exact occurrence of ``sep`` (taken literally, not as a
    regular expression). NULL text gives NULL; empty text gives one empty tag."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, F.lit(_regex_quote(sep)))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)


def explode_tags(df: DataFrame, col: str, sep: str, pos_out: str, tag_out: str) -> DataFrame:
    """One row per tag with its 0-based position; NULL text gives no row and repeated
    tags each give a row."""
    return df.select(
        *[c for c in df.columns if c != col],
        F.posexplode(split_tags(col, sep)).alias(pos_out, tag_out),
    )


def binarize(df: DataFrame, col: str, threshold: float, out: str) -> DataFrame:
    """1.0 when ``col`` is strictly above ``threshold``, else 0.0 (NULL and NaN give
    0.0), the rule of MLlib's Binarizer, for any numeric input type."""
    x = F.col(col).cast("double")
    _no_case_collision(df, [out])
    return df.withColumn(out, F.when(~F.isnan(x) & (x > F.lit(float(threshold))), F.lit(1.0)).otherwise(F.lit(0.0)))
