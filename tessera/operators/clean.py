"""Row filters, sampling and splitting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Remove rows whose ``col`` equals one of ``values`` exactly; NULLs are kept
    (a bare ``NOT IN`` would drop them)."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Point lookup; the equality predicate reaches the Parquet scan."""
    return df.where(F.col(col) == F.lit(value))


def fill_nulls(df: DataFrame, value, cols: list[str]) -> DataFrame:
    """Replace NULL (and NaN in float columns) in ``cols`` with ``value``."""
    return df.fillna(value, subset=cols)


def filter_outliers(df: DataFrame, value: Column | str, k: float = 3.0, out: str | None = None) -> DataFrame:
    """Keep rows whose ``value`` lies strictly inside mean ± k sample standard
    deviations, both computed once over all rows where the value is present.

    The statistics are an uncorrelated scalar subquery, computed once by a partial
    and final aggregate and injected as literals: no collect and no join. Rows with a
    NULL or NaN value drop out; with fewer than two values or zero spread nothing is
    kept.
    """
    v = F.col(value) if isinstance(value, str) else value
    name = out or "_outlier_value"
    base = df.withColumn(name, F.when(~F.isnan(v), v))
    stats = base.select(F.avg(name).alias("m"), F.stddev_samp(name).alias("s"))
    m = stats.select("m").scalar()
    s = stats.select("s").scalar()
    kept = base.where(
        (s > 0) & (F.col(name) > m - F.lit(k) * s) & (F.col(name) < m + F.lit(k) * s)
    )
    return kept if out else kept.drop(name)


def key_uniform(seed: int, *keys: str) -> Column:
    """A deterministic number in [0, 1) derived from the seed and the key values.

    The first 8 hex digits of an MD5 over the seed and keys: independent of layout,
    partitioning and engine, so the same seed always picks the same keys."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16**8))


def sample_by_key(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep every row whose key is chosen; each key is chosen with probability
    ``fraction``, independently and repeatably. All rows of a key go together."""
    return df.where(key_uniform(seed, *keys) < F.lit(fraction))


def split_by_key(
    df: DataFrame, weights: list[float], seed: int, keys: list[str], labels: list[str], out: str = "side"
) -> DataFrame:
    """Label each row with one side of a weighted split decided by its key alone.

    Sides are disjoint and cover every row; the assignment depends only on seed and
    key, never on partitioning. Returns ``df`` with column ``out``."""
    total = float(sum(weights))
    u = key_uniform(seed, *keys)
    expr = None
    acc = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        acc += w / total
        expr = (F.when(u < acc, label)) if expr is None else expr.when(u < acc, label)
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])
    return df.withColumn(out, expr)


def sample_rows(df: DataFrame, fraction: float, seed: int, keys: list[str] | None = None) -> DataFrame:
    """Seeded sample without replacement. With ``keys`` the choice depends only on
    the seed and the key values (repeatable under any layout); without, Spark's
    per-partition sampler is used."""
    if keys:
        return sample_by_key(df, fraction, seed, keys)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def train_test_split(
    df: DataFrame, weights: list[float], seed: int, keys: list[str] | None = None
) -> list[DataFrame]:
    """Seeded, disjoint split into one frame per weight. With ``keys`` a row's side
    depends only on the seed and its key; without, Spark's ``randomSplit`` is used."""
    if not keys:
        return df.randomSplit(weights, seed)
    labels = [str(i) for i in range(len(weights))]
    tagged = split_by_key(df, weights, seed, keys, labels, "_side")
    return [tagged.where(F.col("_side") == lab).drop("_side") for lab in labels]


def top_rows(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ranks 1..n. Planned as a top-n per
    partition and one small merge; only n rows are ranked globally."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``df`` without the columns whose NULL share is strictly above ``threshold``.

    One aggregate measures every column; only the list of column names (bounded by
    the schema) reaches the driver. An empty table keeps all its columns."""
    from tessera.operators.profile import null_profile

    report = null_profile(df).where(F.col("null_share") > F.lit(threshold)).select("column_name")
    return df.drop(*[r["column_name"] for r in report.collect()])
