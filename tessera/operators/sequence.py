"""Previous-row values and gaps over an ordered date column.

A global ``lag`` over all rows runs in a single task. Report dates are bounded by the
calendar (at most one distinct value per day), so the work is reshaped around the
distinct dates: rows are first counted per date with a map-side combined aggregate,
the previous distinct date comes from a window over that small table, and rows that
repeat a date (whose previous row is the same date) are handled by their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.reshape import range_parts

# Rows generated per task when repeated rows are re-expanded from their counts.
EXPAND_CHUNK = 100_000


def date_counts(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct non-NULL dates with their row count ``copies`` and the previous
    distinct date ``previous_date`` (NULL for the earliest)."""
    counts = df.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(F.count(F.lit(1)).alias("copies"))
    w = Window.orderBy(date_col)
    return counts.withColumn("previous_date", F.lag(F.col(date_col), 1).over(w))


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times. A large count is first split into chunks
    of at most ``chunk`` rows that are spread over tasks, so one heavy row never
    generates all its copies in a single task."""
    n = F.col(count_col)
    chunks = df.where(n > 0).select(
        "*", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk")
    )
    # Spread the chunks of one heavy row over tasks before generating their copies.
    chunks = chunks.repartition(*[c for c in df.columns if c != count_col], "_chunk")
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    return chunks.select(
        *[c for c in df.columns], F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")
    ).drop("_chunk", "_copy")


def previous_dates(df: DataFrame, date_col: str) -> DataFrame:
    """One output row per input row with a non-NULL date, in date order semantics:
    the date, the preceding row's date and the whole days between them. Rows sharing a
    date sit next to each other, so all but one of them follow the same date (gap 0);
    the remaining one follows the previous distinct date (NULL for the earliest)."""
    dated = date_counts(df, date_col)
    first = dated.select(
        F.col(date_col).alias("report_date"),
        F.col("previous_date"),
        F.datediff(F.col(date_col), F.col("previous_date")).alias("days_between"),
    )
    repeats = expand_counts(
        dated.where(F.col("copies") > 1).select(F.col(date_col), (F.col("copies") - 1).alias("n")), "n"
    ).select(
        F.col(date_col).alias("report_date"),
        F.col(date_col).alias("previous_date"),
        F.lit(0).alias("days_between"),
    )
    return first.unionByName(repeats)


def gap_counts(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct gaps in whole days between consecutive rows in date order (NULL for
    the first row, 0 for a repeated date) with the number of rows having each gap.
    Computed from per-date counts only; no row is regenerated."""
    dated = date_counts(df, date_col)
    first = dated.select(F.datediff(F.col(date_col), F.col("previous_date")).alias("gap_days"), F.lit(1).alias("n"))
    repeats = dated.select(F.lit(0).alias("gap_days"), (F.col("copies") - 1).alias("n")).where("n > 0")
    return (
        first.unionByName(repeats)
        .groupBy("gap_days")
        .agg(F.sum("n").cast("bigint").alias("occurrences"))
    )


def previous_values(
    df: DataFrame, cols: dict[str, str], order_by: list[str], partition_by: list[str] | None = None
) -> DataFrame:
    """For each ``{source: out}`` pair add ``out``: the value of ``source`` in the
    preceding row in ``order_by`` order (within the same ``partition_by`` key when
    given); NULL for the first row.

    A ``lag`` window per key would hold a whole key (or, without keys, the whole table)
    in one task. Instead the rows are cut into ranges of (partition_by, order_by), which
    splits even a key holding a third of all rows over many tasks. The lag runs inside
    each range, and the first row of a range takes the last row of the range before it.
    ``order_by`` should order the rows of a key totally; rows that tie are ordered
    arbitrarily."""
    keys = list(partition_by or [])
    order = [F.col(c).asc_nulls_first() for c in keys] + [F.col(c).asc() for c in order_by]
    ranged = range_parts(df, order)
    row = F.struct(
        *[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"value{j}") for j, c in enumerate(cols)]
    )
    # One row for each range, so this window over all of them is small.
    last = ranged.groupBy("_part").agg(F.max_by(row, "_pos").alias("_last"))
    edges = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_edge"))
    lagged = ranged.withColumn("_previous", F.lag(row).over(Window.partitionBy("_part").orderBy("_pos"))).join(edges, "_part")
    lagged = lagged.withColumn("_previous", F.when(F.col("_pos") == 0, F.col("_edge")).otherwise(F.col("_previous")))
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_previous.key{i}"))
    found = {out: F.when(same_key, F.col(f"_previous.value{j}")) for j, out in enumerate(cols.values())}
    return lagged.withColumns(found).drop("_part", "_pos", "_edge", "_previous")


def previous_value(
    df: DataFrame, col: str, order_by: list[str], out: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Add ``out``: the value of ``col`` in the preceding row (see ``previous_values``)."""
    return previous_values(df, {col: out}, order_by, partition_by)
