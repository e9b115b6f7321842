"""Mortgage rate report jobs: report cadence and week-over-week changes.

Report dates are the trimmed ``report_date`` text read as ``yyyy-MM-dd``; rows whose
text does not parse are left out. The work is organised around distinct dates,
which the calendar bounds (one per day), so no job ever orders all raw rows in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_plain_date
from tessera.operators import sequence
from tessera.sources import read_table


def _dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "rate_reports")
    return df.withColumn("report_date", parse_plain_date("report_date")).where(F.col("report_date").isNotNull())


def previous_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed report row with the date of the report before it and the days
    between (NULL for the earliest; 0 for a repeated date)."""
    return sequence.previous_dates(_dated_reports(spark, data_dir), "report_date")


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct gaps in days between consecutive reports, with how many rows have
    each gap (NULL for the first report)."""
    return sequence.gap_counts(_dated_reports(spark, data_dir), "report_date")


def rate_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report date: the rate, the previous report's rate, the change and
    the days since the previous report. Exact repeated rows count once."""
    reports = _dated_reports(spark, data_dir).select("report_date", "rate_30yr").distinct()
    w = Window.orderBy("report_date")
    prev_rate = F.lag("rate_30yr", 1).over(w)
    prev_date = F.lag("report_date", 1).over(w)
    return reports.select(
        "report_date",
        "rate_30yr",
        prev_rate.alias("previous_rate"),
        (F.col("rate_30yr") - prev_rate).alias("rate_change"),
        F.datediff(F.col("report_date"), prev_date).alias("days_between"),
    )
