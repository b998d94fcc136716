"""Impact of late-arriving and duplicate sales lines on the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull

from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.operators.statistics import count_by
from tallymill.plans.sales.daily import REPORT_LAG
from tallymill.plans.sales.lines import (
    LINE_COLUMNS,
    line_total,
    read_sales_lines,
    filter_reportable_lines,
)


@job
def late_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and sales by days between sale and load, excluding undated lines.

    ``misses_report`` flags lines that had not arrived by the start of their report's run date and
    are only picked up by a backfill. Both it and ``days_late`` are null if the load time is null.
    """
    return (
        read_sales_lines(spark, data_dir)
        .filter(isnotnull("sale_date"))
        .groupBy(datediff("created_at", "sale_date").alias("days_late"))
        .agg(
            count("*").alias("line_count"),
            sum_or_zero(line_total()).alias("total_sales"),
        )
        .withColumn("misses_report", col("days_late") >= REPORT_LAG.days)
    )


@job
def repeated_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate lines inflate sales for each day and category.

    Reports do not deduplicate, so a file loaded twice is double-counted. Duplicates match on every
    column except id and load time. Days and categories without duplicates are omitted.
    """
    line_counts = count_by(
        filter_reportable_lines(read_sales_lines(spark, data_dir)),
        LINE_COLUMNS,
        "copies",
    )
    duplicate_count = col("copies") - 1
    return (
        line_counts.groupBy("sale_date", "category")
        .agg(
            F.sum(duplicate_count).alias("repeated_lines"),
            sum_or_zero(line_total() * duplicate_count).alias("repeated_sales"),
            sum_or_zero(line_total() * col("copies")).alias("total_sales"),
        )
        .filter("repeated_lines > 0")
    )
