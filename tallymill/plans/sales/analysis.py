"""Totals, statistics and trends over all sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, weekday

from tallymill.functions.dates import day_name
from tallymill.functions.numbers import exact_mean, sum_or_zero
from tallymill.jobs import job
from tallymill.operators.rolling import DailySeries
from tallymill.operators.statistics import describe
from tallymill.plans.sales.lines import (
    AMOUNT_COLUMNS,
    daily_totals,
    line_total,
    read_sales_lines,
)

CATEGORY_SERIES = DailySeries("category", "sale_date")


@job
def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales and the mean line total per category.

    Category names are not normalized, and null categories are excluded. A line with a null quantity
    or price has a null total; a category with only such lines has a total of 0 and a null mean.
    """
    lines = read_sales_lines(spark, data_dir).filter(isnotnull("category"))
    return lines.groupBy("category").agg(*_sales_aggregates())


@job
def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales and the mean line total per day of the week (Monday is 0).

    This shows weekly seasonality. The mean is per line, not per day. Lines with a null date are
    excluded, while those with a null category are included.
    """
    return (
        read_sales_lines(spark, data_dir)
        .filter(isnotnull("sale_date"))
        .groupBy(weekday("sale_date").alias("day_of_week"))
        .agg(day_name(F.max("sale_date")).alias("day_name"), *_sales_aggregates())
        .select("day_name", "day_of_week", "total_sales", "avg_sales")
    )


@job
def date_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per date and category, in long format.

    This holds the same data as the pivot table but scales to any number of categories. Only
    combinations that have sales lines are returned.
    """
    return daily_totals(read_sales_lines(spark, data_dir))


@job
def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sale dates in ascending order.

    Use this to check which dates are available before requesting a report.
    """
    dates = (
        read_sales_lines(spark, data_dir)
        .select("sale_date")
        .filter(isnotnull("sale_date"))
    )
    return dates.distinct().orderBy("sale_date")


@job
def sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for quantity and price.

    Returns one row per column with count, mean, sample standard deviation, min, max and quartiles.
    Nulls are ignored, and quartiles are interpolated between adjacent values.
    """
    return describe(read_sales_lines(spark, data_dir), AMOUNT_COLUMNS)


@job
def sales_trend_spikes(
    spark: SparkSession, data_dir: str, *, spike_factor: float = 2.0
) -> DataFrame:
    """Add moving averages to each category's daily totals and flag sales spikes.

    The averages cover 5 and 20 days with sales and are null until the window is full. A day is a
    spike if its total is at least ``spike_factor`` times the category's mean daily total.
    """
    series_mean = avg("total_sales").over(CATEGORY_SERIES.whole())
    return daily_totals(read_sales_lines(spark, data_dir)).select(
        "category",
        "sale_date",
        "total_sales",
        CATEGORY_SERIES.moving_average("total_sales", 5).alias("ma_5"),
        CATEGORY_SERIES.moving_average("total_sales", 20).alias("ma_20"),
        (col("total_sales") >= series_mean * spike_factor).alias("is_spike"),
    )


def _sales_aggregates() -> list[Column]:
    total = line_total()
    return [
        sum_or_zero(total).alias("total_sales"),
        exact_mean(total).alias("avg_sales"),
    ]
