"""Daily demand forecasting by category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.plans.sales.lines import read_sales_lines, filter_reportable_lines
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace

# Half-life of the exponential decay weights used to estimate the current demand level.
HALF_LIFE_DAYS = 28
# Daily units are clipped (winsorized) to these per-weekday quantiles so that outliers such as bulk
# orders or store closures do not distort the forecast.
PREDICTION_INTERVAL_QUANTILES = (0.05, 0.95)


@job
def sales_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 10, 31),
) -> DataFrame:
    """Forecast each category's daily units for a period, using only earlier sales.

    The run report records the mean absolute error (MAE) against actual sales for both the forecast
    and a daily-mean baseline.

    Returns ``forecast_units`` for every day in the period and every category with earlier sales.
    The forecast scales weekly seasonality to the recent demand level and is never negative.
    """
    if last_day < first_day:
        raise ValueError("The period ends before it starts")
    daily_units = Snapshot(
        filter_reportable_lines(read_sales_lines(spark, data_dir))
        .groupBy("category", "sale_date")
        .agg(sum_or_zero("quantity").alias("units")),
        "daily-units",
        history_days=datediff(lit(first_day), F.min("sale_date")),
    )
    history = daily_units.rows.filter(col("sale_date") < first_day)
    forecast_dates = explode(sequence(lit(first_day), lit(last_day)))
    baseline = try_divide("units_ever", lit(daily_units.figures["history_days"]))
    forecast_with_actuals = (
        forecast_weekday_demand(history, first_day)
        .withColumn("sale_date", forecast_dates)
        .filter(weekday("sale_date") == col("weekday"))
        .join(
            daily_units.rows.filter(col("sale_date") >= first_day),
            ["category", "sale_date"],
            "left",
        )
    )

    def compute_mae(prediction: Column) -> Column:
        return avg(F.abs(prediction - zeroifnull("units")))

    forecast = Snapshot(
        forecast_with_actuals,
        "forecast",
        mae=compute_mae(col("forecast_units")),
        baseline_mae=compute_mae(baseline),
    )
    daily_units.discard()
    Workspace(spark, out_dir).report("sales_demand_forecast", **forecast.figures)
    return forecast.rows.select("category", "sale_date", "forecast_units")


def forecast_weekday_demand(history: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``forecast_units`` per category and ``weekday`` from historical daily ``units``.

    Weekly seasonality is the mean of each weekday over the full history, scaled by the
    recency-weighted ratio of observed to expected demand. Each window partition holds at most one
    row per calendar day.
    """
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", "weekday")
    lower_bound = col("usual_range")[0]
    upper_bound = col("usual_range")[1]
    clipped_units = greatest(least("units", upper_bound), lower_bound, lit(0))
    recency_weight = F.pow(0.5, datediff(lit(as_of_date), "sale_date") / HALF_LIFE_DAYS)
    level = try_divide(
        F.sum("recent").over(category_window), F.sum("expected").over(category_window)
    )
    return (
        _fill_missing_days(history, as_of_date)
        .withColumn("weekday", weekday("sale_date"))
        .withColumn(
            "usual_range",
            percentile("units", list(PREDICTION_INTERVAL_QUANTILES)).over(
                weekday_window
            ),
        )
        .groupBy("category", "weekday")
        .agg(
            F.sum("units").alias("units"),
            avg(clipped_units).alias("pattern"),
            F.sum(clipped_units * recency_weight).alias("recent"),
            (avg(clipped_units) * F.sum(recency_weight)).alias("expected"),
        )
        .select(
            "category",
            "weekday",
            F.sum("units").over(category_window).alias("units_ever"),
            zeroifnull(col("pattern") * level).alias("forecast_units"),
        )
    )


def _fill_missing_days(history: DataFrame, as_of_date: date) -> DataFrame:
    """Zero-fill missing days since each category's first sale, covering at least one week."""
    start_date = least(F.min("sale_date"), lit(as_of_date - timedelta(weeks=1)))
    date_spine = explode(sequence("since", lit(as_of_date - timedelta(days=1))))
    return (
        history.groupBy("category")
        .agg(start_date.alias("since"))
        .select("category", date_spine.alias("sale_date"))
        .join(history, ["category", "sale_date"], "left")
        .fillna({"units": 0})
        .repartition("category")
    )
