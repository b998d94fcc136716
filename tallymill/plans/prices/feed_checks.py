"""Data quality checks that compare consecutive bars in the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag

from tallymill.functions.numbers import nan_to_null
from tallymill.jobs import job
from tallymill.operators.rolling import day_number
from tallymill.plans.prices.bars import BAR_KEY, BAR_SERIES, read_bars


@job
def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's series: days on which only other symbols have a bar.

    Indicators use row-based windows, so a gap silently widens the period they cover. Returns one
    row per gap, with the trade dates on either side and the number of ``missing_days``.
    """
    bars = read_bars(spark, data_dir).select(*BAR_KEY)
    # The trading calendar has one row per day, so it is small enough to broadcast.
    calendar = (
        bars.select("trade_date")
        .distinct()
        .withColumn("day_no", day_number("trade_date"))
    )
    missing_days = col("day_no") - lag("day_no").over(BAR_SERIES.in_order()) - 1
    return (
        bars.join(broadcast(calendar), "trade_date")
        .select(
            "symbol",
            lag("trade_date").over(BAR_SERIES.in_order()).alias("last_before"),
            col("trade_date").alias("first_after"),
            missing_days.alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


@job
def change_rate_mismatches(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.0001
) -> DataFrame:
    """Find bars whose reported and computed change rates differ by more than ``tolerance``.

    Sharp move detection and volatility depend on the reported rate. It can differ from
    ``close_change``, also a fraction, after a stock split, a gap or a bad value. Bars missing
    either value are not flagged.
    """
    close_change = BAR_SERIES.percent_change("close_price") / 100
    return (
        read_bars(spark, data_dir)
        .select(*BAR_KEY, "change_rate", close_change.alias("close_change"))
        .filter(F.abs(nan_to_null("change_rate") - col("close_change")) > tolerance)
    )
