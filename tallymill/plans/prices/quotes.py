"""Rolling indicators over the raw feed, where the number of quotes per symbol is unbounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import job
from tallymill.operators.rolling import with_rolling_measures
from tallymill.plans.prices.bars import LONG_FRAME, UPDATE_ORDER, rolling_indicators
from tallymill.sources.inputs import BAR_UPDATES, read_table
from tallymill.sources.scratch import Snapshot


@job
def quote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility for each bar update over its symbol's recent quotes.

    Uses the same rolling indicators as ``price_indicators``, but over every version of each bar in
    the order received, to show how stable the feed is. Redeliveries are deduplicated, and quotes
    without a symbol are dropped. Unlike daily bars, quotes per symbol are unbounded, so heavily
    quoted symbols are split across tasks to handle skew.
    """
    updates = read_table(spark, data_dir, BAR_UPDATES).dropna(subset="symbol")
    projected = updates.select(
        "symbol", *UPDATE_ORDER, "close_price", "volume", "change_rate"
    )
    quotes = Snapshot(projected.distinct(), "quotes").rows
    indicators = with_rolling_measures(
        quotes, "symbol", UPDATE_ORDER, LONG_FRAME, rolling_indicators
    )
    return indicators.drop("volume", "change_rate")
