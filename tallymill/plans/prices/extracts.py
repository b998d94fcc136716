"""Query and export price history and derived indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
)

from tallymill.actions import run_concurrently
from tallymill.functions.numbers import percent_of, sum_or_zero
from tallymill.jobs import job
from tallymill.operators.ranking import top_k_per_key
from tallymill.plans.prices.bars import (
    BAR_KEY,
    LONG_FRAME,
    BAR_SERIES,
    SHORT_FRAME,
    price_range,
    read_bars,
    with_indicators,
)
from tallymill.plans.prices.validation import RECENT_BAR_COUNT, summarize_series
from tallymill.sources.csv_files import read_export, write_csv
from tallymill.sources.workspace import Workspace

DEFAULT_FIRST_DAY = date(2024, 11, 28)
DEFAULT_LAST_DAY = date(2025, 11, 27)


@job
def price_history_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the bars in an inclusive date range, optionally filtered by symbol.

    Bars are returned unchanged. Both filters are pushed down to the scan, and partition pruning
    applies if the table is partitioned by month.
    """
    bars = read_bars(spark, data_dir, (first_day, last_day))
    return bars if symbols is None else bars.filter(col("symbol").isin(*symbols))


@job
def price_history_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Export the bars in a date range to CSV, report metrics, and return the export as read back.

    The export is named after the date range and has a byte-order mark for spreadsheets. Symbols
    keep their leading zeros, and NaN is read back as null. The report counts bars, missing values
    and bars with duplicate values.
    """
    bars = price_history_slice(
        spark, data_dir, first_day=first_day, last_day=last_day, symbols=symbols
    )
    workspace = Workspace(spark, out_dir)
    export_name = f"bars_{first_day}_{last_day}"
    path = workspace.path("exports", export_name)
    metric_cols = ("bar_count", "missing_values", "repeated_bars")
    totals = summarize_series(bars).agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
    _, metrics = run_concurrently(
        spark, lambda: write_csv(bars, path, bom=True), totals.first
    )
    workspace.report(export_name, **metrics.asDict())
    return read_export(spark, path, bars.schema)


@job
def last_bars(
    spark: SparkSession, data_dir: str, *, count: int = RECENT_BAR_COUNT
) -> DataFrame:
    """Return the latest ``count`` bars per symbol, numbered in date order.

    Symbols that no longer trade are included, and symbols with fewer bars return all of them.
    """
    latest = top_k_per_key(
        read_bars(spark, data_dir), ["symbol"], [desc("trade_date")], count
    )
    return latest.drop("place").withColumn(
        "bar_no", row_number().over(BAR_SERIES.in_order())
    )


@job
def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and month.

    Each monthly bar has the earliest open, highest high, lowest low, latest close and total
    volume. Nulls are ignored, but ``bar_count`` counts every bar.
    """

    def get_date_if_not_null(column_name: str) -> Column:
        return when(isnotnull(column_name), col("trade_date"))

    return (
        read_bars(spark, data_dir)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bar_count"),
            min_by("open_price", get_date_if_not_null("open_price")).alias(
                "open_price"
            ),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", get_date_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.sum("volume").alias("volume"),
        )
    )


@job
def price_change_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export all bars with their close-to-close percent change under the run date (default: today).

    ``change_pct`` is relative to the symbol's previous bar, regardless of date gaps. It is null for
    the first bar, a missing close or a previous close of 0. Unlike the feed's change rate, it is
    always consistent with the close prices.
    """
    bars = read_bars(spark, data_dir).withColumn(
        "change_pct", BAR_SERIES.percent_change("close_price")
    )
    write_csv(
        bars,
        Workspace(spark, out_dir).dated_export("price_changes", run_date),
        bom=True,
    )
    return bars.select(*BAR_KEY, "close_price", "change_pct")


@job
def price_indicators(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export all bars with their moving averages, volatility and range indicators.

    Adds the 5- and 20-bar average close, the 5-bar average volume and the 20-bar standard deviation
    of the change rate, each null without a full window of non-null values. Also adds the daily
    range, the range as a percentage of the close, and the close's position within the range.
    """
    bars = with_indicators(read_bars(spark, data_dir))
    write_csv(
        bars, Workspace(spark, out_dir).path("exports", "price_indicators"), bom=True
    )
    return bars


@job
def price_derived_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the daily range from raw bars.

    Unlike the stored indicators, the averages allow partial windows, so they start at each symbol's
    first bar, and the range percentage is relative to the open instead of the close.
    """
    return read_bars(spark, data_dir).select(
        *BAR_KEY,
        "close_price",
        BAR_SERIES.partial_average("close_price", SHORT_FRAME).alias("ma_5"),
        BAR_SERIES.partial_average("close_price", LONG_FRAME).alias("ma_20"),
        BAR_SERIES.partial_average("volume", SHORT_FRAME).alias("volume_ma_5"),
        price_range().alias("price_range"),
        percent_of(price_range(), "open_price").alias("price_range_pct_open"),
    )
