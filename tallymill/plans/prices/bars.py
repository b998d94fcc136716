"""Price bar schema definitions and derived indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import try_subtract

from tallymill.functions.numbers import percent_of
from tallymill.operators.conform import without_nan
from tallymill.operators.rolling import DailySeries, Series
from tallymill.sources.inputs import DAILY_BARS, LANDED_FILES, read_table
from tallymill.sources.landed import ARRIVAL_ORDER, CsvColumn
from tallymill.sources.schema import Period

BAR_KEY = DAILY_BARS.key
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_VALUE_COLUMNS = (*OHLCV_COLUMNS, "change_rate")
UPDATE_ORDER = ("received_at", "update_id")

# Streamed bars track their source record, so an out-of-order file cannot overwrite newer data.
STORED_BARS = DAILY_BARS.with_optional(
    {**LANDED_FILES.pick(*ARRIVAL_ORDER), "record_no": "int"}
)

BAR_SERIES = DailySeries(*BAR_KEY)
# Window sizes in bars: one trading week and one trading month.
SHORT_FRAME, LONG_FRAME = 5, 20

CHANGE_RATE_CSV_COLUMN = CsvColumn("Change", "change_rate", "double")


def bar_csv_columns(symbol_pattern: str | None = None) -> list[CsvColumn]:
    """Return the CSV column definitions for a bar file, excluding the change rate.

    Single-symbol downloads often have the symbol only in the file path. For files without a Symbol
    column, a ``symbol_pattern`` regex such as ``bars/([0-9]+)_`` extracts it from the path.
    """
    return [
        CsvColumn(
            "Symbol", "symbol", "string", required=True, path_pattern=symbol_pattern
        ),
        CsvColumn("Date", "trade_date", "date", required=True),
        CsvColumn("Open", "open_price", "bigint"),
        CsvColumn("High", "high_price", "bigint"),
        CsvColumn("Low", "low_price", "bigint"),
        CsvColumn("Close", "close_price", "bigint"),
        CsvColumn("Volume", "volume", "bigint"),
    ]


def read_bars(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the daily bars, optionally filtered to a date range."""
    return read_table(spark, data_dir, DAILY_BARS, period)


def price_range() -> Column:
    """Return the daily range (high minus low)."""
    return try_subtract("high_price", "low_price")


def price_range_pct() -> Column:
    """Return the daily range as a percentage of the close."""
    return percent_of(price_range(), "close_price")


def rolling_indicators(series: Series = BAR_SERIES) -> dict[str, Column]:
    """Return moving averages and volatility, each null without a full window of non-null values."""
    return {
        "ma_5": series.moving_average("close_price", SHORT_FRAME),
        "ma_20": series.moving_average("close_price", LONG_FRAME),
        "volatility_20": series.moving_deviation("change_rate", LONG_FRAME),
        "volume_ma_5": series.moving_average("volume", SHORT_FRAME),
    }


def range_indicators() -> dict[str, Column]:
    """Return the daily range and the close's position within it, from 0 (low) to 100 (high)."""
    return {
        "price_range": price_range(),
        "price_range_pct": price_range_pct(),
        "close_position": percent_of(
            try_subtract("close_price", "low_price"), price_range()
        ),
    }


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add all seven indicators with one shuffle and one sort. NaN becomes null."""
    return (
        without_nan(bars)
        .withColumns(rolling_indicators())
        .withColumns(range_indicators())
    )
