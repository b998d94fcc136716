"""Calendar attributes and date labels, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    expr,
    get,
    lit,
    month,
    quarter,
    timestamp_add,
    unix_micros,
    weekday,
    year,
)

# Korean weekday abbreviations from Monday to Sunday, as used in date folder names.
WEEKDAY_LETTERS = ("월", "화", "수", "목", "금", "토", "일")


def to_wall_clock(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, defaulting to the current UTC time."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp, such as a file modification time, to ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return date_format(date_col, "EEEE")


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Weekdays are numbered from 0 (Monday)."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "quarter": quarter(date_col),
        "day_of_week": weekday(date_col),
        "day_name": day_name(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def date_folder(timestamp: Column) -> Column:
    """Format a date or timestamp as a folder path, such as ``2025/12/08``."""
    return date_format(timestamp.cast("date"), "yyyy/MM/dd")


def weekday_folder(timestamp: Column) -> Column:
    """Return the date folder with a Korean weekday suffix, such as ``2025/12/08_월``."""
    letter = get(lit(list(WEEKDAY_LETTERS)), weekday(timestamp))
    return concat(date_folder(timestamp), lit("_"), letter)
