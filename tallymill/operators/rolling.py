"""Rolling window measures over multiple time series."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    lag,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tallymill.functions.numbers import nan_to_null
from tallymill.operators.groups import with_trailing_measures


def day_number(date_col: str) -> Column:
    """Number rows from 1 by date. Assumes one row per day, which keeps the global window small."""
    return row_number().over(Window.orderBy(date_col))


class Series(ABC):
    """Window measures over ordered series. Frames are row-based, not time-based."""

    @abstractmethod
    def in_order(self) -> WindowSpec:
        """Return an ordered window starting at the first row of the series."""

    def frame(self, size: int) -> WindowSpec:
        """Return a window over the current row and up to ``size - 1`` preceding rows."""
        return self.in_order().rowsBetween(1 - size, 0)

    def moving_average(self, column: str, size: int) -> Column:
        """Return the rolling mean, or null if the frame has fewer than ``size`` values."""
        return self._over_full_frame(F.sum, column, size) / size

    def partial_average(self, column: str, size: int) -> Column:
        """Return the rolling mean of the available values, even if the frame is incomplete."""
        return avg(column).over(self.frame(size))

    def moving_deviation(self, column: str, size: int) -> Column:
        """Return the rolling sample standard deviation, or null with fewer than ``size`` values."""
        return self._over_full_frame(stddev_samp, column, size)

    def percent_change(self, column: str) -> Column:
        """Return the percent change from the previous value, or null if that is missing or zero."""
        return (try_divide(column, lag(column).over(self.in_order())) - 1) * 100

    def _over_full_frame(
        self, agg_func: Callable[[Column], Column], column: str, size: int
    ) -> Column:
        # Spark scans the frame once per row and aggregate. Replacing nulls with NaN propagates
        # missing values to the result, which avoids a second scan to count the values.
        value = expr(f"coalesce(double(`{column}`), double('NaN'))")
        is_full = row_number().over(self.in_order()) >= size
        return when(is_full, nan_to_null(agg_func(value).over(self.frame(size))))


@dataclass(frozen=True)
class DailySeries(Series):
    """Series identified by ``key`` that have at most one row per ``day``.

    Each series has at most 366 rows per year regardless of table size, so there are no hot keys
    and all windows share one shuffle. Aggregate raw events to one row per key and day first, or
    use :func:`with_rolling_measures`.
    """

    key: str
    day: str

    def whole(self) -> WindowSpec:
        """Return a window over all rows of the series."""
        return Window.partitionBy(self.key)

    def in_order(self) -> WindowSpec:
        """Return an ordered window starting at the first day of the series."""
        return self.whole().orderBy(self.day)


def with_rolling_measures(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_frame_size: int,
    build_measures: Callable[[Series], Mapping[str, Column]],
) -> DataFrame:
    """Add rolling measures to series of any length. ``order_by`` must end in a unique column.

    A long series is split across tasks into segments that overlap by ``max_frame_size - 1`` rows.
    """
    return with_trailing_measures(
        df,
        key,
        order_by,
        max_frame_size - 1,
        lambda window: build_measures(_SeriesSegment(window)),
    )


@dataclass(frozen=True)
class _SeriesSegment(Series):
    window: WindowSpec

    def in_order(self) -> WindowSpec:
        return self.window
