"""Numeric helpers for missing values, exact means and formatting."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    format_number,
    lit,
    nanvl,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number or threshold."""
    return nanvl(value, lit(None))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def exact_mean(value: Column | str) -> Column:
    """Compute a group's mean as a double. ``avg`` would round a decimal mean to a few places."""
    return try_divide(F.sum(value).cast("double"), count(value))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def band(value: Column, thresholds: Mapping[Any, Any], below: Any) -> Column:
    """Return the label of the highest threshold ``value`` meets, or ``below`` if none or null."""
    cases = [
        when(value >= bound, thresholds[bound])
        for bound in sorted(thresholds, reverse=True)
    ]
    return coalesce(*cases, lit(below))


def with_thousands(value: Column | str, places: int = 0) -> Column:
    """Format a number with thousands separators, such as ``1,234,568``, rounding half to even."""
    return format_number(bround(value, places), places)


def kilobytes(size_bytes: Column) -> Column:
    """Convert bytes to KB with two decimal places, rounding half to even."""
    return bround(size_bytes / 1024, 2).cast("decimal(15,2)")
