"""Shared sales line definitions and the data quality checks that run before reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.operators.conform import require_columns
from tallymill.operators.statistics import aggregate_to_rows, count_duplicates
from tallymill.sources.inputs import SHOP_SALES, read_table
from tallymill.sources.schema import Period

logger = logging.getLogger(__name__)

LINE_COLUMNS = ("sale_date", "category", "product", "quantity", "price")
AMOUNT_COLUMNS = ("quantity", "price")


def read_sales_lines(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read sales lines, optionally limited to a period. Fails if a required column is missing."""
    return require_columns(
        read_table(spark, data_dir, SHOP_SALES, period), LINE_COLUMNS
    )


def line_total() -> Column:
    """Return quantity times price, as a bigint to avoid 32-bit overflow."""
    return col("quantity").cast("bigint") * col("price")


def filter_reportable_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null sale date and category."""
    return lines.filter("sale_date IS NOT NULL AND category IS NOT NULL")


def daily_totals(lines: DataFrame) -> DataFrame:
    """Compute ``total_sales`` for each day and category present in ``lines``."""
    total = sum_or_zero(line_total()).alias("total_sales")
    return filter_reportable_lines(lines).groupBy("sale_date", "category").agg(total)


def negative_counts() -> list[Column]:
    """Return aggregate expressions for the ``negative_quantity`` and ``negative_price`` counts."""
    return [count.alias(name) for name, count in _negative_checks().items()]


def warn_about_negatives(counts: DataFrame) -> None:
    """Log the totals of :func:`negative_counts`. Negative lines are kept as they may be returns."""
    totals = counts.agg(*map(F.sum, _negative_checks())).first()
    for name, count in zip(AMOUNT_COLUMNS, totals):
        if count:
            logger.warning("%d sales lines have a negative %s", count, name)


@job
def sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, negative amounts and duplicate lines.

    Returns one row per ``check_name`` with its count in ``found``, even if 0. Duplicates are lines
    that match on every column except id and load time. A missing column fails the job; negative
    amounts only log a warning.
    """
    lines = read_sales_lines(spark, data_dir)
    warn_about_negatives(lines.agg(*negative_counts()))
    null_counts = {f"null_{name}": count_if(isnull(name)) for name in LINE_COLUMNS}
    checks = {
        "rows": F.count("*"),
        **null_counts,
        "null_total": sum(null_counts.values()),
        **_negative_checks(),
        "repeated_lines": count_duplicates(LINE_COLUMNS),
    }
    return aggregate_to_rows(lines, checks, "check_name", "found")


def _negative_checks() -> dict[str, Column]:
    return {f"negative_{name}": count_if(col(name) < 0) for name in AMOUNT_COLUMNS}
