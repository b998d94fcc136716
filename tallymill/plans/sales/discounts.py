"""Quantity discounts, per line and in aggregate. All monetary arithmetic is exact."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from tallymill.functions.numbers import band
from tallymill.jobs import job
from tallymill.plans.sales.lines import (
    line_total,
    read_sales_lines,
    filter_reportable_lines,
)

# Maps each tier's minimum quantity to its percentage discount on the unit price.
DISCOUNT_TIERS = {5: 5, 10: 10}


def discount_percent(tiers: Mapping[int, int]) -> Column:
    """Return the discount for a line's quantity as an integer percentage."""
    return band(col("quantity"), tiers, below=0)


@job
def tiered_discount(
    spark: SparkSession, data_dir: str, *, tiers: Mapping[int, int] = DISCOUNT_TIERS
) -> DataFrame:
    """Compute each line's gross total, discounted unit price and per-unit discount.

    ``tiers`` maps minimum quantities to discount percentages: by default 5% from five units and 10%
    from ten. Lines with a null quantity are not discounted.
    """
    price = col("price").cast("bigint")
    unit_discount = _divide_by_100(price * discount_percent(tiers))
    return read_sales_lines(spark, data_dir).select(
        "sale_id",
        line_total().alias("total_sales"),
        (price - unit_discount).cast("decimal(12,2)").alias("final_price"),
        unit_discount.cast("decimal(12,2)").alias("discount_amount"),
    )


@job
def monthly_discount_impact(
    spark: SparkSession, data_dir: str, *, tiers: Mapping[int, int] = DISCOUNT_TIERS
) -> DataFrame:
    """Compute the cost of discounts by month and category.

    Returns total and discounted line counts, gross sales, total discount and net sales. Lines with
    a null date, category, quantity or price are excluded.
    """
    priced_lines = filter_reportable_lines(read_sales_lines(spark, data_dir)).filter(
        line_total().isNotNull()
    )
    gross = F.sum(line_total())
    discount = _divide_by_100(
        F.sum(line_total().cast("decimal(19,0)") * discount_percent(tiers))
    )
    return priced_lines.groupBy(
        trunc("sale_date", "month").alias("month_start"), "category"
    ).agg(
        count("*").alias("line_count"),
        count_if(discount_percent(tiers) > 0).alias("discounted_lines"),
        gross.alias("gross_sales"),
        discount.cast("decimal(21,2)").alias("discount_total"),
        (gross - discount).cast("decimal(21,2)").alias("net_sales"),
    )


def _divide_by_100(amount: Column) -> Column:
    return amount * lit(Decimal("0.01"))
