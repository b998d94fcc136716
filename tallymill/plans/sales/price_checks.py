"""Price outlier detection using rolling statistics per product."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, sqrt, when

from tallymill.jobs import job
from tallymill.operators.groups import with_trailing_measures
from tallymill.sources.inputs import SHOP_SALES, read_table

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


@job
def product_price_outliers(
    spark: SparkSession, data_dir: str, *, frame: int = 20, deviations: float = 3
) -> DataFrame:
    """Flag price outliers by comparing each line with its product's previous ``frame`` prices.

    Each product's lines are ordered by date, then id; lines with a null product, date or price are
    dropped. Returns each line with the rolling mean and sample standard deviation, which are null
    until the frame is full. ``is_outlier`` is true if the price is more than ``deviations``
    standard deviations from the mean. The comparison uses exact integer arithmetic, so a price
    exactly at the threshold is never flagged.

    Skewed products are split across multiple tasks without affecting the result.
    """
    if frame < 2 or deviations < 0:
        raise ValueError(
            "A frame takes at least two prices, and deviations cannot be negative"
        )
    columns = ("sale_id", "product", "sale_date", "price")
    lines = read_table(spark, data_dir, SHOP_SALES).select(*columns).dropna()
    price = col("price").cast("bigint")

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        # Add the incoming value and subtract the outgoing one, so cost is independent of frame size.
        outgoing = lag(price, frame, 0).over(window)
        deltas = {
            "total": price - outgoing,
            "squares": price * price - outgoing * outgoing,
        }
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        is_frame_full = row_number().over(window) > frame
        return {
            name: when(
                is_frame_full,
                F.sum(delta.cast(_EXACT_DECIMAL_TYPE)).over(preceding_window),
            )
            for name, delta in deltas.items()
        }

    lines_with_sums = with_trailing_measures(
        lines, "product", ["sale_date", "sale_id"], frame, build_rolling_sums
    )
    total = col("total")
    threshold_sq = Fraction(deviations).limit_denominator(10_000) ** 2
    scaled_variance = frame * col("squares") - total * total
    scaled_diff = frame * price - total
    is_outlier = scaled_diff * scaled_diff * (
        (frame - 1) * threshold_sq.denominator
    ) > scaled_variance * (frame * threshold_sq.numerator)
    return lines_with_sums.select(
        *columns,
        (total.cast("double") / frame).alias("mean_price"),
        sqrt(scaled_variance.cast("double") / (frame * (frame - 1))).alias(
            "price_deviation"
        ),
        is_outlier.eqNullSafe(True).alias("is_outlier"),
    )
