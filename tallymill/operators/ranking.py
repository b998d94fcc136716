"""Deduplication and top-k selection, globally or per key.

Each operator reduces its input map-side, so even a hot key shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, min_by)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with ``place`` prepended. End ``order_by`` with a unique column."""
    # The window is applied after the limit, so it processes only ``k`` rows.
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key, with their rank prepended as ``place``.

    Spark applies the limit before the shuffle as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select(rank.alias("place"), "*").filter(col("place") <= k)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    values = struct(*(name for name in columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_picked")
    )
    return deduplicated.selectExpr(
        *(f"`{c}`" if c in keys else f"_picked.`{c}`" for c in columns)
    )
