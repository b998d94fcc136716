"""Multi-column clustering with a Z-order curve.

Sorting by one key only speeds up lookups on that key. With Z-ordering, contiguous rows cover a
narrow range of every key, so file, row group and page statistics enable data skipping on any of
them. With two keys and n equal-sized partitions, a lookup reads about sqrt(n) partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    nanvl,
    shiftleft,
    shiftright,
)

# Each key is bucketed into 2**BITS_PER_KEY quantiles.
BITS_PER_KEY = 12


def sort_by_z_order(df: DataFrame, keys: Sequence[Column], tie: str) -> DataFrame:
    """Range-partition and sort rows by the Z-order of the numeric ``keys``.

    Keys are bucketed by quantile so each has equal weight regardless of its distribution, and nulls
    sort first. ``tie`` is a unique tiebreaker column that splits up heavily repeated Z-values.
    """
    value_cols, rank_cols = (
        [f"_{prefix}_{i}" for i in range(len(keys))] for prefix in ("value", "rank")
    )
    numeric_keys = (
        nanvl(coalesce(key.cast("double"), lit(-inf)), lit(inf)) for key in keys
    )
    values_df = df.withColumns(dict(zip(value_cols, numeric_keys)))
    num_buckets = 1 << BITS_PER_KEY
    quantiles = values_df.approxQuantile(
        value_cols, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = [
        sorted({-inf, *(bounds or [0.0]), inf}) for bounds in map(_finite, quantiles)
    ]
    ranked_df = Bucketizer(
        splitsArray=splits, inputCols=value_cols, outputCols=rank_cols
    ).transform(values_df)

    # Rescale low-cardinality keys so that the other keys don't dominate the high-order bits.
    scaled_ranks = [
        floor(col(name) * num_buckets / (len(bounds) - 1))
        for name, bounds in zip(rank_cols, splits)
    ]
    z_value_df = ranked_df.withColumns(dict(zip(rank_cols, scaled_ranks))).withColumn(
        "_z", interleave_bits(rank_cols)
    )
    partitioned_df = z_value_df.drop(*value_cols, *rank_cols).repartitionByRange(
        "_z", tie
    )
    return partitioned_df.sortWithinPartitions("_z", tie).drop("_z")


def interleave_bits(rank_cols: Sequence[str]) -> Column:
    """Interleave the columns' bits into a Z-value, with the first column most significant."""
    bits = (
        shiftleft(shiftright(name, bit).bitwiseAND(1), bit * len(rank_cols) + offset)
        for offset, name in enumerate(reversed(rank_cols))
        for bit in range(BITS_PER_KEY)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _finite(values: Sequence[float]) -> list[float]:
    return [value for value in values if abs(value) < inf]
