"""Global row numbers and running totals without moving all data to a single partition.

Rows are range-partitioned, each partition is processed independently, and the totals of preceding
partitions are added as an offset. Range boundaries are sampled, so the partitions are materialized
to shared storage first. This keeps offsets and rows consistent even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymill.sources.scratch import Snapshot

# monotonically_increasing_id() stores the position within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def position_in_partition() -> Column:
    """Return the zero-based position of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers beginning at ``start``.

    End ``order_by`` with a unique column. This makes the numbering deterministic and lets a skewed
    sort value span several partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranges = _materialize_range_partitions(
        sorted_df.withColumn("_position", position_in_partition())
    )
    row_number = _partition_offset(ranges, count("*")) + col("_position") + start
    return ranges.select(row_number.alias(output_col), *df.columns)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of ``value_col``, which must hold non-null integers."""
    ranges = _materialize_range_partitions(df.repartitionByRange(*order_by))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _partition_offset(ranges, F.sum(value_col)) + F.sum(value_col).over(
        window
    )
    return ranges.select(*df.columns, running_total.alias(output_col))


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    return Snapshot(df.withColumn("_range", spark_partition_id()), "ranges").rows


def _partition_offset(ranges: DataFrame, size_agg: Column) -> Column:
    """Look up a row's offset in an array that has one entry per shuffle partition."""
    sizes = dict(ranges.groupBy("_range").agg(size_agg).collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
