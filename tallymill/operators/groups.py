"""Skew-aware window operations for data where one group may hold a large share of the rows.

A window function processes each group in a single task. That works for normal-sized groups, so only
oversized groups are range-partitioned across tasks. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
)

from tallymill.operators.numbering import with_row_number
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import Snapshot

# Groups with at most this many rows are never worth splitting across tasks.
SMALLEST_LIMIT = 1_000
# Chunks are hash-partitioned, so several per partition are needed to balance the load.
PIECES_PER_PARTITION = 4


@dataclass(frozen=True)
class GroupsBySize:
    """Rows split into ordinary groups (at most ``limit`` rows) and oversized groups, if any."""

    ordinary: DataFrame
    oversized: DataFrame | None = None
    limit: int | None = None

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> GroupsBySize:
        """Count rows per ``key``, including null, and separate out the oversized groups.

        The limit is a fixed fraction of the average rows per shuffle partition. The partition count
        therefore bounds the number of oversized keys, which are broadcast.
        """
        counts_df = rows.groupBy(col(key).alias("_key")).count()
        num_chunks = PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        limit_df = counts_df.agg(
            greatest(ceil(F.sum("count") / num_chunks), lit(SMALLEST_LIMIT))
        )
        over_limit_df = counts_df.withColumn("limit", limit_df.scalar()).filter(
            "count > limit"
        )
        snapshot = Snapshot(over_limit_df, "oversized-groups", limit=F.max("limit"))
        if not snapshot.count:
            return cls(rows)
        keys_df = broadcast(snapshot.rows.select("_key"))
        join_cond = expr(f"`{key}` <=> _key")
        ordinary_df, oversized_df = (
            rows.join(keys_df, join_cond, how) for how in ("anti", "semi")
        )
        return cls(ordinary_df, oversized_df, snapshot.figures["limit"])


def with_group_row_number(
    rows: DataFrame, key: str, order_by: Sequence[str], place: str, size: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``place`` and the group size as ``size``.

    Nulls sort first. Rows that tie on ``order_by`` get consecutive row numbers.
    """
    groups = GroupsBySize.measure(rows, key)
    window = Window.partitionBy(key)
    ordinary_df = groups.ordinary.withColumns(
        {
            place: row_number().over(window.orderBy(*order_by)).cast("bigint"),
            size: count("*").over(window),
        }
    )
    if groups.oversized is None:
        return ordinary_df
    oversized_df = with_row_number(groups.oversized, [key, *order_by], place)
    group_stats_df = oversized_df.groupBy(col(key).alias("_key")).agg(
        F.min(place).alias("_first"), count("*").alias(size)
    )
    return ordinary_df.unionByName(
        oversized_df.join(broadcast(group_stats_df), expr(f"`{key}` <=> _key"))
        .withColumn(place, col(place) - col("_first") + 1)
        .drop("_key", "_first")
    )


def with_trailing_measures(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    reach: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window ``measures`` with a lookback of at most ``reach`` rows within each ``key`` group.

    ``measures`` receives a window spec ordered by ``order_by``, which must end in a unique column.
    Oversized groups are split into chunks, each padded with the preceding ``reach`` rows. Every
    window frame is therefore complete, and the result matches a single window over the group.
    """
    groups = GroupsBySize.measure(rows, key)
    chunked_df = groups.ordinary.withColumns(
        {"_stretch": lit(0), "_borrowed": lit(False)}
    )
    if groups.oversized is not None:
        chunk_size = max(groups.limit, reach)
        first_chunk, last_chunk = (
            expr(f"(_number + {offset}) div {chunk_size}") for offset in (0, reach)
        )
        chunked_df = chunked_df.unionByName(
            with_row_number(groups.oversized, [key, *order_by], "_number", start=0)
            .withColumn("_stretch", explode(sequence(first_chunk, last_chunk)))
            .withColumn("_borrowed", col("_stretch") != first_chunk)
            .drop("_number")
        )
    result_df = chunked_df.withColumns(
        measures(Window.partitionBy(key, "_stretch").orderBy(*order_by))
    )
    return result_df.filter(~col("_borrowed")).drop("_stretch", "_borrowed")
