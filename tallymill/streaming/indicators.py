"""Latest indicators per symbol, updated incrementally as bars and corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tallymill.jobs import job
from tallymill.operators.conform import conform
from tallymill.operators.ranking import latest_per_key, top_k_per_key
from tallymill.plans.prices.anomalies import move_direction
from tallymill.plans.prices.bars import BAR_KEY, LONG_FRAME, SHORT_FRAME, UPDATE_ORDER
from tallymill.sources.inputs import BAR_UPDATES, DAILY_BARS, read_table_or_empty
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.workspace import Workspace
from tallymill.streaming.runner import TableStream

_RECENT_BAR_COLUMNS = BAR_UPDATES.pick(
    "trade_date", "close_price", "change_rate", *UPDATE_ORDER
)
_VERSIONED_BAR_COLUMNS = {"symbol": "string", **_RECENT_BAR_COLUMNS}

# Bars are never deleted, so a bar that has left the longest window cannot re-enter it. The only
# state needed per symbol is therefore its ``recent_bars``, including their versions.
LATEST_INDICATORS = TableSpec(
    "latest_indicators",
    {
        **BAR_UPDATES.pick("symbol", "trade_date", "close_price"),
        "ma_5": "double",
        "ma_20": "double",
        "alert": "string",
        "recent_bars": f"array<struct<{', '.join(map(': '.join, _RECENT_BAR_COLUMNS.items()))}>>",
    },
    key=("symbol",),
    partitioning=by_month("trade_date"),
    defers_merges=True,
)


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Compute the latest indicators per symbol. ``bars`` must be unique by symbol and date."""

    def moving_average(window_size: int) -> Column:
        close = when(col("place") <= window_size, col("close_price"))
        return when(count(close) == window_size, avg(close))

    alert = coalesce(move_direction(max_by("change_rate", "trade_date")), lit("none"))
    return (
        top_k_per_key(bars, ["symbol"], [desc("trade_date")], LONG_FRAME)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("close_price", "trade_date").alias("close_price"),
            moving_average(SHORT_FRAME).alias("ma_5"),
            moving_average(LONG_FRAME).alias("ma_20"),
            alert.alias("alert"),
            collect_list(struct(*_RECENT_BAR_COLUMNS)).alias("recent_bars"),
        )
    )


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute indicators from the stored recent bars and ``updates``, adding any new symbols."""
    recent = stored.select("symbol", inline("recent_bars"))
    return latest_indicators(
        latest_per_key(recent.unionByName(updates), BAR_KEY, UPDATE_ORDER)
    )


@job
def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each symbol's latest close, moving averages and price move alert.

    State is seeded from the existing daily bars, and late-arriving corrections are always applied.
    The ``alert`` is rise or fall if the latest bar moved by 5% or more, and none otherwise. Each
    micro-batch writes only the symbols it updates. Returns one row per symbol.
    """
    workspace = Workspace(spark, out_dir)
    null_versions = dict.fromkeys(UPDATE_ORDER, lit(None))
    history = read_table_or_empty(spark, data_dir, DAILY_BARS).withColumns(
        null_versions
    )
    initial_state = latest_indicators(conform(history, _VERSIONED_BAR_COLUMNS))
    table = workspace.table(LATEST_INDICATORS, starts_as=initial_state)

    def write_batch(updates: DataFrame, _: int) -> None:
        valid_updates = updates.filter("symbol IS NOT NULL AND trade_date IS NOT NULL")
        table.upsert(valid_updates.select(*_VERSIONED_BAR_COLUMNS), apply_updates)

    arrivals = TableStream(spark, data_dir, BAR_UPDATES, files_per_batch)
    arrivals.run(arrivals.rows, workspace, "latest_indicators", write_batch, every)
    return table.read().drop("recent_bars")
