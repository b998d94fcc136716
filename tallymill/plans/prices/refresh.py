"""Incremental refresh of the rolling indicators table for new and corrected bars."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lead, lit, struct

from tallymill.actions import cached
from tallymill.jobs import job
from tallymill.operators.ranking import top_k_per_key
from tallymill.plans.prices.bars import (
    BAR_KEY,
    LONG_FRAME,
    BAR_SERIES,
    rolling_indicators,
)
from tallymill.plans.prices.loads import get_latest_updates
from tallymill.sources.inputs import DAILY_BARS, read_table_or_empty
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.scratch import Snapshot
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace

_INDICATOR_INPUTS = DAILY_BARS.pick(*BAR_KEY, "close_price", "volume", "change_rate")
_INDICATORS = dict.fromkeys(("ma_5", "ma_20", "volatility_20", "volume_ma_5"), "double")

# Store the inputs with the indicators so that a single merge keeps both in sync.
BAR_INDICATORS = replace(
    DAILY_BARS,
    name="bar_indicators",
    columns={**_INDICATOR_INPUTS, **_INDICATORS},
    defers_merges=True,
)

# Per-symbol lower bound on the trade dates of the stored bars.
SERIES_STARTS = TableSpec(
    "indicator_series_starts",
    {"symbol": "string", "series_start": "date"},
    key=("symbol",),
    partitioning=by_month("series_start"),
)

# Number of calendar days that usually covers the longest rolling window.
DEFAULT_LOOKBACK_DAYS = 45


@job
def indicator_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored rolling indicators with new and corrected bars.

    Only changed bars and the 19 bars after each are recomputed. Returns the full table, which
    matches a full recomputation over the merged bars.
    """
    workspace = Workspace(spark, out_dir)
    initial_df = read_table_or_empty(spark, data_dir, DAILY_BARS).withColumns(
        rolling_indicators()
    )
    table = workspace.table(BAR_INDICATORS, starts_as=initial_df)
    table.create_if_absent()
    with cached(get_latest_updates(workspace, data_dir, BAR_KEY)) as updates:
        series_starts = update_series_starts(workspace, table, updates)
        table.upsert(
            recompute_affected_indicators(
                read_lookback_bars(table, updates, series_starts), updates
            )
        )
    return table.read().select(*BAR_KEY, "close_price", *_INDICATORS)


def update_series_starts(
    workspace: Workspace, table: StoredTable, updates: DataFrame
) -> DataFrame:
    """Upsert and return each symbol's start date. Call before writing bars to keep it a lower bound."""

    def get_start_dates(df: DataFrame) -> DataFrame:
        min_date = F.min("trade_date").alias("series_start")
        return df.toDF(*BAR_KEY).groupBy("symbol").agg(min_date)

    starts_table = workspace.table(
        SERIES_STARTS, starts_as=get_start_dates(table.read().select(*BAR_KEY))
    )
    incoming_starts = get_start_dates(updates.select(*BAR_KEY))
    starts_table.upsert_differences(
        incoming_starts, lambda stored, new: get_start_dates(stored.union(new))
    )
    return starts_table.read()


def read_lookback_bars(
    table: StoredTable, updates: DataFrame, series_starts: DataFrame
) -> DataFrame:
    """Read each updated symbol's stored bars from its earliest update on, plus the previous 19.

    Older monthly partitions are scanned only if a symbol has too few bars in the default lookback
    and its series starts earlier, e.g. after a long gap. That scan is filtered to those symbols.
    """
    first_update_dates = updates.groupBy("symbol").agg(
        F.min("trade_date").alias("first_day")
    )
    first_updates = Snapshot(
        first_update_dates, "first-days", earliest=F.min("first_day")
    )
    if not first_updates.count:
        return table.read().limit(0)
    cutoff = date.fromordinal(
        max(first_updates.figures["earliest"].toordinal() - DEFAULT_LOOKBACK_DAYS, 1)
    )
    is_before_update = col("trade_date") < col("first_day")

    bars = table.read((cutoff, date.max)).join(first_updates.rows, "symbol")
    covered = (
        bars.filter(is_before_update)
        .groupBy("symbol")
        .count()
        .filter(f"count >= {LONG_FRAME - 1}")
    )
    older_series = first_updates.rows.join(
        series_starts.filter(col("series_start") < cutoff), "symbol"
    )
    uncovered = Snapshot(
        older_series.join(covered, "symbol", "anti"),
        "gaps",
        since=F.min("series_start"),
    )
    if uncovered.count:
        older_bars = table.read((uncovered.figures["since"], cutoff)).filter(
            col("trade_date") < cutoff
        )
        bars = bars.union(
            older_bars.join(uncovered.rows.drop("series_start"), "symbol")
        )
    lookback_bars = top_k_per_key(
        bars.filter(is_before_update), ["symbol"], [desc("trade_date")], LONG_FRAME - 1
    )
    return (
        lookback_bars.drop("place")
        .union(bars.filter(~is_before_update))
        .drop("first_day")
    )


def recompute_affected_indicators(
    stored_bars: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute indicators for changed bars and for later bars whose window frames include them.

    A running count of changes identifies the bars within one frame length of a change. Only those
    bars feed the rolling aggregates, and all steps share a single shuffle by symbol.
    """
    window = BAR_SERIES.in_order()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _merge_bar_updates(stored_bars, updates)
        .withColumn("changes", count_if("is_changed").over(cumulative_window))
        .withColumn("changes_behind", lag("changes", LONG_FRAME, 0).over(window))
        .withColumn("changes_ahead", lead("changes", LONG_FRAME - 1).over(window))
        .filter("changes_ahead IS NULL OR changes_ahead > changes_behind")
        .withColumns(rolling_indicators())
        .filter("changes > changes_behind")
        .select(*BAR_INDICATORS.columns)
    )


def _merge_bar_updates(stored_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the stored bars, flagging new and modified rows with ``is_changed``."""
    versions = stored_bars.select(
        *_INDICATOR_INPUTS, lit(False).alias("is_update")
    ).union(updates.select(*_INDICATOR_INPUTS, lit(True)))
    window = BAR_SERIES.whole().orderBy("trade_date", "is_update")
    bar = struct(*_INDICATOR_INPUTS)
    is_changed = col("is_update") & ~lag(bar).over(window).eqNullSafe(bar)
    is_replaced = lead("trade_date").over(window).eqNullSafe(col("trade_date"))
    flagged = versions.withColumns(
        {"is_changed": is_changed, "is_replaced": is_replaced}
    )
    return flagged.filter("NOT is_replaced")
