"""Validation rules and anomaly detection for price bars."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallymill.functions.numbers import nan_to_null
from tallymill.jobs import job
from tallymill.operators.ranking import top_k_per_key
from tallymill.plans.prices.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    BAR_SERIES,
    price_range_pct,
    read_bars,
)

# Anomaly thresholds: change rate as a fraction, volume as a multiple of the symbol's mean, and
# price range as a percentage of the close.
SHARP_MOVE = 0.05
SPIKE_FACTOR = 2
WIDE_RANGE_PCT = 5.0


@dataclass(frozen=True)
class Anomaly:
    """An anomaly type with its detection condition, severity expression and report row limit."""

    kind: str
    plural: str
    applies: Column
    severity: Column
    listed: int


def validity_rules() -> dict[str, Column]:
    """Map each validation rule name to its violation condition."""
    high = col("high_price")
    low = col("low_price")

    def is_out_of_range(price_col: str) -> Column:
        return (col(price_col) > high) | (col(price_col) < low)

    return {
        "high_below_low": high < low,
        "close_out_of_range": is_out_of_range("close_price"),
        "open_out_of_range": is_out_of_range("open_price"),
        "volume_not_positive": col("volume") <= 0,
        "negative_price": least(*PRICE_COLUMNS) < 0,
    }


def move_direction(rate: Column | str, threshold: float = SHARP_MOVE) -> Column:
    """Return ``rise`` or ``fall`` if the absolute change rate meets the threshold, else null."""
    rate = nan_to_null(rate)
    return when(rate >= threshold, "rise").when(rate <= -threshold, "fall")


def is_volume_spike(factor: float = SPIKE_FACTOR) -> Column:
    """Return whether the volume is at least ``factor`` times the bar's ``mean_volume``."""
    return col("volume") >= col("mean_volume") * factor


def anomalies() -> list[Anomaly]:
    """Return all anomaly definitions. Evaluating them requires a ``mean_volume`` column."""
    direction = move_direction("change_rate")
    abs_change_rate = F.abs("change_rate")
    range_pct = price_range_pct()
    return [
        Anomaly("rise", "sharp_rises", direction == "rise", abs_change_rate, 3),
        Anomaly("fall", "sharp_falls", direction == "fall", abs_change_rate, 3),
        Anomaly(
            "volume",
            "volume_spikes",
            is_volume_spike(),
            col("volume").cast("double"),
            5,
        ),
        Anomaly("range", "wide_ranges", range_pct >= WIDE_RANGE_PCT, range_pct, 5),
    ]


def anomaly_counts() -> list[Column]:
    """Return aggregate expressions that count bars for each anomaly type."""
    return [count_if(anomaly.applies).alias(anomaly.plural) for anomaly in anomalies()]


def with_mean_volume(bars: DataFrame) -> DataFrame:
    """Add ``mean_volume``, computed over all bars of each symbol."""
    return bars.join(
        bars.groupBy("symbol").agg(avg("volume").alias("mean_volume")), "symbol"
    )


@job
def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bar and violated validation rule.

    A bar is invalid if its high is below its low, its open or close is outside that range, its
    volume is not positive, or a price is negative. A null value alone is not a violation.
    """
    failed_rules = array(
        *(when(condition, name) for name, condition in validity_rules().items())
    )
    violations = read_bars(spark, data_dir).select(
        *BAR_KEY, explode(failed_rules).alias("rule_name")
    )
    return violations.filter(isnotnull("rule_name"))


@job
def sharp_moves(
    spark: SparkSession, data_dir: str, *, threshold: float = SHARP_MOVE
) -> DataFrame:
    """Find bars whose absolute change rate, as a fraction, is at least ``threshold``.

    The default of 0.05 means 5% up or down, and ``direction`` is rise or fall. The rate is used as
    reported by the feed. Bars with a missing rate are excluded.
    """
    direction = move_direction("change_rate", threshold)
    moves = read_bars(spark, data_dir).filter(direction.isNotNull())
    return moves.select(
        *BAR_KEY, "close_price", "change_rate", direction.alias("direction")
    )


@job
def volume_spikes(
    spark: SparkSession, data_dir: str, *, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find bars whose volume is at least ``factor`` times the symbol's mean volume.

    Returns each spike with its ``mean_volume``. The mean covers all of the symbol's non-null
    volumes, including the spikes themselves.
    """
    bars = with_mean_volume(read_bars(spark, data_dir))
    return bars.filter(is_volume_spike(factor)).select(
        *BAR_KEY, "volume", "mean_volume"
    )


@job
def wide_range_bars(
    spark: SparkSession, data_dir: str, *, threshold_pct: float = WIDE_RANGE_PCT
) -> DataFrame:
    """Find bars whose trading range is at least ``threshold_pct`` percent of the close.

    The range is high minus low. Bars with a null high, low or close, or with a close of 0, are
    excluded.
    """
    bars = read_bars(spark, data_dir).filter(price_range_pct() >= threshold_pct)
    return bars.select(
        *BAR_KEY, "high_price", "low_price", price_range_pct().alias("price_range_pct")
    )


@job
def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most severe anomalies per symbol and type, breaking ties by earliest date.

    Returns up to 3 rises, 3 falls, 5 volume spikes and 5 wide ranges per symbol, with the rank in
    ``place``. ``severity`` is the absolute change rate, the volume, or the range percentage.
    """
    anomaly_types = anomalies()
    candidates = [
        struct(
            lit(anomaly.kind).alias("kind"),
            when(anomaly.applies, anomaly.severity).alias("severity"),
            lit(anomaly.listed).alias("listed"),
        )
        for anomaly in anomaly_types
    ]
    detected = (
        with_mean_volume(read_bars(spark, data_dir))
        .select(*BAR_KEY, inline(array(*candidates)))
        .filter(isnotnull("severity"))
    )
    max_rank = max(anomaly.listed for anomaly in anomaly_types)
    return (
        top_k_per_key(
            detected, ["symbol", "kind"], [desc("severity"), "trade_date"], max_rank
        )
        .filter("place <= listed")
        .select("symbol", "kind", "place", "trade_date", "severity")
    )


@job
def market_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and anomalous bars per trading day.

    Many sharp moves on one day suggest a market event, while many invalid bars suggest a feed
    error. A bar counts once as invalid however many rules it violates, but may count towards
    several anomaly types.
    """
    is_invalid = greatest(*validity_rules().values())
    return (
        with_mean_volume(read_bars(spark, data_dir))
        .groupBy("trade_date")
        .agg(
            count("*").alias("bar_count"),
            count_if(is_invalid).alias("invalid_bars"),
            *anomaly_counts(),
        )
    )


@job
def settled_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume spikes, including those masked by larger ones, by iterative outlier removal.

    This is equivalent to removing spikes and recomputing the mean until convergence, but needs no
    loop over the table. Each iteration removes the largest volumes, so the remaining bars are
    always those up to some cutoff. The final cutoff is the largest volume that is not a spike
    relative to the cumulative mean in volume order. The largest bar left by one iteration sets the
    next threshold, so a fold over the flagged bars recovers the iteration numbers.

    Only positive volumes are considered. Returns each spike with the iteration that removes it
    (``round_no``) and the mean volume of the remaining bars (``settled_mean``).
    """
    volume = col("volume")
    mean = col("mean_volume")
    # The cumulative mean is non-decreasing, so the converged mean is its maximum over non-spikes.
    converged_mean = F.max(when(~is_volume_spike(), mean)).over(BAR_SERIES.whole())
    flagged = (
        read_bars(spark, data_dir)
        .filter(volume > 0)
        .withColumn("mean_volume", avg(volume).over(BAR_SERIES.whole().orderBy(volume)))
        .withColumn("settled_mean", converged_mean)
        .filter(volume >= col("settled_mean") * SPIKE_FACTOR)
    )

    def accumulate_thresholds(acc: Column, bar: Column) -> Column:
        meets_threshold = bar["volume"] >= try_element_at(acc, lit(-1))
        return when(meets_threshold, acc).otherwise(array_append(acc, bar["limit"]))

    spike = struct("volume", (mean * SPIKE_FACTOR).alias("limit"), "trade_date")
    prior_iterations = size(F.filter("limits", lambda threshold: volume < threshold))
    return (
        flagged.groupBy("symbol", "settled_mean")
        .agg(sort_array(collect_list(spike), asc=False).alias("spikes"))
        .withColumn(
            "limits",
            aggregate("spikes", array().cast("array<double>"), accumulate_thresholds),
        )
        .select("symbol", "settled_mean", "limits", inline("spikes"))
        .select(
            *BAR_KEY, "volume", (prior_iterations + 1).alias("round_no"), "settled_mean"
        )
    )
