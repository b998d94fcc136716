"""Summary statistics and data quality reports for price series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    isnull,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.functions.numbers import band, with_thousands
from tallymill.jobs import job
from tallymill.operators.conform import without_nan
from tallymill.operators.statistics import (
    describe,
    describe_approximately,
    null_counts,
    count_duplicates,
)
from tallymill.plans.prices.anomalies import (
    Anomaly,
    anomalies,
    anomaly_counts,
    validity_rules,
)
from tallymill.plans.prices.bars import (
    BAR_VALUE_COLUMNS,
    BAR_SERIES,
    read_bars,
    with_indicators,
)
from tallymill.sources.workspace import Workspace

# Minimum quality score for each grade; anything lower is graded "review".
GRADE_THRESHOLDS = {100: "perfect", 95: "very good", 90: "fair"}
RECENT_BAR_COUNT = 5

_RECENT_COLUMNS = (
    "trade_date",
    "close_price",
    "ma_5",
    "ma_20",
    "volatility_20",
    "price_range_pct",
)
_DETAIL_SECTIONS = ("rule_counts", "last_bars", "missing_counts", "top_anomalies")


def summarize_series(bars: DataFrame) -> DataFrame:
    """Compute each symbol's date range, high/low, mean volume, and missing and duplicate counts."""
    mean_volume = avg("volume")
    return (
        without_nan(bars)
        .groupBy("symbol")
        .agg(
            *_period_aggregates(),
            F.max("high_price").alias("highest_high"),
            F.min("low_price").alias("lowest_low"),
            mean_volume.alias("mean_volume"),
            with_thousands(mean_volume).alias("mean_volume_text"),
            F.sum(sum(isnull(name).cast("int") for name in BAR_VALUE_COLUMNS)).alias(
                "missing_values"
            ),
            count_duplicates(BAR_VALUE_COLUMNS).alias("repeated_bars"),
        )
    )


def build_reports(bars: DataFrame) -> DataFrame:
    """Build one report row per symbol from bars with indicator columns.

    Summary fields are top-level columns and each detail section is a nested column. The score
    counts violations rather than invalid bars, so it can be negative; anomalies do not lower it.
    All steps reuse the existing partitioning from the indicator computation.
    """
    rules = validity_rules()
    full_window = BAR_SERIES.in_order().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recent = (
        lead("trade_date", RECENT_BAR_COUNT).over(BAR_SERIES.in_order()).isNull()
    )
    # Project these first to get codegen; Spark would interpret them as collect_list arguments.
    columns_to_collect = {
        "recent": when(col("is_recent"), struct(*_RECENT_COLUMNS)),
        **{anomaly.plural: _anomaly_struct(anomaly) for anomaly in anomalies()},
    }
    missing_counts = map_from_arrays(
        lit(bars.columns), array(*(count_if(isnull(name)) for name in bars.columns))
    )
    sections = {
        "rule_counts": struct(*(count_if(rules[name]).alias(name) for name in rules)),
        "last_bars": sort_array(collect_list("recent")),
        "missing_counts": map_filter(missing_counts, lambda _, count: count > 0),
        "top_anomalies": struct(
            *(_top_anomalies(a).alias(a.plural) for a in anomalies())
        ),
    }
    violations = sum(count_if(is_violation) for is_violation in rules.values())
    score = (1 - violations / F.count("*")) * 100
    return (
        bars.withColumns(
            {"is_recent": is_recent, "mean_volume": avg("volume").over(full_window)}
        )
        .withColumns(columns_to_collect)
        .groupBy("symbol")
        .agg(
            *_period_aggregates(),
            violations.alias("violations"),
            *anomaly_counts(),
            score.alias("quality_score"),
            band(score, GRADE_THRESHOLDS, below="review").alias("grade"),
            *(sections[name].alias(name) for name in _DETAIL_SECTIONS),
        )
    )


@job
def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each price series: date range, high/low, mean volume, missing values, duplicates.

    Use this as an initial check on downloaded data. ``missing_values`` counts null and NaN values.
    ``repeated_bars`` counts bars whose six values match an earlier bar's, a sign of a stale feed.
    """
    return summarize_series(read_bars(spark, data_dir))


@job
def price_validation_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a validation report for each price series and return the summary columns.

    ``quality_score`` is 100 minus the rule violations per 100 bars. The grade is "perfect" at 100,
    "very good" from 95, "fair" from 90, and "review" otherwise. The saved reports also include
    violation counts per rule, the last five bars, null counts and the most severe anomalies.
    """
    reports = build_reports(with_indicators(read_bars(spark, data_dir)))
    saved_reports = Workspace(spark, out_dir).save(
        reports, "reports", "price_validation"
    )
    return saved_reports.drop(*_DETAIL_SECTIONS)


@job
def indicator_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every raw and indicator column across all series.

    Rolling indicators are null during each series' warm-up period, so only nulls beyond that
    indicate gaps in the feed.
    """
    return null_counts(with_indicators(read_bars(spark, data_dir)))


@job
def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for the numeric bar columns.

    Returns one row per column, ignoring null and NaN. This shuffles every distinct value;
    ``approx_bar_quartiles`` is much cheaper if approximate quartiles are acceptable.
    """
    return describe(read_bars(spark, data_dir), BAR_VALUE_COLUMNS)


@job
def approx_bar_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric bar columns in a single scan, with approximate quartiles.

    Count, min and max are exact, and each quartile has a relative rank error of at most about
    0.0001. Null and NaN are ignored.
    """
    return describe_approximately(read_bars(spark, data_dir), BAR_VALUE_COLUMNS)


def _period_aggregates() -> list[Column]:
    return [
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ]


def _anomaly_struct(anomaly: Anomaly) -> Column:
    return when(
        anomaly.applies, struct((-anomaly.severity).alias("order"), "trade_date")
    )


def _top_anomalies(anomaly: Anomaly) -> Column:
    ranked = sort_array(collect_list(anomaly.plural))
    return transform(
        F.slice(ranked, 1, anomaly.listed),
        lambda bar: struct(
            bar["trade_date"].alias("trade_date"), (-bar["order"]).alias("severity")
        ),
    )
