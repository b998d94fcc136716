"""Column profiling: distributions, null counts and duplicate counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallymill.functions.numbers import nan_to_null, percent_of, sum_or_zero
from tallymill.operators.conform import union_all, without_nan
from tallymill.operators.numbering import with_running_total

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def aggregate_to_rows(
    df: DataFrame, aggregates: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Compute aggregates of one type in a single pass and return a labelled row for each."""
    pairs = [
        struct(lit(name).alias(label_col), aggregate.alias(value_col))
        for name, aggregate in aggregates.items()
    ]
    return df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows grouped by ``keys``, treating null as a separate value."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def count_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_duplicates(columns: Sequence[str]) -> Column:
    """Return a null-safe aggregate counting duplicates on ``columns`` after the first of each."""
    return F.count("*") - count_distinct(struct(*columns))


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``null_count`` for each ``column_name``, counting NaN as null."""
    counts = {
        name: struct(
            F.count("*").alias("row_count"), count_if(isnull(name)).alias("null_count")
        )
        for name in df.columns
    }
    profile = aggregate_to_rows(without_nan(df), counts, "column_name", "counts")
    return profile.select("column_name", "counts.*")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the ``record_count`` of each value and its ``share_pct`` of all rows."""
    total = df.select(F.count("*")).scalar()
    counts = count_by(df, [column], "record_count")
    return counts.withColumn("share_pct", percent_of("record_count", total))


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quantiles per column.

    Spark's ``percentile`` collects all distinct values in one task. This function instead builds a
    distributed cumulative histogram and looks up each quantile by position.
    """
    as_double = [nan_to_null(col(name).cast("double")).alias(name) for name in columns]
    values = (
        df.select(*as_double)
        .unpivot([], list(columns), "column_name", "value")
        .dropna()
    )
    keys = ["column_name", "value"]
    histogram = with_running_total(
        count_by(values, keys, "times"), keys, "times", "through"
    )

    value = col("value")
    frequency = col("times")
    count = col("count")
    preceding_count = col("through") - frequency
    totals = histogram.groupBy("column_name").agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.min(preceding_count).alias("start"),
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = F.max(when(preceding_count - col("start") <= floor(position), value))
        upper = F.max(when(preceding_count - col("start") <= ceil(position), value))
        return lower + (upper - lower) * F.max(position - floor(position))

    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    # ``totals`` has only one row per column; ``names`` retains columns with no non-null values.
    return (
        histogram.join(broadcast(totals), "column_name")
        .unionByName(names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(frequency).alias("value_count"),
            F.max("mean").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
            F.max(value).alias("max_value"),
        )
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute exact count, min and max per column, and quartiles within ``1 / accuracy`` in rank.

    A single scan builds a small mergeable sketch per column, so no raw values are shuffled.
    """

    def summarize_column(name: str) -> Column:
        value = nan_to_null(col(name).cast("double"))
        return struct(
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            percentile_approx(value, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max(value).alias("max_value"),
        )

    summaries = {name: summarize_column(name) for name in columns}
    return aggregate_to_rows(df, summaries, "column_name", "summary").select(
        "column_name",
        "summary.value_count",
        "summary.min_value",
        *(
            get("summary.quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        "summary.max_value",
    )
