"""Test generic DataFrame operators against Python equivalents and manually computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, desc_nulls_last, lit, spark_partition_id

from tallymill.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from tallymill.operators.conform import MissingColumnsError, conform, fill_defaults
from tallymill.operators.joins import SaltedKey, star_join
from tallymill.operators.merge import (
    filter_after_watermark,
    flag_inserts,
    get_high_watermark,
    upsert,
    upsert_columns,
)
from tallymill.operators.numbering import with_row_number
from tallymill.operators.ranking import earliest_per_key, latest_per_key, top_k
from tallymill.operators.rolling import DailySeries
from tallymill.operators.statistics import describe
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    return spark.range(900).selectExpr("id AS key", "concat('label ', id) AS label")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, labels, how):
    salted_df = star_join(skewed_facts, {"key": labels}, how)
    assert "_key_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_facts.join(labels, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_partitions(
    configure, skewed_facts, labels
):
    configure("spark.sql.shuffle.partitions", "32")
    assert set(SaltedKey.measure(skewed_facts, "key").hot) == {7, None}
    assert max(get_partition_sizes(skewed_facts.join(labels, "key", "left"))) > 10_000
    assert (
        max(get_partition_sizes(star_join(skewed_facts, {"key": labels}, "left")))
        < 2_000
    )


def test_small_dimension_is_broadcast_without_salting(skewed_facts, labels):
    plan = get_physical_plan(star_join(skewed_facts, {"key": labels}))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_row_numbers_follow_sort_order_for_any_partition_count(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", str(partitions))
    pairs = [(Random(n).choice([None, 1, 5, 5, 5, 9]), n) for n in range(30)]
    df = spark.createDataFrame(pairs, "value int, id int")
    numbered_df = with_row_number(
        df, [desc_nulls_last("value"), "id"], "n", start=2**40
    )
    sorted_pairs = sorted(pairs, key=lambda pair: (-(pair[0] or 0), pair[1]))
    assert collect_sorted_rows(numbered_df) == [
        (2**40 + n, *pair) for n, pair in enumerate(sorted_pairs)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_describe_matches_numpy(spark):
    rng = Random(3)
    wide_values = [
        rng.choice([0.0, 1e9 + rng.random(), -rng.random()]) for _ in range(501)
    ]
    sparse_values = [1.0, 2.0, 3.0, 10.0, math.nan]
    df = spark.createDataFrame(
        [
            (value, sparse_values[n] if n < 5 else None, None)
            for n, value in enumerate(wide_values)
        ],
        "wide double, few double, none double",
    )
    expected_stats = (
        np.mean(wide_values),
        np.std(wide_values, ddof=1),
        *np.quantile(wide_values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_same_rows(
        collect_sorted_rows(describe(df, df.columns)),
        [
            ("wide", 501, *map(float, expected_stats)),
            ("few", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("none", 0, *[None] * 7),
        ],
    )


def test_rolling_measures_match_pandas(spark):
    values = [10.0, 20.0, 30.0, 40.0, None, 7.0, 7.0, 7.0, 0.0, 3.0]
    days = [date(2025, 1, 1) + timedelta(days=n * n) for n in range(len(values))]
    bars = [(key, day, value) for key in "ab" for day, value in zip(days, values)]
    series = DailySeries("key", "day")
    result_df = spark.createDataFrame(
        bars[::-1], "key string, day date, value double"
    ).select(
        "key",
        "day",
        series.moving_average("value", 3),
        series.partial_average("value", 3),
        series.moving_deviation("value", 3),
        series.percent_change("value"),
    )
    pandas_series = pd.Series(values)
    pandas_rows = zip(
        pandas_series.rolling(3).mean(),
        pandas_series.rolling(3, min_periods=1).mean(),
        pandas_series.rolling(3).std(),
        (pandas_series / pandas_series.shift() - 1) * 100,
    )
    expected = [
        [value if math.isfinite(value) else None for value in row]
        for row in pandas_rows
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(key, day, *row) for key in "ab" for day, row in zip(days, expected)],
    )


def test_latest_and_earliest_per_key_return_whole_rows_and_rank_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9, "first"), (1, 5, 1, "middle"), (1, 5, 2, None)],
        "k int, t int, n int, v string",
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t", "n"])) == [
        (1, 5, 2, None)
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["k"], ["t", "n"])) == [
        (1, None, 9, "first")
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("k", [3, 9])
def test_top_k_assigns_ranks_even_when_k_exceeds_known_row_count(spark, k):
    top_df = top_k(spark.range(8), [desc("id")], k)
    assert collect_sorted_rows(top_df) == list(enumerate(reversed(range(8)), 1))[:k]


def test_upsert_replaces_matching_rows_including_null_keys(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (2, "old"), (None, "old")], "k int, v string"
    )
    updates_df = spark.createDataFrame(
        [(None, 2), ("new", 3), ("new", None)], "v string, k int"
    )
    merged_df = upsert(target_df, updates_df, ["k"])
    assert collect_sorted_rows(merged_df) == [
        (1, "old"),
        (2, None),
        (3, "new"),
        (None, "new"),
    ]


def test_upsert_columns_preserves_other_columns_and_newer_versions(spark):
    schema = "k int, price int, rate int, version int"
    target_df = spark.createDataFrame(
        [(1, 10, 1, None), (2, 20, 2, 5), (3, 30, 3, 5)], schema
    )
    updates_df = spark.createDataFrame(
        [(1, None, 9, 1), (2, 21, 9, 4), (4, 40, 9, 1)], schema
    )
    merged_df = upsert_columns(
        target_df, updates_df, ["k"], ["price"], version=["version"]
    )
    assert collect_sorted_rows(merged_df) == [
        (1, None, 1, 1),
        (2, 20, 2, 5),
        (3, 30, 3, 5),
        (4, 40, None, 1),
    ]


def test_flag_inserts_marks_first_valid_record_per_new_key(spark):
    target_df = spark.createDataFrame([(1,)], "k int")
    records_df = spark.createDataFrame(
        [(1, 1, None), (2, 2, "bad"), (3, 2, None), (4, 2, None)],
        "n int, k int, reject_reason string",
    )
    flagged_df = flag_inserts(target_df, records_df, ["k"], ["n"])
    assert collect_sorted_rows(flagged_df, "n", "is_inserted") == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_watermark_filter_is_exclusive_and_keeps_all_rows_without_watermark(spark):
    df = spark.createDataFrame([(4,), (5,), (6,), (None,)], "t int")
    assert collect_sorted_rows(
        filter_after_watermark(df, "t", get_high_watermark(df.where("t <= 5"), "t"))
    ) == [(6,)]
    assert collect_sorted_rows(
        filter_after_watermark(df, "t", get_high_watermark(df.where("t IS NULL"), "t"))
    ) == collect_sorted_rows(df)


def test_run_checks_reports_failure_count_per_check(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["a", "a", "a", "b", "", None, None]], "v string"
    )
    lenient_check = AcceptedValues("v", ("a", "b", ""))
    strict_check = AcceptedValues("v", ())
    checks = [Unique("v"), NotNull("v"), lenient_check, strict_check]
    assert collect_sorted_rows(
        run_checks(df, checks), "test_name", "failures", "passed"
    ) == [
        ("accepted_values", 0, True),
        ("accepted_values", 3, False),
        ("not_null", 2, False),
        ("unique", 1, False),
    ]


def test_conforming_rounds_decimals_fills_defaults_and_raises_on_missing_columns(spark):
    df = spark.createDataFrame([(7.278, None)], "rating double, views int")
    filled_df = fill_defaults(df, {"views": lit(1), "source": lit("web")})
    conformed_df = conform(
        filled_df, {"source": "string", "views": "bigint", "rating": "decimal(3,1)"}
    )
    assert list(map(str, conformed_df.first())) == ["web", "1", "7.3"]
    with pytest.raises(MissingColumnsError, match="source"):
        conform(df, {"source": "string"})
