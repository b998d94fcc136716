"""Test that skewed groups are split across tasks and still match standard window results."""

from __future__ import annotations

import math
from statistics import mean, stdev

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, spark_partition_id, stddev

from tallymill.operators import groups
from tallymill.operators.groups import with_group_row_number, with_trailing_measures
from tallymill.plans.prices.quotes import quote_indicators
from tallymill.plans.sales.price_checks import product_price_outliers
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def series(spark, configure, monkeypatch):
    """Return skewed rows: 2/3 share a hot key, 1/6 have a null key, and the rest form small groups."""
    configure("spark.sql.shuffle.partitions", "8")
    monkeypatch.setattr(groups, "SMALLEST_LIMIT", 1)
    key_expr = "CASE WHEN id % 3 > 0 THEN -1 WHEN id % 2 > 0 THEN id % 50 END AS key"
    return spark.range(3_000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 100), 7) AS value"
    )


@pytest.mark.parametrize("frame", [2, 20, 500])
def test_rolling_measures_on_skewed_groups_match_standard_window(series, frame):
    def build_measures(ordered_window):
        window = ordered_window.rowsBetween(1 - frame, 0)
        return {
            "mean": avg("value").over(window),
            "spread": stddev("value").over(window),
        }

    result_df = with_trailing_measures(series, "key", ["id"], frame - 1, build_measures)
    expected_df = series.withColumns(
        build_measures(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected_df))
    hot_key_partitions = (
        result_df.filter("key = -1").groupBy(spark_partition_id()).sum("mean").collect()
    )
    assert len(hot_key_partitions) >= (2 if frame == 500 else 6)


def test_row_numbers_in_skewed_groups_match_standard_window(series):
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy("value", "id"))
    group_size = count("*").over(window)
    numbered_df = with_group_row_number(series, "key", ["value", "id"], "place", "size")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        series.select("*", row_number, group_size)
    )


def test_price_outliers_use_complete_window_frames_for_skewed_product(spark, inputs):
    prices = [-(2**31), 2**31 - 1, *[100] * 30, 0, 101]
    sales = [
        (
            -n,
            f"2025-01-{n % 9 + 1:02}",
            None,
            "hot" if n % 10 else "Hot",
            1,
            prices[n * n % 34],
        )
        for n in range(4_000)
    ]
    inputs.add("shop_sales", sales)
    outliers_df = product_price_outliers(spark, inputs.path)
    assert_matches_reference_sql(outliers_df, "product_price_outliers", inputs.path)


def test_quote_indicators_use_complete_window_frames_for_skewed_symbol(spark, inputs):
    def make_quote(n):
        close = n * n % 50 if n % 97 else None
        rate = n % 7 / 100 if n % 89 else math.nan
        symbol = "hot" if n % 10 else "other"
        received_at = f"2025-12-{n % 5 + 1:02}"
        return n, symbol, None, None, None, None, close, n, rate, received_at

    inputs.add("bar_updates", map(make_quote, [*range(4_000), *range(50)]))
    assert_matches_reference_sql(
        quote_indicators(spark, inputs.path), "quote_indicators", inputs.path
    )


def test_price_outlier_threshold_is_exclusive(spark, inputs):
    cases = {
        "at": [9, 10, 11, 12],
        "beyond": [9, 10, 11, 7],
        "same": [5] * 4,
        "up": [5, 5, 5, 6],
    }
    sales = [
        (product, 1, price) for product, prices in cases.items() for price in prices
    ]
    inputs.add(
        "shop_sales", [(n, "2025-01-01", None, *sale) for n, sale in enumerate(sales)]
    )
    outliers_df = product_price_outliers(spark, inputs.path, frame=3, deviations=2)
    assert collect_sorted_rows(
        outliers_df.dropna(), "product", "mean_price", "price_deviation", "is_outlier"
    ) == [
        (product, mean(prices[:3]), stdev(prices[:3]), product in ("beyond", "up"))
        for product, prices in cases.items()
    ]
