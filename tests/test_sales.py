"""Tests for the tables, exports and reports produced by the sales jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tallymill.operators.conform import MissingColumnsError
from tallymill.plans.sales import daily
from tallymill.plans.sales.daily import daily_sales_backfill, daily_sales_report
from tallymill.plans.sales.discounts import tiered_discount
from tallymill.plans.sales.forecast import sales_demand_forecast
from tallymill.plans.sales.lines import read_sales_lines, sales_validation
from tallymill.plans.sales.pivots import sales_pivot_export
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    read_csv_export,
    read_report,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    stopping_at,
)

DAY = date(2025, 11, 11)
OCTOBER = [date(2025, 10, day) for day in range(1, 32)]
EXPECTED_REPORT = [(DAY, "", 0, 0, None, 0), (DAY, "toys", 99, 1, Decimal("100.50"), 2)]


@pytest.fixture
def shop(inputs):
    inputs.add(
        "shop_sales",
        [
            (1, DAY, "toys", "kite", 2, 100, "2025-11-11"),
            (2, DAY, "toys", "kite", -1, 101, "2025-11-15"),
            (3, DAY, "", None, None, None, None),
            (4, DAY, None, "lost", 1, 1, "2025-11-11"),
            (5, "2025-11-10", "Toys", "ball", 3, 10, "2025-11-10"),
            (6, None, "pets", "bowl", 1, 5, "2025-11-10"),
        ],
    )
    return inputs


def test_daily_report_is_stored_and_exported_without_overwriting_other_dates(
    spark, shop, out, caplog
):
    for run_day in (21, 20, 21):
        result_df = daily_sales_report(
            spark, shop.path, out_dir=out, run_date=date(2025, 11, run_day)
        )
    assert collect_sorted_rows(result_df) == EXPECTED_REPORT
    assert spark.read.parquet(str(out / "tables/daily_reports.parquet")).count() == 3
    assert read_csv_export(out / "exports/daily_reports/report_date=2025-11-11") == (
        ["category", "total_sales", "total_quantity", "avg_price", "product_count"],
        [["", "0", "0", "", "0"], ["toys", "99", "1", "100.50", "2"]],
    )
    assert "1 sales lines have a negative quantity" in caplog.text


def test_daily_report_recovers_from_failure_between_writes(spark, shop, out):
    with stopping_at(daily, "write_csv"):
        daily_sales_report(spark, shop.path, out_dir=out)
    assert (
        collect_sorted_rows(daily_sales_report(spark, shop.path, out_dir=out))
        == EXPECTED_REPORT
    )
    assert len(read_csv_export(out / "exports/daily_reports")[1]) == 2


def test_half_a_cent_rounds_away_from_zero(spark, inputs):
    prices = {"up": [2] + [1] * 199, "down": [-2] + [-1] * 199}
    sales = [
        (DAY, category, "x", 1, price)
        for category in prices
        for price in prices[category]
    ]
    inputs.add("shop_sales", [(n, *sale) for n, sale in enumerate(sales)])
    avg_prices = collect_sorted_rows(
        daily_sales_report(spark, inputs.path), "avg_price"
    )
    assert avg_prices == [(Decimal("-1.01"),), (Decimal("1.01"),)]


@pytest.mark.parametrize(
    "run", [daily_sales_report, daily_sales_backfill, sales_validation]
)
def test_job_fails_on_missing_column(spark, shop, tmp_path, run):
    read_sales_lines(spark, shop.path).drop("price").write.parquet(
        str(tmp_path / "shop_sales.parquet")
    )
    with pytest.raises(MissingColumnsError, match="price"):
        run(spark, str(tmp_path))


def test_backfill_rewrites_only_partitions_with_new_rows(spark, shop, out):
    daily_sales_backfill(spark, shop.path, out_dir=out)
    export_dir = out / "exports/daily_reports"
    files_before = list_data_files(export_dir / "report_date=2025-11-10", ".csv")

    rerun_df = daily_sales_backfill(spark, shop.path, out_dir=out)
    assert_matches_reference_sql(rerun_df, "daily_sales_backfill", shop.path)
    assert (
        list_data_files(export_dir / "report_date=2025-11-10", ".csv") == files_before
    )
    assert len(list_data_files(export_dir, ".csv")) == 2
    assert ["toys", "99", "1", "100.50", "2"] in read_csv_export(export_dir)[1]


def test_backfill_resumes_from_previous_run(spark, shop, out):
    daily_sales_backfill(spark, shop.path, out_dir=out)
    unchanged_partition = out / "exports/daily_reports/report_date=2025-11-10"
    files_before = list_data_files(unchanged_partition, ".csv")
    shop.add("shop_sales", [(7, "2025-11-09", "toys", "late", 1, 1, "2025-11-20")])
    result_df = daily_sales_backfill(
        spark, shop.path, out_dir=out, loaded_until=datetime(2025, 12, 1)
    )
    assert_matches_reference_sql(result_df, "daily_sales_backfill", shop.path)
    assert list_data_files(unchanged_partition, ".csv") == files_before


def test_pivot_export_is_case_sensitive_and_overwritten_on_rerun(spark, shop, out):
    for _ in range(2):
        sales_pivot_export(spark, shop.path, out_dir=out)
    assert read_csv_export(out / "exports/sales_pivot") == (
        ["date", "", "Toys", "toys"],
        [["2025-11-10", "0", "30", "0"], ["2025-11-11", "0", "0", "99"]],
    )


@pytest.mark.usefixtures("as_if_large")
def test_pivot_export_handles_any_cardinality_and_special_characters(
    spark, inputs, out
):
    sales_pivot_export(spark, inputs.path, out_dir=out)
    assert read_csv_export(out / "exports/sales_pivot") == (["date"], [])

    categories = sorted(['a,"b"', "c\r\nd ", *map(str, range(9_999))])
    inputs.add(
        "shop_sales",
        [
            (n, OCTOBER[n % 3], category, "", 1, n)
            for n, category in enumerate(categories)
        ],
    )
    assert sales_pivot_export(spark, inputs.path, out_dir=out).count() == 3 * 10_001
    expected = [
        [OCTOBER[day], *(n * (n % 3 == day) for n in range(10_001))] for day in range(3)
    ]
    header, records = read_csv_export(out / "exports/sales_pivot")
    assert header == ["date", *categories] and records == [
        list(map(str, row)) for row in expected
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pivot_export_streams_rows_in_order_without_collect_list(
    spark, configure, monkeypatch, inputs, out
):
    categories = [f"c{n:02d}" for n in range(20)]
    inputs.add(
        "shop_sales",
        [
            (n, OCTOBER[n % 3], category, "", 1, n)
            for n, category in enumerate(categories)
        ],
    )
    records = [
        [OCTOBER[day], *(n * (n % 3 == day) for n in range(20))] for day in range(3)
    ]
    header, *lines = (
        ",".join(map(str, record)) + "\n"
        for record in [["date", *categories], *records]
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    monkeypatch.setattr(
        "pyspark.sql.functions.collect_list",
        lambda _: pytest.fail("A line is gathered in a list"),
    )

    def export_and_read():
        sales_pivot_export(spark, inputs.path, out_dir=out)
        return [
            path.read_text()
            for path in list_data_files(out / "exports/sales_pivot", "")
        ]

    assert export_and_read() == [header + "".join(lines)]
    with monkeypatch.context() as patch:
        patch.setattr("tallymill.sources.csv_files.FIELDS_PER_TASK", 5)
        assert export_and_read() == [header + line for line in lines]
    assert export_and_read() == [header + "".join(lines)]


def test_discounts_start_at_five_and_ten_units(spark, inputs):
    inputs.add(
        "shop_sales",
        [(units, DAY, "toys", "kite", units, 100) for units in (4, 5, 9, 10)],
    )
    prices = collect_sorted_rows(
        tiered_discount(spark, inputs.path), "sale_id", "final_price"
    )
    assert prices == [(4, 100), (5, 95), (9, 95), (10, 90)]


def test_forecast_beats_daily_mean_baseline_on_held_out_sales(spark, out):
    data_dir = sample_dir("sf0.1")
    forecast = collect_sorted_rows(sales_demand_forecast(spark, data_dir, out_dir=out))
    query = """
        SELECT category, sale_date, coalesce(sum(quantity), 0) FROM shop_sales
        WHERE category IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
    """
    actual = {
        (category, day): units
        for category, day, units in run_sql(query, data_dir).fetchall()
    }
    num_train_days = (OCTOBER[0] - min(day for _, day in actual)).days
    means = Counter()
    for (category, day), units in actual.items():
        if day < OCTOBER[0]:
            means[category] += units / num_train_days

    assert [row[:2] for row in forecast] == list(product(sorted(means), OCTOBER))
    error = sum(
        abs(units - actual.get((category, day), 0)) for category, day, units in forecast
    )
    baseline_error = sum(
        abs(means[category] - actual.get((category, day), 0))
        for category, day, _ in forecast
    )
    assert error < 0.6 * baseline_error
    assert read_report(out, "sales_demand_forecast") == pytest.approx(
        {"mae": error / len(forecast), "baseline_mae": baseline_error / len(forecast)}
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, inputs
):
    def get_typical_demand(day):
        return 30 if day.weekday() >= 5 else 10

    train_dates = [OCTOBER[0] - timedelta(days=n) for n in range(1, 211)]
    sales = [(day, "toys", "x", get_typical_demand(day)) for day in train_dates]
    sales += [
        (train_dates[3], "toys", "bulk order", 50_000),
        (train_dates[0], "returns", "x", -5),
        (train_dates[0], "unknown", "x", None),
        (date(1900, 1, 1), "ancient", "x", 9),
        (OCTOBER[0], "toys", "x", 1_000),
        (OCTOBER[5], "new", "x", 1),
    ]
    inputs.add("shop_sales", [(n, *sale) for n, sale in enumerate(sales)])
    assert_same_rows(
        collect_sorted_rows(sales_demand_forecast(spark, inputs.path)),
        [
            *(("toys", day, float(get_typical_demand(day))) for day in OCTOBER),
            *(
                (category, day, 0.0)
                for category in ("returns", "unknown", "ancient")
                for day in OCTOBER
            ),
        ],
    )


def test_forecast_is_empty_without_sales(spark, inputs):
    assert sales_demand_forecast(spark, inputs.path).isEmpty()
