"""Tests for the tables, exports and reports produced by the price jobs."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tallymill.plans.prices import loads
from tallymill.plans.prices.anomalies import settled_volume_spikes
from tallymill.plans.prices.bars import read_bars
from tallymill.plans.prices.extracts import (
    price_change_export,
    price_history_extract,
    price_indicators,
)
from tallymill.plans.prices.loads import (
    bar_column_upsert,
    price_bar_upsert,
    price_etl_run,
)
from tallymill.plans.prices.refresh import (
    recompute_affected_indicators,
    read_lookback_bars,
    indicator_refresh,
    update_series_starts,
)
from tallymill.plans.prices.validation import (
    approx_bar_quartiles,
    price_validation_report,
)
from tallymill.sources.inputs import DAILY_BARS
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace
from tallymill.sources.workspace import Workspace
from tallymill.streaming.arrivals import stream_bar_upsert
from tests.support import (
    BOM,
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


def day(offset):
    return date(2025, 1, 20) + timedelta(days=offset)


def bar(offset, symbol="007", close=100, volume=10, rate=0.0, high=101, low=99):
    return (symbol, day(offset), 100, high, low, close, volume, rate)


def test_history_extract_filters_by_date_and_symbol_and_writes_report(
    spark, inputs, out
):
    inputs.add(
        "daily_bars", [*map(bar, (0, 1, 2, 4)), bar(3, rate=math.nan), bar(2, "other")]
    )
    extract_df = price_history_extract(
        spark,
        inputs.path,
        out_dir=out,
        first_day=day(1),
        last_day=day(3),
        symbols=["007"],
    )
    assert collect_sorted_rows(extract_df) == [bar(1), bar(2), bar(3, rate=None)]
    export_name = "bars_2025-01-21_2025-01-23"
    assert read_csv_export(out / "exports" / export_name)[0][0] == f"{BOM}symbol"
    assert read_report(out, export_name) == {
        "bar_count": 3,
        "missing_values": 1,
        "repeated_bars": 1,
    }


def test_price_change_export_path_includes_run_date(spark, inputs, out):
    inputs.add("daily_bars", [bar(0), bar(9, close=150)])
    price_change_export(spark, inputs.path, out_dir=out, run_date=date(2025, 11, 24))
    header, records = read_csv_export(out / "exports/price_changes_20251124")
    assert (header[0], header[-1]) == (f"{BOM}symbol", "change_pct")
    assert [record[-1] for record in records] == ["", "50.0"]


def test_indicator_export_is_idempotent(spark, inputs, out):
    inputs.add("daily_bars", [bar(0, high=110, low=70), bar(1, high=100, low=100)])
    for _ in range(2):
        price_indicators(spark, inputs.path, out_dir=out)
    header, records = read_csv_export(out / "exports/price_indicators")
    assert header[-3:] == ["price_range", "price_range_pct", "close_position"]
    assert [record[-3:] for record in records] == [
        ["40", "40.0", "75.0"],
        ["0", "0.0", ""],
    ]


def test_stored_validation_report_has_all_sections(spark, inputs, out):
    rates = [0.05, 0.2, 0.1, 0.1, -0.07, None]
    bars = [bar(n, rate=rate) for n, rate in enumerate(rates)]
    inputs.add("daily_bars", [*bars, bar(6, high=90, volume=500), bar(7, high=109)])
    summary = price_validation_report(spark, inputs.path, out_dir=out).first()
    assert (summary.violations, summary.quality_score, summary.grade) == (
        3,
        62.5,
        "review",
    )

    report = spark.read.parquet(str(out / "reports/price_validation")).first()
    assert tuple(report.rule_counts) == (1, 1, 1, 0, 0)
    assert [(row.trade_date, row.ma_5) for row in report.last_bars] == [
        (day(3), None),
        *((day(n), 100.0) for n in range(4, 8)),
    ]
    expected_missing = {
        "change_rate": 1,
        "ma_5": 4,
        "volume_ma_5": 4,
        "ma_20": 8,
        "volatility_20": 8,
    }
    assert report.missing_counts == expected_missing
    assert report.top_anomalies.asDict() == {
        "sharp_rises": [(day(1), 0.2), (day(2), 0.1), (day(3), 0.1)],
        "sharp_falls": [(day(4), 0.07)],
        "volume_spikes": [(day(6), 500.0)],
        "wide_ranges": [(day(7), 10.0)],
    }


@pytest.mark.parametrize(
    "run", [price_bar_upsert, bar_column_upsert, indicator_refresh]
)
def test_incremental_updates_are_upserted_idempotently(spark, inputs, out, run):
    inputs.add("daily_bars", [bar(2 * n, close=n * n, rate=n / 100) for n in range(45)])
    inputs.add(
        "bar_updates", [(1, *bar(90), "2025-12-01"), (2, *bar(0, None), "2025-12-01")]
    )
    run(spark, inputs.path, out_dir=out)
    updates = [
        bar(45, close=7),
        bar(60, volume=None, rate=0.5),
        bar(90, close=1),
        bar(0, "new"),
    ]
    inputs.add(
        "bar_updates",
        [(n, *update, "2025-12-02") for n, update in enumerate(updates, 3)],
    )
    files_per_run = []
    for _ in range(2):
        assert_matches_reference_sql(
            run(spark, inputs.path, out_dir=out), run.__name__, inputs.path
        )
        files_per_run.append(list_data_files(out / "tables", ".parquet"))
    assert files_per_run[0] == files_per_run[1]
    assert read_report(out, "bar_updates") == {"without_key": 1}


def test_reading_partially_merged_table_fails_until_rerun(spark, inputs, out):
    inputs.add("daily_bars", [bar(0)])
    price_bar_upsert(spark, inputs.path, out_dir=out)
    inputs.add("bar_updates", [(1, *bar(0, close=5), "2025-12-01")])
    with stopping_at(
        DataFrameWriter, "save", lambda _, path: path.endswith("daily_bars.parquet")
    ):
        price_bar_upsert(spark, inputs.path, out_dir=out)
    with pytest.raises(RuntimeError, match="middle of a merge"):
        read_bars(spark, str(out / "tables"))
    price_bar_upsert(spark, inputs.path, out_dir=out)
    assert collect_sorted_rows(read_bars(spark, str(out / "tables"))) == [
        bar(0, close=5)
    ]


def test_column_upsert_updates_only_selected_columns(spark, inputs):
    inputs.add("daily_bars", [bar(0)])
    inputs.add("bar_updates", [(1, *bar(0, close=5, volume=77), "2025-12-01")])
    assert collect_sorted_rows(
        bar_column_upsert(spark, inputs.path, columns=["volume"])
    ) == [bar(0, volume=77)]


def test_merge_key_must_be_unique_in_target_table(spark, inputs, out):
    inputs.add("daily_bars", [bar(0), bar(1)])
    price_bar_upsert(spark, inputs.path, out_dir=out)
    inputs.add("bar_updates", [(1, *bar(1, "other", close=5), "2025-12-01")])
    paths_before = set(out.rglob("*"))
    with pytest.raises(ValueError, match="does not identify a stored bar"):
        bar_column_upsert(spark, inputs.path, out_dir=out, key=["symbol"])
    assert set(out.rglob("*")) == paths_before
    merged_df = bar_column_upsert(spark, inputs.path, out_dir=out, key=["trade_date"])
    assert collect_sorted_rows(merged_df) == [bar(0), bar(1, close=5)]


def test_streaming_and_batch_upserts_share_one_table(spark, inputs, out):
    def ingest_file(arrival_id, landed_at, close):
        csv_text = (
            f"Symbol,Date,Open,High,Low,Close,Volume\n007,{day(0)},1,1,1,{close},1"
        )
        inputs.add("landed_files", [(arrival_id, "bars/a.csv", landed_at, csv_text)])
        stream_bar_upsert(spark, inputs.path, out_dir=out)

    ingest_file(2, "2025-12-02", close=7)
    inputs.add("bar_updates", [(1, *bar(1, close=8), "2025-12-03")])
    price_bar_upsert(spark, inputs.path, out_dir=out)
    ingest_file(1, "2025-12-01", close=6)
    assert collect_sorted_rows(
        price_indicators(spark, str(out / "tables")), "close_price"
    ) == [(7,), (8,)]
    sql_df = spark.sql(
        f"SELECT close_price FROM parquet.`{out}/tables/daily_bars.parquet`"
    )
    assert collect_sorted_rows(sql_df) == [(7,), (8,)]


def test_lookback_reads_nineteen_bars_and_scans_old_partitions_only_after_gap(
    spark, inputs, out
):
    inputs.add(
        "daily_bars",
        [*map(bar, range(300)), *(bar(n, "halted") for n in (*range(30), 299))],
    )
    inputs.add("daily_bars", [bar(298, "young"), bar(299, "young")])
    table = StoredTable(spark, DAILY_BARS, str(out), read_bars(spark, inputs.path))
    table.create_if_absent()
    workspace = Workspace(spark)

    def get_lookback_offsets(symbol):
        updates_df = spark.createDataFrame([bar(300, symbol)], DAILY_BARS.ddl)
        lookback_df = read_lookback_bars(
            table, updates_df, update_series_starts(workspace, table, updates_df)
        )
        return [
            (trade_date - day(0)).days
            for (trade_date,) in collect_sorted_rows(lookback_df, "trade_date")
        ]

    assert get_lookback_offsets("halted") == [*range(12, 30), 299]
    for path in list_data_files(out / "trade_date_month=202502", ".parquet"):
        path.write_text("Made unreadable for the test.")
    assert get_lookback_offsets("007") == list(range(281, 300))
    assert (
        get_lookback_offsets("young") == [298, 299]
        and get_lookback_offsets("newly listed") == []
    )


def test_incremental_refresh_matches_full_recompute_across_long_gaps(
    spark, inputs, out
):
    inputs.add("daily_bars", [bar(n * n, close=n, rate=n / 100) for n in range(25)])
    for update_id, offset in enumerate([700, 577, 701]):
        inputs.add(
            "bar_updates", [(update_id, *bar(offset, close=offset), "2025-12-01")]
        )
        refreshed_df = indicator_refresh(spark, inputs.path, out_dir=out)
        assert_matches_reference_sql(refreshed_df, "indicator_refresh", inputs.path)


def test_correction_recomputes_corrected_bar_and_next_nineteen(spark, inputs):
    inputs.add(
        "daily_bars", [bar(n, symbol) for n in range(70) for symbol in ("007", "other")]
    )
    correction_df = spark.createDataFrame([bar(30, close=120)], DAILY_BARS.ddl)
    affected_df = recompute_affected_indicators(
        read_bars(spark, inputs.path), correction_df
    )
    assert collect_sorted_rows(affected_df, "trade_date", "ma_20") == [
        (day(n), 101.0) for n in range(30, 50)
    ]


def test_recompute_skips_unaffected_bars_between_corrections(spark, inputs):
    closes = [n * n for n in range(150)]
    inputs.add("daily_bars", [bar(n, close=close) for n, close in enumerate(closes)])
    corrected_offsets = (2, 60, 85, 145)
    for n in corrected_offsets:
        closes[n] = 7
    corrections_df = spark.createDataFrame(
        [bar(n, close=7) for n in corrected_offsets], DAILY_BARS.ddl
    )
    affected_df = recompute_affected_indicators(
        read_bars(spark, inputs.path), corrections_df
    )
    assert collect_sorted_rows(affected_df, "trade_date", "ma_20") == [
        (day(n), sum(closes[n - 19 : n + 1]) / 20 if n >= 19 else None)
        for start in corrected_offsets
        for n in range(start, min(start + 20, 150))
    ]


@pytest.mark.parametrize(
    "stage", [(Workspace, "set_aside"), (loads, "write_csv"), (StoredTable, "upsert")]
)
def test_price_etl_recovers_from_failure_at_any_stage(spark, inputs, out, stage):
    # Synthetic files: a bar with inconsistent prices, a malformed record and an invalid header.
    csv_text = "Symbol,Date,Open,High,Low,Close,Volume,Change\n007,2025-01-21,1,2,3,4,0,\n007,soon\n"
    inputs.add("daily_bars", [bar(0), bar(1)])
    inputs.add("landed_files", [(1, "bars/a.csv", "2025-12-01", csv_text)])
    inputs.add("landed_files", [(2, "bars/b.csv", "2025-12-01", "SYMBOL,DATE")])
    with stopping_at(*stage):
        price_etl_run(spark, inputs.path, out_dir=out)

    stored_df = price_etl_run(spark, inputs.path, out_dir=out)
    assert collect_sorted_rows(stored_df) == [
        bar(0),
        ("007", day(1), 1, 2, 3, 4, 0, None),
    ]
    assert read_report(out, "bar_files") == {"rejected_files": 1, "rejected_records": 1}
    assert len(read_csv_export(out / "exports/incoming_indicators")[1]) == 1
    report_df = spark.read.parquet(str(out / "reports/incoming_validation"))
    assert collect_sorted_rows(report_df, "bar_count", "quality_score") == [(1, -300.0)]


@pytest.mark.parametrize("run", [price_etl_run, stream_bar_upsert])
def test_symbol_is_extracted_from_path_when_column_is_missing(spark, inputs, run):
    header = "Date,Open,High,Low,Close,Volume,Change"
    record = "2025-01-21,1,2,1,2,9,0.5"
    files = {
        "bars/007_year.csv": f"{header}\n{record}",
        "bars/008_year.csv": f"Symbol,{header}\nown,{record}",
        "bars/unnamed.csv": f"{header}\n{record}",
    }
    inputs.add(
        "landed_files",
        [(n, key, "2025-12-01", files[key]) for n, key in enumerate(files)],
    )
    stored_df = run(spark, inputs.path, symbol_pattern="bars/([0-9]+)_")
    assert collect_sorted_rows(stored_df, "symbol", "volume") == [
        ("007", 9),
        ("own", 9),
    ]


def test_price_etl_fails_on_missing_input(spark, tmp_path, out):
    with pytest.raises(AnalysisException, match="landed_files"):
        price_etl_run(spark, str(tmp_path), out_dir=out)
    assert not out.exists()


def test_volume_spikes_match_iterative_outlier_removal(spark, inputs):
    rng = Random(5)
    series = {
        str(n): [int(rng.paretovariate(0.6)) for _ in range(n)] for n in range(1, 40)
    }
    series |= {"edge": [1, 1, 4], "flat": [5] * 4, "deep": [2**n for n in range(45)]}
    expected = []
    for symbol, volumes in series.items():
        remaining, flagged, iteration = dict(enumerate(volumes)), [], 0
        while True:
            mean = Fraction(sum(remaining.values()), len(remaining))
            spikes = [n for n in remaining if remaining[n] >= 2 * mean]
            if not spikes:
                break
            iteration += 1
            flagged += [(symbol, day(n), remaining.pop(n), iteration) for n in spikes]
        expected += [(*row, float(mean)) for row in flagged]

    bars = [
        bar(n, name, volume=v) for name in series for n, v in enumerate(series[name])
    ]
    inputs.add(
        "daily_bars",
        [*bars, *(bar(-n, "edge", volume=v) for n, v in [(1, 0), (2, None)])],
    )
    assert max(row[3] for row in expected) > 10
    assert_same_rows(
        collect_sorted_rows(settled_volume_spikes(spark, inputs.path)), expected
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_approximate_quartiles_are_within_rank_error_bound(
    spark, odd_dir, inputs, tables
):
    data_dir = {"sample": sample_dir("sf0.1"), "odd": odd_dir, "empty": inputs.path}[
        tables
    ]
    summaries = collect_sorted_rows(approx_bar_quartiles(spark, data_dir))
    assert len(summaries) == 6
    for column, count, min_value, *quartiles, max_value in summaries:
        query = f"SELECT {column} FROM daily_bars WHERE NOT isnan({column}) ORDER BY 1"
        values = [value for (value,) in run_sql(query, data_dir).fetchall()]
        assert count == len(values)
        if not values:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(values, quartile) <= (probability + 0.001) * count + 1
            assert bisect_right(values, quartile) >= (probability - 0.001) * count - 1
