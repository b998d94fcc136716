"""Tests for importing input tables from real files and from a database."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.operators.conform import MissingColumnsError
from tallymill.plans.imports import collect_landed_files, import_csv_files
from tallymill.plans.prices.bars import read_bars
from tallymill.plans.prices.loads import price_etl_run
from tallymill.streaming.arrivals import stream_bar_upsert
from tests.support import BOM, read_report, collect_sorted_rows, stopping_at

BAR_HEADER = (
    "Code,trade_date,open_price,high_price,low_price,close_price,volume,change_rate\n"
)


def test_fresh_install_requires_only_bar_files_and_one_directory(spark, tmp_path, out):
    landing_dir = tmp_path / "drop"
    tables_dir = str(out / "tables")
    (landing_dir / "bars").mkdir(parents=True)

    def ingest_bar_file(close_price):
        csv_text = f"Symbol,Date,Open,High,Low,Close,Volume,Change\n007,2025-01-02,1,9,1,{close_price},5,"
        (landing_dir / "bars" / f"{close_price}.csv").write_text(csv_text)
        collect_landed_files(spark, str(landing_dir), out_dir=out)

    ingest_bar_file(2)
    assert collect_sorted_rows(
        price_etl_run(spark, tables_dir, out_dir=out), "close_price"
    ) == [(2,)]
    ingest_bar_file(3)
    with stopping_at(
        DataFrameWriter, "save", lambda _, path: path.endswith("daily_bars.parquet")
    ):
        price_etl_run(spark, tables_dir, out_dir=out)
    for run_job in (price_etl_run, stream_bar_upsert):
        assert collect_sorted_rows(
            run_job(spark, tables_dir, out_dir=out), "close_price"
        ) == [(3,)]


def test_skips_files_modified_before_previous_run(spark, tmp_path):
    for filename, mtime in {"old.csv": 59, "new.csv": 60}.items():
        (tmp_path / filename).write_text("a")
        os.utime(tmp_path / filename, (0, mtime))
    landed_files_df = collect_landed_files(
        spark, str(tmp_path), since=datetime(1970, 1, 1, 0, 1)
    )
    assert collect_sorted_rows(landed_files_df, "object_key") == [("new.csv",)]


def test_csv_import_casts_to_schema_and_leaves_table_unchanged_on_failure(
    spark, tmp_path, out
):
    csv_path = tmp_path / "bars.csv"

    def run(record, **options):
        csv_path.write_text(BOM + BAR_HEADER + record, "utf-8")
        return import_csv_files(
            spark, str(csv_path), into="daily_bars", out_dir=out, **options
        )

    expected_rows = [("007", date(2025, 1, 2), 1, 2, 3, None, 2**40, 0.5)]
    assert (
        collect_sorted_rows(
            run(f"007,2025-01-02,1,2,3,,{2**40},0.5", renames={"Code": "symbol"})
        )
        == expected_rows
    )
    assert read_report(out, "import_daily_bars") == {"loaded": 1}

    with pytest.raises(MissingColumnsError, match="symbol"):
        run("")
    # Synthetic record with an intentionally invalid date.
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run("008,soon,1,2,3,4,5,0.5", renames={"Code": "symbol"})
    assert collect_sorted_rows(read_bars(spark, str(out / "tables"))) == expected_rows


def test_unknown_input_table_error_includes_table_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n")
    with pytest.raises(ValueError, match="no input table films"):
        import_csv_files(spark, str(tmp_path), into="films")
