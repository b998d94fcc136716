"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from tallymill.cli import build_parser, main
from tallymill.jobs import all_jobs
from tests.support import collect_sorted_rows

JANUARY_ARGS = "--first-day 2025-01-01 --last-day 2025-01-31"


@pytest.mark.parametrize(
    ("line", "name", "value"),
    [
        ("user_point_lookup d --user-id 7", "user_id", 7),
        ("sharp_moves d --threshold 0.1", "threshold", 0.1),
        ("sales_for_date d --day 2025-01-02", "day", date(2025, 1, 2)),
        (
            "load_genres d --out-dir o --load-time 2026-01-02",
            "load_time",
            datetime(2026, 1, 2),
        ),
        (
            f"price_history_slice d {JANUARY_ARGS} --symbols 007 08",
            "symbols",
            ["007", "08"],
        ),
        ('tiered_discount d --tiers {"3":20}', "tiers", {3: 20}),
        ("top_genres d", "count", 5),
        ("incremental_view_facts d --out-dir o", "defer", False),
        ("incremental_view_facts d --out-dir o --defer", "defer", True),
    ],
)
def test_parses_options_using_job_parameter_types(line, name, value):
    assert getattr(build_parser().parse_args(line.split()), name) == value


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["daily_sales_report", "data"])
    assert "--out-dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("line", "lacking"),
    [
        ("daily_sales_report d --out-dir o", "--run-date"),
        ("import_csv_files p --out-dir o", "--into"),
    ],
)
def test_dates_and_parameters_without_defaults_are_required(capsys, line, lacking):
    with pytest.raises(SystemExit):
        main(line.split())
    assert f"required: {lacking}" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in all_jobs())
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_ad_hoc_sql_binds_named_parameters(spark, inputs, capsys):
    inputs.add("viewers", [(1, "o'neil"), (2, "other")])
    sql = "SELECT upper(username) FROM viewers WHERE username = :name"
    parameters = json.dumps({"name": "o'neil"})
    main(["viewer_sql_report", inputs.path, "--sql", sql, "--parameters", parameters])
    stdout = capsys.readouterr().out
    assert "O'NEIL" in stdout and "OTHER" not in stdout


def test_ad_hoc_sql_can_join_input_tables(spark, inputs, capsys):
    inputs.add("viewers", [(1, "watcher"), (2, "other")])
    inputs.add("view_logs", [(7, 5, 1, "2025-01-01")])
    sql = "SELECT username FROM viewers JOIN view_logs USING (user_id)"
    main(
        [
            "viewer_sql_report",
            inputs.path,
            "--sql",
            sql,
            "--tables",
            "viewers",
            "view_logs",
        ]
    )
    stdout = capsys.readouterr().out
    assert "watcher" in stdout and "other" not in stdout


def test_saved_result_persists_after_temp_file_cleanup(spark, inputs, out):
    inputs.add("user_logs", [(8, 1, None, "2025-01-01"), (9, 1, None, "2025-01-02")])
    main(["sorted_activity_log", inputs.path, "--save", str(out)])
    assert collect_sorted_rows(spark.read.parquet(str(out)), "place", "log_id") == [
        (1, 9),
        (2, 8),
    ]
