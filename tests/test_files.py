"""Tests for the file storage jobs and the football exports."""

from __future__ import annotations

from datetime import date

import pytest

from tallymill.plans.files.store import (
    csv_strip_bom,
    dated_folder_landing,
    file_inventory,
)
from tallymill.plans.football.feeds import (
    football_fixtures_export,
    football_standings_export,
)
from tallymill.sources.inputs import LANDED_FILES, read_table
from tallymill.sources.landed import get_latest_files
from tallymill.sources.objects import write_objects
from tests.support import (
    BOM,
    get_physical_plan,
    read_csv_export,
    read_report,
    response,
    collect_sorted_rows,
)


def read_file_contents(root):
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_deduplicates_to_latest_arrival_per_path(spark, configure, inputs, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    duplicates = [(2, "twice", "2025-12-01", "b"), (3, "late", "2025-12-02", "c")]
    inputs.add("landed_files", [(1, "once", "2025-12-01", "a"), *duplicates])
    inputs.add("landed_files", [(4, "late", "2025-12-01", "old"), *duplicates])
    inputs.add(
        "landed_files",
        [(6, "tied", "2025-12-01", "d"), (5, "tied", "2025-12-01", "old")],
    )
    latest_df = get_latest_files(read_table(spark, inputs.path, LANDED_FILES))
    assert collect_sorted_rows(latest_df, "arrival_id", "csv_text") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (6, "d"),
    ]


def test_single_arrival_files_are_written_without_shuffle(spark, inputs, out):
    inputs.add(
        "landed_files", [(n, key, "2025-12-01", "text") for n, key in enumerate("aab")]
    )
    latest_df = get_latest_files(read_table(spark, inputs.path, LANDED_FILES))
    plan = get_physical_plan(
        write_objects(latest_df, str(out), "object_key", "csv_text")
    )
    plan_above_scan, scan_node, _ = plan.partition("FileScan")
    assert (
        scan_node
        and "LeftAnti" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )


def test_strip_bom_removes_only_one_leading_bom(spark, inputs, out):
    expected = {
        "a/한 글.csv": ' a,"b"\r\n\r\n1,2',
        "empty.csv": "",
        "twice.csv": f"{BOM}x",
    }
    inputs.add(
        "landed_files", [(0, "empty.csv", "2025-12-01", "an earlier, longer version")]
    )
    csv_strip_bom(spark, inputs.path, out_dir=out)
    arrivals = [
        (n, key, "2025-12-02", BOM + expected[key]) for n, key in enumerate(expected, 1)
    ]
    inputs.add("landed_files", arrivals)
    csv_strip_bom(spark, inputs.path, out_dir=out)
    assert read_file_contents(out / "files/clean") == expected
    assert read_report(out, "csv_strip_bom") == {
        "files": 3,
        "marks_removed": 3,
        "marks_left": 1,
    }


def test_landing_new_day_does_not_rewrite_earlier_folder(spark, inputs, out):
    inputs.add("landed_files", [(1, "bars/a.csv", "2025-12-08 09:00", "a")])
    inputs.add("landed_files", [(2, "bars/a.csv", "2025-12-08 10:00", BOM)])
    dated_folder_landing(spark, inputs.path, out_dir=out)
    landed_path = out / "files/raw/2025/12/08_월/bars/a.csv"
    mtime_before = landed_path.stat().st_mtime_ns

    inputs.add("landed_files", [(3, "bars/a.csv", "2025-12-09", "")])
    next_day_df = dated_folder_landing(
        spark, inputs.path, out_dir=out, days=[date(2025, 12, 9)]
    )
    assert collect_sorted_rows(next_day_df, "arrival_id") == [(3,)]
    dated_folder_landing(spark, inputs.path, out_dir=out)
    assert read_file_contents(out / "files/raw/2025/12") == {
        "08_월/bars/a.csv": BOM,
        "09_화/bars/a.csv": "",
    }
    assert landed_path.stat().st_mtime_ns == mtime_before


def test_valid_keys_resolve_to_files_and_invalid_keys_stay_in_dated_folder(
    spark, inputs, out
):
    valid_keys = [
        "misc/v1.2/a.csv",
        "misc/README",
        "50% off.csv",
        "..a",
        "long/" * 300 + "a.csv",
    ]
    invalid_keys = [
        "../../../../../../a.csv",
        "misc",
        "n" * 300,
        "long/" * 900 + "a.csv",
    ]
    arrivals = [
        (n, key, "2025-12-08", key) for n, key in enumerate(valid_keys + invalid_keys)
    ]
    inputs.add("landed_files", arrivals)
    for _ in range(2):
        landed_rows = collect_sorted_rows(
            dated_folder_landing(spark, inputs.path, out_dir=out),
            "arrival_id",
            "landing_key",
        )
        assert [
            (out / "files" / key).read_text()
            for _, key in landed_rows[: len(valid_keys)]
        ] == valid_keys
        folder_contents = read_file_contents(out / "files/raw/2025/12/08_월")
        assert sorted(folder_contents.values()) == sorted(valid_keys + invalid_keys)
    report_rows = collect_sorted_rows(
        spark.read.parquet(str(out / "reports/filed_arrivals")),
        "arrival_id",
        "stored_path",
    )
    assert [
        (out / "files" / path).read_text() for _, path in report_rows
    ] == valid_keys + invalid_keys


def test_existing_file_keeps_its_path_on_directory_name_conflict(spark, inputs, out):
    for arrival_id, key in enumerate(["a", "a/b"]):
        inputs.add("landed_files", [(arrival_id, key, "2025-12-08", key)])
        csv_strip_bom(spark, inputs.path, out_dir=out)
    contents = read_file_contents(out / "files/clean")
    assert contents["a"] == "a" and sorted(contents.values()) == ["a", "a/b"]


def test_inventory_reports_file_count_under_prefix(spark, inputs, out):
    keys = ["b_rs/a", "b_rs/a", "bars/a", "B_RS/a"]
    inputs.add(
        "landed_files", [(n, key, "2025-12-01", "") for n, key in enumerate(keys)]
    )
    file_inventory(spark, inputs.path, out_dir=out, prefix="b_rs/")
    expected = {"files": 3, "prefix": "b_rs/", "files_under_prefix": 1}
    assert read_report(out, "file_inventory") == expected


def test_fixtures_export_filters_by_league_and_uses_run_date_in_path(
    spark, inputs, out
):
    match = {"dateEvent": "2025-11-24", "strHomeTeam": "North, FC", "strAwayTeam": None}
    events = [{**match, "strLeague": "Second"}, {**match, "strLeague": "First"}]
    inputs.add("api_responses", [response(1, "fixtures", {"events": events})])
    football_fixtures_export(
        spark, inputs.path, out_dir=out, run_date=date(2025, 11, 24), leagues=["First"]
    )
    header, records = read_csv_export(out / "exports/fixtures_20251124")
    assert header[0] == f"{BOM}response_id"
    assert records == [["1", "2", "2025-11-24", "", "North, FC", "", "", "First"]]


def test_standings_export_preserves_source_values(spark, inputs, out):
    standing = {
        "strTeam": "North",
        "intGoalsFor": "3",
        "intGoalsAgainst": 1,
        "intGoalDifference": "-9",
    }
    inputs.add(
        "api_responses", [response(1, "standings", {"table": [standing]}, league_id=4)]
    )
    football_standings_export(
        spark, inputs.path, out_dir=out, run_date=date(2025, 1, 2)
    )
    header, (record,) = read_csv_export(out / "exports/standings_20250102")
    assert header[0] == f"{BOM}response_id" and record[-3:] == ["3", "1", "-9"]
