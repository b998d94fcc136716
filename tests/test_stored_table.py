"""Tests for StoredTable writes, partition rewrites and crash recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.jobs import all_jobs
from tallymill.operators.merge import upsert_columns
from tallymill.sources import stored_table
from tallymill.sources.change_folders import ChangeLog
from tallymill.sources.schema import TableSpec, by_day, by_month
from tallymill.sources.stored_table import StoredTable
from tests.support import (
    InputFolder,
    SimulatedCrash,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    stopping_at,
)

SPEC = TableSpec(
    "things", {"id": "bigint", "day": "date", "v": "string"}, ("id",), by_month("day")
)
DEFERRED_MERGE_SPEC = replace(SPEC, defers_merges=True)
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
EXISTING_ROWS = [(1, JAN, "old"), (2, FEB, "old"), (3, FEB, "old"), (4, None, "old")]


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SPEC.ddl)


@pytest.fixture(params=["small", "broadcast", "shuffled"])
def table(request, spark, configure, things, out):
    if request.param == "broadcast":
        # Large enough to broadcast a few keys, but smaller than any Parquet file.
        configure("spark.sql.autoBroadcastJoinThreshold", "300")
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
    target_table = StoredTable(spark, SPEC, str(out), starts_as=things(*EXISTING_ROWS))
    target_table.create_if_absent()
    return target_table


def test_first_upsert_also_writes_initial_rows(spark, things, out):
    table = StoredTable(spark, SPEC, str(out), starts_as=things(*EXISTING_ROWS))
    assert not table.exists() and collect_sorted_rows(table.read()) == EXISTING_ROWS
    table.upsert(things((1, JAN, "new")))
    assert collect_sorted_rows(spark.read.parquet(str(out)), *SPEC.columns) == [
        (1, JAN, "new"),
        *EXISTING_ROWS[1:],
    ]


def test_upsert_rewrites_only_affected_partitions(table, things, out):
    jan_files = list_data_files(out / "day_month=202501", ".parquet")
    table.upsert(things((2, FEB, "new"), (5, MAR, "new")))
    assert collect_sorted_rows(table.read()) == [
        EXISTING_ROWS[0],
        (2, FEB, "new"),
        *EXISTING_ROWS[2:],
        (5, MAR, "new"),
    ]
    assert list_data_files(out / "day_month=202501", ".parquet") == jan_files
    assert not list((out / "_staging").iterdir())


def test_upsert_moves_rows_even_if_old_partition_becomes_empty(table, things):
    table.upsert(things((1, MAR, "moved"), (4, MAR, "moved")))
    assert collect_sorted_rows(table.read()) == [
        (1, MAR, "moved"),
        *EXISTING_ROWS[1:3],
        (4, MAR, "moved"),
    ]
    table.upsert(things((1, JAN, "back")))
    assert collect_sorted_rows(table.read()) == [
        (1, JAN, "back"),
        *EXISTING_ROWS[1:3],
        (4, MAR, "moved"),
    ]


def test_crash_before_staging_leaves_table_unchanged(table, things):
    with stopping_at(DataFrameWriter, "save"):
        table.upsert(things((2, FEB, "new")))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_recovers_all_rows_after_crash_drops_partition(
    spark, table, things, out, monkeypatch
):
    original_save = DataFrameWriter.save

    def drop_partition_and_crash(writer, path, *args, **options):
        if path == str(out):
            shutil.rmtree(out / "day_month=202502")
            (out / "_SUCCESS").unlink()
            raise SimulatedCrash
        original_save(writer, path, *args, **options)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(DataFrameWriter, "save", drop_partition_and_crash)
        table.upsert(things((1, FEB, "new")))

    reopened_table = StoredTable(spark, SPEC, str(out))
    paths_after_crash = set(out.rglob("*"))
    with pytest.raises(RuntimeError, match="middle of a merge"):
        reopened_table.read()
    assert set(out.rglob("*")) == paths_after_crash
    reopened_table.recover()
    assert collect_sorted_rows(reopened_table.read()) == [
        (1, FEB, "new"),
        *EXISTING_ROWS[1:],
    ]


def test_deferred_merges_preserve_base_files_until_compaction(
    spark, table, things, out
):
    table = StoredTable(spark, DEFERRED_MERGE_SPEC, str(out))
    files_before = list_data_files(out, ".parquet")
    table.upsert(things((1, MAR, "moved"), (2, FEB, "new")))
    table.upsert(things((2, JAN, "newer"), (5, None, "new")))
    expected = [
        (1, MAR, "moved"),
        (2, JAN, "newer"),
        *EXISTING_ROWS[2:],
        (5, None, "new"),
    ]
    assert collect_sorted_rows(table.read()) == expected and collect_sorted_rows(
        table.read((JAN, JAN))
    ) == [expected[1]]
    assert list_data_files(out, ".parquet") == files_before

    with stopping_at(ChangeLog, "mark_compacted"):
        table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert [table.compact(), table.compact()] == [2, 0]
    assert collect_sorted_rows(spark.read.parquet(str(out)), *SPEC.columns) == expected
    assert "Join" not in get_physical_plan(table.read())


@pytest.mark.parametrize(("share", "is_compacted"), [(0.1, True), (100, False)])
def test_upsert_limits_change_log_batch_count(
    spark, things, out, monkeypatch, share, is_compacted
):
    monkeypatch.setattr(stored_table, "MOST_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(stored_table, "LARGEST_DEFERRED_SHARE", share)
    table = StoredTable(
        spark, DEFERRED_MERGE_SPEC, str(out), starts_as=things(*EXISTING_ROWS)
    )
    table.create_if_absent()
    files_before = list_data_files(out, ".parquet")
    expected = {row[0]: row for row in EXISTING_ROWS}
    for batch in range(7):
        expected[batch % 5] = (batch % 5, MAR, f"batch {batch}")
        table.upsert(things(expected[batch % 5]))
        assert len(ChangeLog(spark, DEFERRED_MERGE_SPEC, str(out)).batches()) < 3
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert (list_data_files(out, ".parquet") != files_before) == is_compacted


def test_uncommitted_change_batch_is_ignored(spark, things, out):
    table = StoredTable(
        spark, DEFERRED_MERGE_SPEC, str(out), starts_as=things(*EXISTING_ROWS)
    )
    table.create_if_absent()
    table.upsert(things((1, JAN, "half written")))
    (out / "_changes/1/_SUCCESS").unlink()
    table.upsert(things((5, JAN, "new")))
    table.insert_new(things((5, FEB, "ignored")))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, (5, JAN, "new")]


def test_insert_new_skips_existing_keys_and_preserves_files(table, things, out):
    files_before = set(list_data_files(out, ".parquet"))
    for _ in range(2):
        table.insert_new(things((1, MAR, "ignored"), (5, FEB, "new")))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, (5, FEB, "new")]
    assert files_before < set(list_data_files(out, ".parquet"))


@pytest.mark.parametrize("table", ["small"], indirect=True)
def test_repeated_small_inserts_trigger_compaction(table, things, out, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_SMALL_FILES", 3)
    new_rows = [(n, FEB, "new") for n in range(10, 15)]
    file_counts = []
    for row in new_rows:
        table.insert_new(things(row))
        file_counts.append(len(list_data_files(out / "day_month=202502", ".parquet")))
    assert file_counts == [2, 3, 4, 2, 3]
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS + new_rows


def test_append_does_not_commit_temp_files_from_failed_write(table, things, out):
    stale_temp_dir = (
        out / "_temporary" / "0" / "task_1_0001_m_000000" / "day_month=202503"
    )
    shutil.copytree(out / "day_month=202501", stale_temp_dir)
    table.append(things((5, FEB, "new")))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, (5, FEB, "new")]


def test_replace_partition_with_empty_dataframe_deletes_rows(table, things):
    table.replace_partition(FEB, things())
    assert collect_sorted_rows(table.read()) == [EXISTING_ROWS[0], EXISTING_ROWS[3]]


def test_repeated_upserts_do_not_accumulate_small_files(table, things, out):
    for n in range(10, 17):
        table.upsert(things((n, FEB, "new")))
    assert table.read().count() == len(EXISTING_ROWS) + 7
    assert len(list_data_files(out / "day_month=202502", ".parquet")) <= 5


@pytest.mark.parametrize("table", ["broadcast"], indirect=True)
def test_small_upsert_does_not_shuffle_existing_rows(table, things, monkeypatch):
    plans = []
    monkeypatch.setattr(
        table, "_rewrite", lambda df, _: plans.append(get_physical_plan(df))
    )
    table.upsert(things((2, FEB, "new")))
    plan_above_scan, scan_match, _ = plans[0].partition("FileScan")
    assert (
        scan_match
        and "BroadcastHashJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )


def test_upsert_differences_skips_unchanged_partitions(table, things, out):
    def list_files_outside_february():
        return [
            path
            for path in list_data_files(out, ".parquet")
            if "202502" not in path.parent.name
        ]

    files_before = list_files_outside_february()
    table.upsert_differences(
        things(EXISTING_ROWS[0], (2, FEB, None), *EXISTING_ROWS[2:])
    )
    assert collect_sorted_rows(table.read()) == [
        EXISTING_ROWS[0],
        (2, FEB, None),
        *EXISTING_ROWS[2:],
    ]
    assert list_files_outside_february() == files_before

    files_before = list_data_files(out, ".parquet")
    table.upsert_differences(
        things((1, MAR, "old"), (2, MAR, None)),
        lambda target_df, updates_df: upsert_columns(
            target_df, updates_df, ["id"], ["v"]
        ),
    )
    assert list_data_files(out, ".parquet") == files_before


@pytest.mark.parametrize("layout", [by_month, by_day])
def test_date_range_read_prunes_partitions(spark, out, layout):
    spec = TableSpec("dues", {"id": "bigint", "due": "date"}, ("id",), layout("due"))
    table = StoredTable(spark, spec, str(out))
    table.replace(
        spark.createDataFrame([(0, date(2024, 11, 30)), (1, MAR), (2, None)], spec.ddl)
    )
    for path in list_data_files(out, ".parquet"):
        path.write_text("Made unreadable for the test.")
    rows_in_range = [(3, date(2024, 12, 31)), (4, JAN), (5, FEB)]
    table.append(
        spark.createDataFrame([*rows_in_range, (6, date(2025, 2, 2))], spec.ddl)
    )
    assert collect_sorted_rows(table.read((date(2024, 12, 31), FEB))) == rows_in_range
    assert collect_sorted_rows(table.read((JAN, JAN))) == [rows_in_range[1]]


def test_partition_column_cannot_shadow_data_column():
    with pytest.raises(ValueError, match="would hide"):
        replace(SPEC, partitioning=by_day("day"))


@pytest.mark.parametrize(
    "name", ["user_log_lookup_layout", "price_bar_upsert", "warehouse_reload"]
)
def test_job_refuses_to_overwrite_its_input(spark, tmp_path, name):
    out = tmp_path / "a 폴더+%41"
    inputs = InputFolder(out / "tables")
    inputs.add("view_logs", [(1, 1, 1, "2025-01-01")]).with_name("_SUCCESS").touch()
    files_before = list_data_files(out / "tables", ".parquet")
    with pytest.raises(ValueError, match="its own rows"):
        all_jobs()[name](spark, inputs.path, out_dir=out)
    assert list_data_files(out / "tables", ".parquet") == files_before


def test_upsert_rejects_table_with_mismatched_partitioning(spark, things, out):
    things(*EXISTING_ROWS).write.parquet(str(out))
    with pytest.raises(ValueError, match="not partitioned by day_month"):
        StoredTable(spark, SPEC, str(out)).upsert(things((1, JAN, "new")))
    assert collect_sorted_rows(spark.read.parquet(str(out))) == EXISTING_ROWS
