"""Tests that streaming jobs stay correct across micro-batching, restarts and redelivery."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tallymill.jobs import all_jobs
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming.arrivals import stream_bar_upsert, stream_file_manifest
from tallymill.streaming.totals import STATE_PARTITIONS, stream_hourly_activity
from tallymill.streaming.viewings import stream_view_merge
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, odd_dir, out, monkeypatch, name
):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise SimulatedCrash("stopped before the commit")

        return original_foreach_batch(writer, write_and_crash)

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="before the commit"
    ):
        patched.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
        STREAMING_JOBS[name](spark, odd_dir, out_dir=out, files_per_batch=1)
    assert_matches_reference_sql(
        STREAMING_JOBS[name](spark, odd_dir, out_dir=out, files_per_batch=1),
        name,
        odd_dir,
    )


def test_restart_reads_only_new_files_and_counts_late_events(
    spark, configure, inputs, out
):
    configure("spark.sql.shuffle.partitions", "100")
    inputs.add(
        "user_logs", [(1, 1, None, "2025-01-01 10:59:59"), (2, 1, "view", "2025-12-31")]
    )
    stream_hourly_activity(spark, inputs.path, out_dir=out)
    late_file = inputs.add("user_logs", [(3, 1, None, "2025-01-01 10:00:00")])
    os.utime(late_file, (0, 86_400))
    for _ in range(2):
        counts_df = stream_hourly_activity(spark, inputs.path, out_dir=out)
        assert collect_sorted_rows(counts_df, "action_name", "event_count") == [
            ("view", 1),
            (None, 2),
        ]
    assert (
        len(list(out.glob("checkpoints/hourly_activity/state/0/[0-9]*")))
        == STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "100"


def test_processing_time_trigger_keeps_ingesting_new_files(spark, inputs, out):
    def add_file_or_signal_crash(table, _):
        if table.exists():
            return True
        inputs.add("landed_files", [(1, "a.csv", "2025-12-08", "")])
        return False

    with stopping_at(StoredTable, "insert_new", add_file_or_signal_crash):
        stream_file_manifest(spark, inputs.path, out_dir=out, every="100 milliseconds")
    assert not spark.streams.active


def test_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_logs"):
        stream_hourly_activity(spark, str(tmp_path))


def test_manifests_are_written_as_json_partitioned_by_day(spark, inputs, out):
    for _ in range(2):
        inputs.add(
            "landed_files", [(1, "misc/a.csv", "2025-12-08 10:00", 'a,b\n"1\n1",2\n\n')]
        )
        stream_file_manifest(spark, inputs.path, out_dir=out)
    (path,) = list_data_files(
        out / "processed/manifests.json/year=2025/month=12/day=8", ".json"
    )
    assert json.loads(path.read_text()) == {
        "arrival_id": 1,
        "original_file": "misc/a.csv",
        "processed_time": "2025-12-08T10:00:00.000000",
        "row_count": 2,
        "column_count": 2,
        "status": "success",
        "manifest_key": "processed/2025/12/08/a.csv.json",
    }


def test_file_load_is_all_or_nothing_and_logged_after_upsert(spark, inputs, out):
    # Synthetic files; the last record of the second is deliberately malformed.
    header = "Symbol,Date,Open,High,Low,Close,Volume\n"
    bodies = {
        1: "good,2025-12-01,1,1,1,1,1",
        2: "bad,2025-12-01,1,1,1,1,1\nbad,2025-12-02,x",
    }
    inputs.add(
        "landed_files",
        [(n, "bars/a.csv", "2025-12-08", header + bodies[n]) for n in bodies],
    )
    load_log_path = out / "tables/bar_load_log.parquet"
    with stopping_at(StoredTable, "upsert"):
        stream_bar_upsert(spark, inputs.path, out_dir=out)
    assert not load_log_path.exists()

    assert collect_sorted_rows(
        stream_bar_upsert(spark, inputs.path, out_dir=out), "symbol"
    ) == [("good",)]
    assert collect_sorted_rows(
        spark.read.parquet(str(load_log_path)), "arrival_id", "row_count"
    ) == [(1, 1)]
    rejected_df = spark.read.parquet(str(out / "rejects/streamed_bar_files"))
    assert collect_sorted_rows(rejected_df, "arrival_id", "first_bad_record") == [
        (2, 2)
    ]


def test_null_view_ids_are_rejected_in_every_batch(spark, inputs, out):
    for update_id in (1, 2):
        inputs.add("view_updates", [(update_id, 1, None)])
        assert stream_view_merge(spark, inputs.path, out_dir=out).isEmpty()
    rejected_df = spark.read.parquet(str(out / "rejects/streamed_viewings"))
    assert collect_sorted_rows(rejected_df, "update_id") == [(1,), (2,)]
