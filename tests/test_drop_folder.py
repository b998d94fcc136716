"""Tests for CSV record parsing, profiling and drop folder ingestion. Malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import os
from datetime import datetime, timezone
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size

from tallymill.expected import expected_sql
from tallymill.plans.files.profiles import profile_csv_folder
from tallymill.plans.prices.bars import STORED_BARS, read_bars
from tallymill.session import get_shuffle_partitions
from tallymill.sources.csv_records import read_records, scan_lines
from tallymill.sources.inputs import DAILY_BARS, LANDED_FILES, read_table
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace
from tallymill.streaming import folder_stream
from tallymill.streaming.arrivals import LOAD_LOG, MANIFESTS
from tallymill.streaming.drop_folder import (
    WATCHED_FILES,
    FolderIngest,
    watch_drop_folder,
)
from tallymill.streaming.folder_stream import FolderStream
from tallymill.streaming.runner import LISTING_PARALLELISM_KEY
from tests.support import (
    BOM,
    assert_matches_reference_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stopping_at,
)

HEADER = "Symbol,Date,Open,High,Low,Close,Volume\n"


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop [1] 50%"
    folder.mkdir()
    return folder


def write_landed_file(folder, name, content, day=1):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(
        path, (0, datetime(2025, 12, day, 23, 30, tzinfo=timezone.utc).timestamp())
    )


def bars(**close_prices):
    return HEADER + "".join(
        f"{symbol},2025-12-01,,,,{close}\n" for symbol, close in close_prices.items()
    )


@pytest.mark.parametrize("block_bytes", [37, 10**6])
def test_profiles_match_python_csv_reader_for_any_split_size(
    spark, configure, drop, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.files.maxPartitionNum", "8")
    rng, expected = Random(5), []
    tokens = [
        "a",
        "é ",
        ",",
        ",",
        '"',
        ',"',
        '",',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
    ]
    for n in range(30):
        text = "".join(rng.choices(tokens, k=n * n // 3))
        write_landed_file(drop, f"{n:02}.csv", rng.choice(["", BOM]) * bool(n) + text)
        rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        header, *records = list(filter(None, rows)) or [[]]
        expected.append(
            (f"{n:02}.csv", len(rows) - 1, len(rows[0]), len(header), len(records))
        )
    profiles_df = profile_csv_folder(spark, str(drop))
    assert (
        collect_sorted_rows(profiles_df.withColumn("header", size("header")))
        == expected
    )


@pytest.mark.parametrize("memo", ["plain", '"two\r\nlines, ""quoted""\n\nand more"'])
def test_large_file_preserves_record_order_across_partitions(
    spark, configure, tmp_path, memo
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = [f"{n},{memo}" for n in range(10_000)]
    write_landed_file(tmp_path, "large.csv", "\r\n".join(expected))
    records_df = read_records(scan_lines(spark, str(tmp_path / "large.csv")))
    rows = collect_sorted_rows(
        records_df.selectExpr("position", "record", "spark_partition_id()")
    )
    assert [record for _, record, _ in rows] == expected
    assert len({partition_id for *_, partition_id in rows}) >= 4
    assert ("Exchange" in get_physical_plan(records_df)) == (memo != "plain")


def test_tracks_bar_lineage_and_ingests_only_new_files_on_restart(
    spark, drop, inputs, out
):
    def run_watcher():
        lineage_df = watch_drop_folder(
            spark, str(drop), out_dir=out, history_dir=inputs.path
        )
        return {key: rest for _, key, *rest in lineage_df.collect()}

    inputs.add("daily_bars", [("old", "2025-12-01", 1, 1, 1, 1, 1, 0.5)])
    write_landed_file(drop, "bars/새 {a,b}+%41*.CSV", BOM + bars(old=2, new=2), day=5)
    write_landed_file(drop, "bars/bad.csv", bars(old=9, other="9x"), day=9)
    write_landed_file(drop, "bars/empty.csv", "")
    write_landed_file(drop, "bars/at 10:30.csv", bars(old=9), day=9)
    write_landed_file(drop, "misc/latin.csv", b"caf\xe9\n\n1\n")
    for ignored_file in ("bars/_partial.csv", "bars/readme.txt"):
        write_landed_file(drop, ignored_file, bars(old=9), day=9)
    expected = {
        "bars/새 {a,b}+%41*.CSV": ["loaded", 2, 1, 1],
        "bars/bad.csv": ["failed", 2, 0, 0],
        "bars/empty.csv": ["failed", 0, 0, 0],
        "bars/at 10:30.csv": ["failed", 0, 0, 0],
        "misc/latin.csv": ["profiled", 1, 0, 0],
    }
    assert run_watcher() == expected

    write_landed_file(drop, "bars/bad.csv", bars(old=9), day=9)
    write_landed_file(drop, "bars/late.csv", bars(old=3, third=3), day=4)
    write_landed_file(
        drop, "bars/newer.csv", bars(new=4) + "new,2025-12-01,,,,5", day=6
    )
    assert run_watcher() == expected | {
        "bars/새 {a,b}+%41*.CSV": ["loaded", 2, 0, 1],
        "bars/late.csv": ["loaded", 2, 1, 0],
        "bars/newer.csv": ["loaded", 2, 1, 0],
    }
    bars_df, files_df = map(Workspace(spark, out).stored, (STORED_BARS, WATCHED_FILES))
    assert collect_sorted_rows(bars_df, "symbol", "close_price", "change_rate") == [
        ("new", 5, None),
        ("old", 2, 0.5),
        ("third", 3, None),
    ]
    assert collect_sorted_rows(
        files_df.filter("file = 'bars/bad.csv'"), "landed_at", "bad_record"
    ) == [(datetime(2025, 12, 9, 23, 30), "other,2025-12-01,,,,9x")]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_files_match_reference_sql_after_interrupted_runs(
    spark, odd_dir, drop, out
):
    for notice in pq.read_table(f"{odd_dir}/landed_files.parquet").to_pylist():
        write_landed_file(
            drop,
            f"{notice['arrival_id']}.csv",
            notice["csv_text"],
            notice["arrival_id"] % 7 + 1,
        )
    notices_df = read_table(spark, odd_dir, LANDED_FILES).selectExpr(
        "*", "arrival_id || '.csv' file"
    )
    stream = FolderStream(
        spark, str(drop), files_per_batch=60, notices=notices_df.distinct()
    )
    workspace = Workspace(spark, out)

    def run_ingest():
        FolderIngest(workspace, stream, read_bars(spark, odd_dir)).run()

    with stopping_at(StoredTable, "upsert"):
        run_ingest()
    assert workspace.stored(LOAD_LOG) is None
    with stopping_at(
        StoredTable, "insert_new", lambda table, _: table.spec is WATCHED_FILES
    ):
        run_ingest()
    run_ingest()

    assert_matches_reference_sql(
        workspace.stored(MANIFESTS, area="processed"), "stream_file_manifest", odd_dir
    )
    assert_matches_reference_sql(
        workspace.stored(DAILY_BARS), "stream_bar_upsert", odd_dir
    )
    expected_loads = run_sql(expected_sql("stream_audit_log"), odd_dir).filter(
        "status = 'success'"
    )
    assert collect_sorted_rows(workspace.stored(LOAD_LOG)) == sorted(
        expected_loads.fetchall()
    )


def test_each_file_appears_in_exactly_one_batch_even_if_empty_or_deleted(
    spark, drop, out
):
    def capture_batch(batch_df, _):
        batches.append(collect_sorted_rows(batch_df, "file", "size", "is_readable"))
        (drop / "11.csv").unlink(missing_ok=True)

    batches = []
    for n in range(12):
        write_landed_file(drop, f"{n}.csv", "x" * (n % 3), day=n + 1)
    FolderStream(spark, str(drop), files_per_batch=1).run(str(out), capture_batch)
    assert batches == [
        *([(f"{n}.csv", n % 3, True)] for n in range(11)),
        [("11.csv", 0, False)],
    ]


def test_batch_task_count_is_bounded_for_many_small_files(spark, drop, out):
    def count_records(batch_df, _):
        captured["records"] = stream.records_of(batch_df).count()
        captured["group"] = spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    for n in range(400):
        write_landed_file(drop, f"{n}.csv", bars(only=n))
    stream = FolderStream(spark, str(drop))
    captured = {}
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    stream.run(str(out), count_records)

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(captured["group"]))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert captured["records"] == 800
    assert max(stage.numTasks for stage in stages) <= get_shuffle_partitions(spark)
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism


def test_small_files_are_read_once_and_match_batch_scan(
    spark, monkeypatch, tmp_path, out
):
    def collect_ordered_records(records_df):
        rows = collect_sorted_rows(
            records_df.select(stream.name_of("path"), "position", "record")
        )
        return [(name, record) for name, _, record in rows]

    def delete_files_and_capture_records(batch_df, _):
        for path in folder.glob("small*"):
            path.unlink()
        captured.append(collect_ordered_records(stream.records_of(batch_df)))
        captured.append(
            collect_ordered_records(
                stream.records_of(batch_df.filter("file = 'small4.csv'"))
            )
        )

    monkeypatch.setattr(folder_stream, "SMALL_FILE_BYTES", 1_000, raising=False)
    folder = tmp_path / "drop"
    rng = Random(3)
    captured = []
    tokens = [
        b"a",
        b",",
        b'"',
        b"\n",
        b"\r\n",
        b"\r",
        b"\xe9",
        b"\xe2\x82",
        BOM.encode(),
    ]
    contents = ["", BOM, "\n", BOM + "\n", "a\n\n", BOM * 2, "a\r"]
    contents += [b"".join(rng.choices(tokens, k=n)) for n in range(80)]
    for n, content in enumerate(contents):
        write_landed_file(folder, f"small{n}.csv", content)
    write_landed_file(folder, "large.csv", 'a,"b\nc"\n' * 200)
    write_landed_file(folder, "packed.csv.gz", gzip.compress(b"a\nb"))
    stream = FolderStream(spark, str(folder), "*")
    expected = collect_ordered_records(read_records(scan_lines(spark, str(folder))))
    stream.run(str(out), delete_files_and_capture_records)
    assert captured == [expected, [("small4.csv", "a"), ("small4.csv", "")]]


def test_small_file_backlog_is_processed_in_one_batch(spark, tmp_path, out):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for n in range(10_001):
        (drop_dir / f"{n}.csv").write_text("a")
    batch_sizes = []
    FolderStream(spark, str(drop_dir)).run(
        str(out), lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [10_001]
