"""Tests for CSV I/O, landed files, API response parsing, object writes and scratch space."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tallymill.functions.json_values import has_value, json_typed, truncate_json_depth
from tallymill.sources import landed, scratch
from tallymill.sources.csv_files import read_csv, read_export, write_csv
from tallymill.sources.inputs import API_RESPONSES, LANDED_FILES, read_table
from tallymill.sources.landed import CsvColumn
from tallymill.sources.objects import write_objects
from tallymill.sources.responses import Feed, read_entries
from tallymill.sources.scratch import Snapshot, scratch_space, get_shared_folder
from tests.odd_tables import TEXTS
from tests.support import (
    BOM,
    list_data_files,
    read_csv_export,
    response,
    collect_sorted_rows,
)

EDGE_CASE_STRINGS = [
    *TEXTS,
    '"',
    '""',
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "\t",
    "null",
    "x" * 100_000,
]


@pytest.mark.parametrize("bom", [False, True])
def test_csv_round_trip_preserves_strings(spark, out, bom):
    rows = [(text, n) for n, text in enumerate([None, *EDGE_CASE_STRINGS])]
    df = spark.createDataFrame(rows, "text string, n int")
    write_csv(df, str(out), bom=bom)
    assert collect_sorted_rows(
        read_export(spark, str(out), df.schema)
    ) == collect_sorted_rows(df)
    assert read_csv_export(out) == (
        [BOM * bom + "text", "n"],
        sorted([text or "", str(n)] for text, n in rows),
    )


def test_csv_export_serializes_each_data_type(spark, out):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    values = (None, "", True, False, Decimal("7.0"), date(2025, 1, 2), timestamp)
    schema = "a string, b string, c boolean, d boolean, e decimal(3,1), f date, g timestamp_ntz"
    df = spark.createDataFrame([(*values, math.nan)], f"{schema}, h double").coalesce(1)
    write_csv(df, str(out))
    (path,) = list_data_files(out, ".csv")
    assert (
        path.read_text().splitlines()[1]
        == ',"",t,f,7.0,2025-01-02,2025-03-09 02:30:00.000001,'
    )
    assert collect_sorted_rows(read_export(spark, str(out), df.schema)) == [
        (*values, None)
    ]


def test_read_csv_infers_types_only_without_schema(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text(f"{BOM}Date,Symbol\n2025-01-02,007\n", encoding="utf-8")
    assert read_csv(spark, str(path)).dtypes == [("Date", "date"), ("Symbol", "int")]
    explicit_schema_df = read_csv(spark, str(path), "Date date, Symbol string")
    assert collect_sorted_rows(explicit_schema_df) == [(date(2025, 1, 2), "007")]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), "Symbol string, Date string").collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"))


@pytest.mark.usefixtures("as_if_large")
def test_large_landed_file_is_deduplicated_and_parsed_in_order_across_partitions(
    spark, inputs
):
    record_count = 10 * landed.RECORDS_PER_CHUNK + 1
    csv_text = "n\n" + "\n".join(map(str, range(1, record_count + 1)))
    inputs.add("landed_files", [(1, "big.csv", "2025-12-01", csv_text)] * 3)
    files_df = read_table(spark, inputs.path, LANDED_FILES)
    parsed_df = landed.parse_records(files_df, [CsvColumn("n", "n", "int")])
    assert collect_sorted_rows(parsed_df, "record_no", "n") == [
        (n, n) for n in range(1, record_count + 1)
    ]
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 1


def read_feed_entries(spark, inputs, *bodies):
    inputs.add(
        "api_responses",
        [response(n, "things", body) for n, body in enumerate(bodies, 1)],
    )
    responses_df = read_table(spark, inputs.path, API_RESPONSES)
    return read_entries(responses_df, Feed("things", "list", ("id",)))


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(
    spark, configure, inputs, allowed
):
    configure("spark.sql.variant.allowDuplicateKeys", allowed)
    entries_df = read_feed_entries(
        spark, inputs, '{"list": [{"id": 1, "id": 2}, {"id": null}, {}]}'
    )
    ids_df = entries_df.selectExpr("entry_no", "to_json(entry.id)")
    assert collect_sorted_rows(ids_df) == [(1, "2"), (2, "null"), (3, None)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == allowed


def test_parses_response_with_very_long_string_or_number(spark, inputs):
    body = {"list": [{"id": "x" * 21_000_000}, {"id": "short"}], "number": 10**2_000}
    assert collect_sorted_rows(
        read_feed_entries(spark, inputs, body).selectExpr("length(string(entry.id))")
    ) == [
        (5,),
        (21_000_000,),
    ]


@pytest.mark.parametrize("depth", [1_001, 5_000, 200_000])
def test_parses_response_with_deeply_nested_undeclared_fields(spark, inputs, depth):
    nested = "[" * depth + "]" * depth
    body = f'{{"list": [{{"more": {nested}, "id": 1}}], "other": {nested}}}'
    assert collect_sorted_rows(
        read_feed_entries(spark, inputs, {}, body).selectExpr("int(entry.id)")
    ) == [(1,)]


@pytest.mark.parametrize("depth", [1_001, 5_000, 200_000])
def test_deeply_nested_declared_field_does_not_affect_other_entries(
    spark, inputs, depth
):
    body = f'{{"list": [{{"id": {"[" * depth + "]" * depth}}}, {{"id": 2}}, {{"id": "3"}}]}}'
    ids_df = read_feed_entries(spark, inputs, body).withColumn("id", col("entry.id"))
    result_df = ids_df.select(
        "entry_no", has_value(ids_df.id), json_typed(ids_df.id, "bigint")
    )
    assert collect_sorted_rows(result_df) == [
        (1, True, None),
        (2, True, 2),
        (3, True, None),
    ]


def test_json_truncation_drops_only_values_beyond_max_depth(spark):
    text = r'{"é[": [1, {"a": "]\"[{"}, [[2]], []], "b\\": {"c": [3]}} '
    input_df = spark.range(1).select(lit(text).alias("text"))
    truncated_df = input_df.select(
        *(truncate_json_depth("text", max_depth) for max_depth in (3, 5))
    )
    assert tuple(truncated_df.first()) == (
        r'{"é[": [1, {}, [], []], "b\\": {"c": []}} ',
        text,
    )


def test_response_must_be_strict_json_object_without_trailing_content(spark, inputs):
    # Deliberately malformed bodies, some of which imitate the parser's end-of-body sentinel.
    valid_body = '{"list": [{"id": 1}]}'
    suffixes = [
        " x",
        "]",
        f",{valid_body}",
        ',{"end_of_body": 0}] <html>',
        ',"end of response body"] <html>',
    ]
    invalid_bodies = [
        "{'list': [{'id': 1}]}",
        '{"list": [{"id": NaN}]}',
        f"[{valid_body}]",
        valid_body[:-1],
        None,
    ]
    entries_df = read_feed_entries(
        spark,
        inputs,
        f" \n{valid_body}\n",
        *(valid_body + suffix for suffix in suffixes),
        *invalid_bodies,
    )
    assert collect_sorted_rows(entries_df, "response_id") == [(1,)]


def test_object_keys_cannot_cause_path_traversal_or_collisions(spark, tmp_path):
    keys = [
        "a",
        "a/b",
        "a/",
        "a//b",
        "/a",
        "../x.csv",
        "..",
        ".",
        "",
        "%",
        "a.b/c",
        "a%2Eb/c",
    ]
    keys += ["x.gz", "n" * 300, "deep/" * 1000, "nul\0.csv"]
    root = tmp_path / "a folder" / "root"
    files_df = spark.createDataFrame(
        [(key, str(n)) for n, key in enumerate(keys)], ["k", "t"]
    )
    write_results_df = write_objects(files_df, str(root), "k", "t")
    assert collect_sorted_rows(
        write_results_df, "k", "stored_first_line"
    ) == collect_sorted_rows(files_df)
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(root in path.parents for path in written_paths)
    assert sorted(int(path.read_text()) for path in written_paths) == list(
        range(len(keys))
    )


def test_scratch_files_use_shared_folder_and_are_deleted_on_context_exit(spark):
    outer_snapshot = Snapshot(spark.range(2), "earlier")
    with scratch_space(spark):
        file_uris = Snapshot(spark.range(3), "inner").rows.inputFiles()
        paths = [Path(uri.removeprefix("file:")).resolve() for uri in file_uris]
        shared_dir = Path(get_shared_folder(spark).removeprefix("file:")).resolve()
        assert paths and all(
            path.exists() and shared_dir in path.parents for path in paths
        )
    assert not any(path.exists() for path in paths)
    assert outer_snapshot.rows.count() == outer_snapshot.count == 2


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        get_shared_folder(spark)


def test_write_objects_limits_arrow_batch_bytes(spark, configure, monkeypatch, out):
    def instrumented_map_in_arrow(df, write_batches, schema):
        def measure_batch_sizes(batches):
            for result_batch in write_batches(batches):
                size = sum(result_batch["stored_bytes"].to_pylist())
                yield type(result_batch).from_pydict({"total": [size]})

        return original_map_in_arrow(df, measure_batch_sizes, "total bigint")

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(config_key, 1)
    spark.conf.unset(config_key)
    files_df = spark.range(0, 200, 1, 1).selectExpr(
        "string(id) k", "rpad(id, 100000, 'x') t"
    )
    original_map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(type(files_df), "mapInArrow", instrumented_map_in_arrow)
    batch_sizes = [
        size for (size,) in write_objects(files_df, str(out), "k", "t").collect()
    ]
    assert sum(batch_sizes) == 200 * 100_000 and max(batch_sizes) < 5 * 1024**2
