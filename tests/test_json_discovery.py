"""Tests for JSON field profiling and reading saved API pages. Malformed bodies are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from tallymill.plans.responses.census import response_field_census
from tallymill.plans.warehouse.catalogue import read_saved_pages
from tests.support import BOM, response, collect_sorted_rows


def profile_response_fields(spark, inputs, *bodies):
    numbered_bodies = enumerate(bodies, start=1)
    rows = [
        response(n, "e", body, fetched_at=f"2025-10-{n:02}")
        for n, body in numbered_bodies
    ]
    inputs.add("api_responses", rows)
    return {
        (path, json_type): (value_count, response_count, first_seen.day, last_seen.day)
        for _, path, json_type, value_count, response_count, first_seen, last_seen in collect_sorted_rows(
            response_field_census(spark, inputs.path)
        )
    }


def test_field_profile_counts_values_by_path_string_and_type(spark, inputs):
    first_body = '{"a": [{"b": 1}, {"b": "1"}, {"b": null}, {}, []], "A": {"x": 1}, "\\u0041": true}'
    second_body = '{"a[]": {"b": 1e999}, "a": [{"b": ' + "9" * 5_000 + '}], "": {}}'
    invalid_bodies = [
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": "\n"}',
        "[{}]",
        '{"a": 01}',
        "",
        None,
    ]
    assert profile_response_fields(
        spark, inputs, first_body, second_body, *invalid_bodies
    ) == {
        ("$", "object"): (2, 2, 1, 2),
        ("$.", "object"): (1, 1, 2, 2),
        ("$.A", "boolean"): (1, 1, 1, 1),
        ("$.a", "array"): (2, 2, 1, 2),
        ("$.a[]", "array"): (1, 1, 1, 1),
        ("$.a[]", "object"): (6, 2, 1, 2),
        ("$.a[].b", "null"): (1, 1, 1, 1),
        ("$.a[].b", "number"): (3, 2, 1, 2),
        ("$.a[].b", "string"): (1, 1, 1, 1),
    }


def test_field_profile_handles_deeply_nested_json(spark, inputs):
    depth = 12_000
    body = '{"a": ' + "[" * depth + "7" + "]" * depth + "}"
    inputs.add("api_responses", [response(1, "e", body), response(2, "e", body[:-1])])
    profile_df = response_field_census(spark, inputs.path)
    summary_df = profile_df.selectExpr(
        "sum(value_count)", "max_by(json_type, length(json_path))"
    )
    assert tuple(summary_df.first()) == (depth + 2, "number")


@pytest.mark.parametrize("repeats_allowed", ["true", "false"])
def test_read_saved_pages_parses_records_and_rejects_only_malformed_files(
    spark, configure, tmp_path, out, repeats_allowed
):
    configure("spark.sql.variant.allowDuplicateKeys", repeats_allowed)
    valid_json = json.dumps(
        {"results": [{"id": 5, "title": "T", "original_title": None}, {}]}, indent=1
    )
    files = {
        "2025/page-3_id-1_at-20251001T093000.json": BOM + valid_json,
        "id-2.json": valid_json.replace('"id": 5', '"id": 4, "id": 6'),
        "id-3.json": valid_json[:-1] + ', "more": ' + "[" * 5_000 + "]" * 5_000 + "}",
        "id-4.json": '{"results": "none"}',
        "cut.json": valid_json[:-1],
        "junk.json": valid_json + "}",
        "list.json": f"[{valid_json}]",
        "notes.txt": valid_json,
    }
    for name, text in files.items():
        path = tmp_path / "pages" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (0, 86_400))

    records_df = read_saved_pages(spark, str(tmp_path / "pages"), out_dir=out)
    valid_df = records_df.filter("reject_reason IS NULL")
    assert collect_sorted_rows(
        valid_df, "response_id", "page_no", "fetched_at", "movie_id", "vote_count"
    ) == [
        (1, 3, datetime(2025, 10, 1, 9, 30), 5, 0),
        (2, None, datetime(1970, 1, 2), 6, 0),
        (3, None, datetime(1970, 1, 2), 5, 0),
    ]
    assert (
        collect_sorted_rows(records_df.filter("entry_no = 2"), "reject_reason")
        == [("missing_movie_id",)] * 3
    )
    rejected_files = collect_sorted_rows(
        spark.read.parquet(str(out / "rejects/saved_pages"))
    )
    assert rejected_files == [("cut.json",), ("junk.json",), ("list.json",)]
