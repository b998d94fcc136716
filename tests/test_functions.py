"""Test column expressions against Python's CSV reader and manually computed values."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    lit,
    parse_json,
    transform,
    try_variant_get,
)

from tallymill.functions.csv_text import split_fields, split_records
from tallymill.functions.json_values import (
    has_value,
    is_absent,
    json_quoted_integer,
    json_typed,
)
from tallymill.functions.numbers import band, kilobytes, with_thousands
from tallymill.functions.parsing import parse_strict
from tallymill.functions.paths import landing_key, manifest_key
from tests.support import BOM


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def split_file(text):
    return transform(split_records(text), split_fields)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text('a가😀 ,,""\\\r\n\n', max_size=30), min_size=40, max_size=40))
def test_csv_splitting_matches_python_csv_reader(spark, texts):
    expected = [
        [record or [""] for record in csv.reader(io.StringIO(text, newline=""))]
        for text in texts
    ]
    assert apply_column_function(spark, split_file, texts) == expected


def test_doubled_quotes_after_closing_quote_are_preserved(spark):
    # Synthetic records with deliberately malformed quoting.
    records = ['""a""', '"a""b"c""d,"e""f"', '"a\nb" ""']
    assert apply_column_function(spark, split_fields, records) == [
        ['a""'],
        ['a"bc""d', 'e"f'],
        ['a\nb ""'],
    ]


def test_long_fields_and_records_are_not_truncated(spark):
    long_field = 'a "quote"\n' * 100_000
    text = BOM + '"' + long_field.replace('"', '""') + '",end\n' + '"x",' * 50_000
    assert apply_column_function(spark, split_file, [text]) == [
        [[long_field, "end"], ["x"] * 50_000 + [""]]
    ]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {"-0": 0, "007": 7, "2147483647": 2**31 - 1},
            ["+7", "7\n", "7.0", "2147483648"],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1,000", "٧", ""],
        ),
        (
            "double",
            {"-0.5": -0.5, "3": 3.0, "5e-05": 5e-05},
            ["NaN", "1d", "1.", "1e999"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "0000-01-01"],
        ),
    ],
)
def test_parse_strict_returns_null_for_malformed_or_out_of_range_values(
    spark, data_type, accepted, refused
):
    parsed = apply_column_function(
        spark, lambda text: parse_strict(text, data_type), [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_json_decimals_are_rounded_from_exact_literals(spark):
    def parse_rating(text):
        return json_typed(parse_json(text), "decimal(3,1)")

    literals = ["7.95", "7.9499999999999999999", "-0.05", "7", '"7"', "99.95"]
    expected = [*map(Decimal, ["8.0", "7.9", "-0.1", "7.0"]), None, None]
    assert apply_column_function(spark, parse_rating, literals) == expected


def test_json_integers_may_be_quoted_but_not_fractional(spark):
    def parse_integer(text):
        return json_quoted_integer(parse_json(text), "int")

    assert apply_column_function(
        spark, parse_integer, ["5", '"-5"', "5.0", '" 5"', "true"]
    ) == [5, -5, *[None] * 3]


def test_missing_key_differs_from_explicit_null(spark):
    def get_presence_flags(text):
        value = try_variant_get(parse_json(text), "$.a", "variant")
        return array(is_absent(value), has_value(value))

    flags = apply_column_function(
        spark, get_presence_flags, ["{}", '{"a": null}', '{"a": 0}']
    )
    assert flags == [[True, False], [False, False], [False, True]]


def test_number_formatting_rounds_half_to_even(spark):
    formatted = apply_column_function(
        spark, with_thousands, [0.5, 1.5, -0.4, 1234567.5, None], "double"
    )
    assert formatted == ["0", "2", "0", "1,234,568", None]
    assert apply_column_function(spark, kilobytes, [128, 384], "bigint") == [
        Decimal("0.12"),
        Decimal("0.38"),
    ]


def test_band_lower_bound_is_inclusive(spark):
    def get_size_band(value):
        return band(value, {5: "some", 10: "many"}, below="few")

    assert (
        apply_column_function(spark, get_size_band, [None, 4, 5, 9, 10], "int")
        == "few few some some many".split()
    )


def test_landing_and_manifest_keys_include_date(spark):
    def build_keys(text):
        key = lit("bars/a.csv")
        timestamp = text.cast("timestamp_ntz")
        return array(landing_key(key, timestamp), manifest_key(key, timestamp))

    assert apply_column_function(
        spark, build_keys, ["2025-12-08 00:00:00", "2025-01-05 23:59:59"]
    ) == [
        ["raw/2025/12/08_월/bars/a.csv", "processed/2025/12/08/a.csv.json"],
        ["raw/2025/01/05_일/bars/a.csv", "processed/2025/01/05/a.csv.json"],
    ]
