"""Tests for URL normalization, filtering rules and blocklists. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tallymill.llm.urls import canonical_url, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}


def make_urls_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.com.:443/A/b//": "example.com/A/b",
        "http://example.com/a?z=1&utm_source=x&&a=2#top": "example.com/a?a=2&z=1",
        "http://example.com": "example.com",
        "http://example.com/?ref=feed": "example.com",
        "http://example.com:8080/?refresh": "example.com:8080?refresh",
        "http://wwwx.example.com#/a?b": "wwwx.example.com",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    actual = make_urls_df(spark, cases).select("url", canonical_url("url")).collect()
    assert dict(actual) == cases


def test_longest_matching_rule_overrides_blocklist(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", "allow"),
        "http://example.com?to=b://c/en/": ("example.com", "", None, "allow"),
        "x\n://É.org/listed/\n": ("É.org", "/listed/\n", None, "allow"),
        "https://www.example.org/listed/": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        "example.org/listed": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "ftp://example.org/listed",
        "http://example.com/EN/listed",
        "example.org/listed",
        None,
    ]
    result_df = filter_urls(
        make_urls_df(spark, cases), make_urls_df(spark, blocklist * 2), RULES
    )
    actual = collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bits_per_key", [2, 12])
def test_join_removes_bloom_filter_false_positives(spark, bits_per_key):
    url_id = when(col("id") < 3_000, 0).otherwise(col("id"))
    pages_df = spark.range(9_000).withColumn(
        "url", concat(lit("http://example.org/"), url_id)
    )
    result_df = filter_urls(
        pages_df, pages_df.filter("id % 5 = 0"), bits_per_key=bits_per_key
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df, "id", "verdict") == [
        (n, "block" if n < 3_000 or n % 5 == 0 else "allow") for n in range(9_000)
    ]


def test_edge_case_pages_preserve_other_columns(spark):
    long_url = "http://example.org/" + "a" * 1_000_000
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [long_url, long_url, long_url + "b", ""])
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["Listed", "Rule", "canonical_url"], lit(7))
    )
    result_df = filter_urls(conflicting_df, make_urls_df(spark, [long_url]))
    assert (
        set(pages_df.dtypes) < set(result_df.dtypes)
        and len(result_df.columns) == len(pages_df.columns) + 6
    )
    assert collect_sorted_rows(result_df, "page_id", "listed") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_empty_tables(spark):
    urls_df = make_urls_df(spark, ["http://example.org/"])
    empty_df = make_urls_df(spark, [])
    assert filter_urls(empty_df, urls_df, RULES).collect() == []
    assert collect_sorted_rows(filter_urls(urls_df, empty_df), "verdict") == [
        ("allow",)
    ]


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="host/path"):
        filter_urls(
            make_urls_df(spark, []), make_urls_df(spark, []), {"example.com": "deny"}
        )
