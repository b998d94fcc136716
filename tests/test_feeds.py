"""Tests for feed tables: schema evolution without rewrites and exactly-once loading."""

from __future__ import annotations

from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.plans.files.feeds import Feeds, feed_schema_evolution
from tallymill.sources.evolving_table import EvolvingTable, escape_column_name
from tallymill.sources.workspace import Workspace
from tests.support import (
    assert_matches_reference_sql,
    list_data_files,
    read_report,
    collect_sorted_rows,
    stopping_at,
)


def get_feed_file_mtimes(out):
    return {
        path: path.stat().st_mtime_ns
        for path in list_data_files(out / "feeds", ".parquet")
    }


@pytest.fixture
def load(spark, inputs, out):
    def load_and_verify(*notices):
        inputs.add("landed_files", notices)
        result_df = feed_schema_evolution(spark, inputs.path, out_dir=out)
        assert_matches_reference_sql(result_df, "feed_schema_evolution", inputs.path)

    return load_and_verify


def test_new_column_needs_no_rewrite_and_default_preserves_explicit_nulls(
    spark, load, out
):
    load((1, "shop/a.csv", "2025-12-01", "Item\npen\npen"))
    mtimes_before = get_feed_file_mtimes(out)
    load(
        (2, "shop/b.csv", "2025-12-02", "NOTE,item,note\n,ink,ignored\nred,cap"),
        (3, "shop/c.csv", "2025-12-02", "item,price\nmug,3"),
        (4, "shop/d.csv", "2025-12-02", "only,a,header\n\n"),
    )
    assert mtimes_before.items() < get_feed_file_mtimes(out).items()

    feed_df = (
        Feeds(Workspace(spark, out)).table("shop").read({"note": "none", "price": "0"})
    )
    assert collect_sorted_rows(
        feed_df, "_arrival_id", "_record_no", "item", "note", "price"
    ) == [
        (1, 1, "pen", "none", "0"),
        (1, 2, "pen", "none", "0"),
        (2, 1, "ink", None, "0"),
        (2, 2, "cap", "red", "0"),
        (3, 1, "mug", "none", "3"),
    ]
    parquet_df = spark.read.parquet(str(out / "feeds/shop"), mergeSchema=True)
    assert collect_sorted_rows(parquet_df.filter("price IS NOT NULL"), "item") == [
        ("mug",)
    ]


def test_interrupted_run_completes_before_new_arrivals_without_duplicates(load, out):
    notices = [
        (n, f"{'ab'[n % 2]}/x", f"2025-12-{n:02}", f"c{n}\n{n}") for n in (1, 2, 21, 22)
    ]
    with stopping_at(
        EvolvingTable,
        "append",
        lambda table, run_id, *_: (table.path[-1], run_id) == ("b", 2),
    ):
        load(*notices)
    # Simulate the partial output of a write that was killed mid-commit.
    (out / "feeds/b/load_run=2").mkdir()
    (out / "feeds/b/load_run=2/part-0.parquet").write_text(
        "Made unreadable for the test."
    )
    load((5, "b/late", "2025-12-21", "c21\n5"))
    assert read_report(out, "feed_schema_evolution") == {"runs": 1, "arrivals": 1}

    mtimes_before = get_feed_file_mtimes(out)
    load(notices[0])
    assert get_feed_file_mtimes(out) == mtimes_before


def test_supports_arbitrary_feed_and_column_names(load):
    header = 'É,é,ı,i,load_run,_arrival_id,a.b,`,*,%c3%89, ,,"x,""y""\nz",fields,places'
    load(
        (1, "../Feed=1/a", "2025-12-01", f"{header}\n{','.join('abcdefghijklmnopq')}"),
        (2, "/a", "2025-12-01", ",\n1,2"),
        (3, "/b", "2025-12-21", 'note\n""'),
        (4, "nameless", "2025-12-01", ",\n1,2"),
    )


@given(st.text(st.characters(codec="utf-8")))
def test_escaped_column_name_round_trips_after_lowercasing(name):
    assert unquote(escape_column_name(name).lower()) == name
