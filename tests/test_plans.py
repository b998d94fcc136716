"""Physical plan tests for optimizations that matter on large tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallymill.jobs import all_jobs
from tests.support import get_physical_plan, sample_dir

JOBS = all_jobs()


@pytest.fixture
def plan(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(JOBS[name](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("user_point_lookup", "EqualTo(user_id,5000)"),
        ("user_range_counts", "LessThanOrEqual(user_id,2000)"),
        ("recent_user_events", "EqualTo(user_id,1234)"),
        ("daily_category_report", "EqualTo(sale_date,2025-11-11)"),
        ("price_history_slice", "GreaterThanOrEqual(trade_date,2024-11-28)"),
        ("football_leagues", "EqualTo(endpoint,leagues)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("category_sales", "product"),
        ("user_range_counts", "created_at"),
        ("view_star_join", "overview"),
        ("check_foreign_keys", "title"),
        ("volume_spikes", "close_price"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unneeded):
    assert unneeded not in plan(name)


@pytest.mark.parametrize(
    "name", ["price_indicators", "price_derived_query", "price_change_export"]
)
def test_rolling_metrics_share_one_shuffle_sort_and_window(plan, name):
    plan_text = plan(name)
    assert [plan_text.count(node) for node in ("Exchange ", "Sort [", "Window [")] == [
        1,
        1,
        1,
    ]


def test_iterative_spike_detection_uses_one_shuffle(plan):
    assert plan("settled_volume_spikes").count("Exchange ") == 1


@pytest.mark.parametrize(
    "name",
    [
        "recent_events_all_users",
        "last_bars",
        "top_movies_per_region",
        "standings_movement",
    ],
)
def test_top_n_per_key_applies_partial_limit_before_shuffle(plan, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan(name).splitlines()
    )


@pytest.mark.parametrize(
    "name", ["recent_user_events", "top_popular_movies", "top_viewed_titles"]
)
def test_top_n_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_global_row_numbering_avoids_single_partition(plan):
    assert "SinglePartition" not in plan("sorted_activity_log")


@pytest.mark.parametrize(
    "name", ["football_leagues", "movie_page_records", "standings_movement"]
)
def test_each_response_is_parsed_once(plan, name):
    assert plan(name).count("from_json(ArrayType(VariantType") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["view_star_join", "genre_audience_mart", "movie_genre_names"]
)
def test_dimensions_above_threshold_are_not_broadcast(plan, name):
    assert "Broadcast" not in plan(name)


@pytest.mark.parametrize(
    ("load", "extract", "folders"),
    [
        ("price_bar_upsert", "price_history_slice", "trade_date_month"),
    ],
)
def test_stored_table_extract_prunes_month_partitions(
    spark, out, load, extract, folders
):
    JOBS[load](spark, sample_dir("sf0.001"), out_dir=out)
    plan_text = get_physical_plan(JOBS[extract](spark, str(out / "tables")))
    assert (
        folders
        in plan_text.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
