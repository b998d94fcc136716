"""Tests for warehouse job loads, cascading truncation, rejected records and reports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tallymill.plans.warehouse import reload
from tallymill.plans.warehouse.dimensions import (
    load_genres,
    load_movie_genres,
    load_movies,
    load_viewers,
    movie_insert_ignore,
)
from tallymill.plans.warehouse.facts import incremental_view_facts, load_view_facts
from tallymill.plans.warehouse.models import (
    export_models,
    movie_with_genre,
    warehouse_models,
)
from tallymill.plans.warehouse.quality import check_foreign_keys
from tallymill.plans.warehouse.reload import warehouse_reload
from tallymill.plans.warehouse.star import calendar
from tallymill.plans.warehouse.viewing_reports import (
    PREVIEW_TRIES,
    approx_movie_audience,
    first_viewings,
)
from tallymill.sources.change_folders import ChangeLog
from tallymill.sources.inputs import MOVIE_GENRES, VIEW_LOGS, read_table
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace
from tests.support import (
    assert_matches_reference_sql,
    list_data_files,
    read_csv_export,
    read_report,
    response,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    stopping_at,
)


def make_movie(movie_id, title, **extra_fields):
    return {"id": movie_id, "title": title, "original_title": None, **extra_fields}


@pytest.fixture
def sources(inputs):
    inputs.add("movies", [(1, "Stored"), (2, "Delisted")])
    inputs.add("genres", [(10, "Drama")])
    inputs.add("movie_genres", [(1, 10)])
    inputs.add("viewers", [(5, "kim"), (9, "kim")])
    inputs.add(
        "view_logs", [(n, n, 5, "2025-01-01", 7.0, 1, "2025-01-02") for n in (1, 2)]
    )
    movies = [
        make_movie(1, "Listed", vote_average=7.95, popularity=None),
        make_movie(3, "Faulty", release_date="soon"),
        make_movie(3, "First"),
        make_movie(3, "Second"),
    ]
    genres = [{"id": 10, "name": "Drama"}, {"id": 10, "name": "Later"}, {"id": 11}]
    inputs.add(
        "api_responses",
        [
            response(1, "movie_page", {"results": movies}),
            response(2, "genre_list", {"genres": genres}),
            response(3, "movie_detail", {"genres": genres}, movie_id=1),
        ],
    )
    return inputs


@pytest.fixture
def stored(spark, out):
    return lambda path, *columns: collect_sorted_rows(
        spark.read.parquet(str(out / path)), *columns
    )


def test_calendar_covers_two_full_years(spark):
    assert collect_sorted_rows(calendar(spark).groupBy("is_weekend").count()) == [
        (False, 523),
        (True, 208),
    ]


def test_extended_calendar_applies_to_foreign_key_check_and_fact_load(
    spark, configure, sources
):
    configure("spark.tallymill.calendar.lastDay", "2026-01-31")
    sources.add("view_logs", [(3, 1, 5, "2026-01-31"), (4, 1, 5, "2026-02-01")])
    sources.add(
        "view_updates", [(1, 1, 7, 1, 5, "2026-01-31"), (2, 1, 8, 1, 5, "2026-02-01")]
    )
    assert collect_sorted_rows(
        check_foreign_keys(spark, sources.path), "missing_key"
    ) == [("2026-02-01",)]
    outcomes = collect_sorted_rows(
        load_view_facts(spark, sources.path), "view_id", "outcome"
    )
    assert outcomes == [(7, "inserted"), (8, "unknown_date")]


@pytest.mark.parametrize(
    ("run", "pairs_left", "viewings_left"),
    [(load_genres, 0, 2), (load_movies, 0, 0), (load_viewers, 1, 0)],
)
def test_dimension_reload_truncates_child_tables(
    spark, sources, out, run, pairs_left, viewings_left
):
    child_tables = [
        Workspace(spark, out).table(spec) for spec in (MOVIE_GENRES, VIEW_LOGS)
    ]
    for table in child_tables:
        table.replace(read_table(spark, sources.path, table.spec))
    run(spark, sources.path, out_dir=out)
    assert [table.read().count() for table in child_tables] == [
        pairs_left,
        viewings_left,
    ]


def test_load_movies_sets_created_at_and_accounts_for_all_records(
    spark, sources, out, stored
):
    now = datetime(2026, 1, 1)
    for _ in range(2):
        load_movies(spark, sources.path, out_dir=out, load_time=now)
    assert stored(
        "tables/movies.parquet", "title", "popularity", "vote_average", "created_at"
    ) == [
        ("First", 0, 0, now),
        ("Listed", None, Decimal("8.0"), now),
    ]
    assert stored("rejects/movies", "title", "reject_reason") == [
        ("Faulty", "bad_release_date")
    ]
    assert read_report(out, "load_movies") == {
        "inserted": 2,
        "skipped": 1,
        "rejected": 1,
    }


def test_genre_and_bridge_table_loads_report_counts(spark, sources, out):
    assert collect_sorted_rows(load_genres(spark, sources.path, out_dir=out)) == [
        (10, "Drama")
    ]
    assert collect_sorted_rows(load_movie_genres(spark, sources.path, out_dir=out)) == [
        (1, 10)
    ]
    assert read_report(out, "load_genres") == {
        "inserted": 1,
        "skipped": 1,
        "rejected": 1,
    }
    assert read_report(out, "load_movie_genres") == {
        "movies_with_details": 1,
        "movies_without_details": 1,
        "pairs": 1,
        "rejected": 1,
    }


def test_foreign_keys_are_validated_against_reloaded_dimension(spark, sources, out):
    body = {"genres": [{"id": 10}]}
    sources.add(
        "api_responses",
        [response(-n, "movie_detail", body, movie_id=n) for n in (2, 3)],
    )
    sources.add("view_updates", [(n, 1, n, n, 5, "2025-02-01") for n in (2, 3)])
    assert collect_sorted_rows(
        load_movies(spark, sources.path, out_dir=out), "movie_id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(load_movie_genres(spark, sources.path, out_dir=out)) == [
        (1, 10),
        (3, 10),
    ]
    outcomes = collect_sorted_rows(
        load_view_facts(spark, sources.path, out_dir=out), "movie_id", "outcome"
    )
    assert outcomes == [(2, "unknown_movie"), (3, "inserted")]


def test_movie_insert_ignore_is_idempotent(spark, sources, out, stored):
    for _ in range(2):
        outcomes_df = movie_insert_ignore(spark, sources.path, out_dir=out)
        assert_matches_reference_sql(outcomes_df, "movie_insert_ignore", sources.path)
    assert stored("tables/movies.parquet", "title") == [
        ("Delisted",),
        ("First",),
        ("Stored",),
    ]
    assert read_report(out, "movie_insert_ignore") == {
        "inserted": 1,
        "skipped": 2,
        "rejected": 1,
    }


def test_viewer_surrogate_keys_are_not_reused_even_after_crash(spark, sources, out):
    def reload_viewers():
        return collect_sorted_rows(
            load_viewers(spark, sources.path, out_dir=out), "user_id", "source_user_id"
        )

    assert reload_viewers() == [(10, 5), (11, 9)]
    with stopping_at(
        StoredTable, "replace", lambda table, _: table.spec.name == "viewers"
    ):
        reload_viewers()
    assert reload_viewers() == [(14, 5), (15, 9)]


def test_fact_load_resumes_after_crash_without_duplicates(spark, sources, out, stored):
    sources.add(
        "view_updates", [(1, 1, 7, 1, 5, "2025-02-01"), (2, 1, 8, 99, 5, "2025-02-01")]
    )
    with stopping_at(StoredTable, "insert_new"):
        load_view_facts(spark, sources.path, out_dir=out)
    sources.add(
        "view_updates", [(3, 2, 7, 2, 9, "2025-03-01"), (4, 2, 8, 2, 9, "2025-03-01")]
    )

    for _ in range(2):
        outcomes_df = load_view_facts(spark, sources.path, out_dir=out)
        assert_matches_reference_sql(outcomes_df, "load_view_facts", sources.path)
    facts = stored("tables/view_logs.parquet", "view_id", "movie_id", "view_count")
    assert facts == [(1, 1, 1), (2, 2, 1), (7, 1, 1), (8, 2, 1)]
    assert stored("rejects/view_updates", "outcome") == [
        ("duplicate_id",),
        ("unknown_movie",),
    ]
    counts = {name: n for name, n in read_report(out, "load_view_facts").items() if n}
    assert counts == {"inserted": 2, "unknown_movie": 1, "duplicate_id": 1}


def test_viewings_are_reprocessed_after_reload_truncates_fact_table(
    spark, sources, out
):
    sources.add("view_updates", [(1, 1, 2, 1, 5, "2025-02-01")])
    assert (
        load_view_facts(spark, sources.path, out_dir=out).first().outcome
        == "duplicate_id"
    )
    load_movies(spark, sources.path, out_dir=out)
    assert (
        load_view_facts(spark, sources.path, out_dir=out).first().outcome == "inserted"
    )


def test_run_without_watermark_loads_all_rows_with_view_id(spark, inputs):
    def make_update(update_id, run_no, view_id, created_at):
        return {
            "update_id": update_id,
            "run_no": run_no,
            "view_id": view_id,
            "created_at": created_at,
        }

    inputs.add("view_logs", [(1, 1, 1, "2025-01-01")])
    inputs.add("view_updates", [make_update(1, 1, 1, None), make_update(2, 2, 2, None)])
    inputs.add(
        "view_updates", [make_update(3, 2, 3, "2025-01-01"), make_update(4, 3, 4, None)]
    )
    facts_df = incremental_view_facts(spark, inputs.path)
    assert collect_sorted_rows(facts_df, "view_id", "movie_id") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_incremental_load_resumes_after_mid_run_crash(spark, odd_dir, out):
    first_batch_dir = out / "models/fact_viewlog.parquet/_changes/1"
    with stopping_at(ChangeLog, "add", lambda *_: first_batch_dir.exists()):
        incremental_view_facts(spark, odd_dir, out_dir=out)
    resumed_df = incremental_view_facts(spark, odd_dir, out_dir=out)
    assert_matches_reference_sql(resumed_df, "incremental_view_facts", odd_dir)


def test_model_rebuild_adds_only_newer_facts(spark, sources, out, stored):
    first_result = collect_sorted_rows(
        warehouse_models(spark, sources.path, out_dir=out)
    )
    fact_files = list_data_files(out / "models/fact_viewlog.parquet", ".parquet")
    assert (
        collect_sorted_rows(warehouse_models(spark, sources.path, out_dir=out))
        == first_result
    )
    assert (
        list_data_files(out / "models/fact_viewlog.parquet", ".parquet") == fact_files
    )

    sources.add(
        "view_logs",
        [(n + 1, 1, 5, "2025-01-01", 7.0, 1, f"2025-01-0{n}") for n in (2, 3)],
    )
    warehouse_models(spark, sources.path, out_dir=out)
    assert stored("models/fact_viewlog.parquet", "view_id") == [(1,), (2,), (4,)]


def test_model_can_be_registered_as_view(spark, sources, out):
    profile_df = warehouse_models(spark, sources.path, out_dir=out, views=["dim_genre"])
    assert_matches_reference_sql(profile_df, "warehouse_models", sources.path)
    assert collect_sorted_rows(spark.table("dim_genre")) == [(10, "Drama")]
    assert len(list((out / "models").iterdir())) == 6
    with pytest.raises(ValueError, match="dim_nothing"):
        warehouse_models(spark, sources.path, views=["dim_nothing"])


def test_mart_rebuild_overwrites_existing_rows(spark, sources, out, stored):
    movie_with_genre(spark, sources.path, out_dir=out)
    sources.add("genres", [(11, "Comedy")])
    sources.add("movie_genres", [(1, 11)])
    movie_with_genre(spark, sources.path, out_dir=out)
    mart_rows = stored("models/movie_with_genre.parquet", "genres", "genre_count")
    assert mart_rows == [("Comedy, Drama", 2), (None, 0)]


def test_model_export_omits_bom_and_abbreviates_booleans(spark, sources, out):
    for _ in range(2):
        export_models(spark, sources.path, out_dir=out)
    header, rows = read_csv_export(out / "exports/dim_date")
    assert header[0] == "date_id" and len(rows) == 731
    assert [row[-2:] for row in rows[4:6]] == [["Friday", "f"], ["Saturday", "t"]]


def test_reload_preserves_referential_integrity_on_crash_and_success(
    spark, sources, out, stored
):
    warehouse_reload(spark, sources.path, out_dir=out)
    with stopping_at(reload, "reload_dimension"):
        warehouse_reload(spark, sources.path, out_dir=out)
    assert check_foreign_keys(spark, str(out / "tables")).isEmpty()

    counts_df = warehouse_reload(spark, sources.path, out_dir=out)
    assert_matches_reference_sql(counts_df, "warehouse_reload", sources.path)
    assert check_foreign_keys(spark, str(out / "tables")).isEmpty()
    assert stored("rejects/view_logs", "view_id", "reject_reason") == [
        (2, "unknown_movie")
    ]
    results = stored("reports/data_tests", "passed", "column_name", "failures")
    assert len(results) == 15 and results[0] == (False, "genres", 1) and results[1][0]


@pytest.mark.usefixtures("as_if_large")
def test_preview_skips_any_number_of_orphan_rows(spark, sources):
    sources.add(
        "view_logs", [(-n, 99, 5, "2025-01-01") for n in range(2 * PREVIEW_TRIES - 1)]
    )
    assert collect_sorted_rows(
        first_viewings(spark, sources.path, count=2), "view_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_approx_audience_is_within_tolerance_of_exact_count(spark, odd_dir, tables):
    data_dir = sample_dir("sf0.1") if tables == "sample" else odd_dir
    query = (
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM view_logs GROUP BY 1"
    )
    exact = sorted(run_sql(query, data_dir).fetchall())
    estimated = collect_sorted_rows(approx_movie_audience(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, row_count, approx_users), (_, _, exact_users) in zip(estimated, exact):
        assert 1 <= approx_users <= row_count and abs(
            approx_users - exact_users
        ) <= max(0.05 * exact_users, 1)
