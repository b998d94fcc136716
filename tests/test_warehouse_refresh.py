"""Tests for the output of recurring warehouse jobs and their use of persisted models."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from tallymill.plans.compaction import compact_tables
from tallymill.plans.warehouse import models, rating_history
from tallymill.plans.warehouse.facts import incremental_view_facts, load_view_facts
from tallymill.plans.warehouse.models import (
    export_models,
    get_model_table,
    warehouse_models,
)
from tallymill.plans.warehouse.quality import check_stored_models, warehouse_data_tests
from tallymill.plans.warehouse.rating_history import movie_rating_history
from tallymill.plans.warehouse.refresh import (
    view_fact_reconciliation,
    warehouse_refresh_run,
)
from tallymill.plans.warehouse.viewing_reports import rating_stats
from tallymill.sources.change_folders import ChangeLog
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace
from tallymill.streaming.viewings import stream_view_merge
from tests.support import (
    InputFolder,
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    read_csv_export,
    read_report,
    response,
    collect_sorted_rows,
    stopping_at,
)

MONTHS = range(1, 4)


def make_viewing(view_id, rating, loaded, month=None):
    return (
        view_id,
        1,
        5,
        f"2025-{month or view_id:02}-01",
        rating,
        1,
        f"2025-12-{loaded:02}",
    )


@pytest.fixture
def sources(inputs):
    inputs.add("movies", [(1, "Rated", None, None, None, 1, 7.0), (2, "Unrated")])
    inputs.add("genres", [(10, "Drama")])
    inputs.add("movie_genres", [(1, 10)])
    inputs.add("viewers", [(5, "kim")])
    inputs.add("view_logs", [make_viewing(n, 5.0, loaded=10) for n in MONTHS])
    inputs.add(
        "view_updates", [(n, 1, *make_viewing(n, 9.0, loaded=20)) for n in MONTHS]
    )
    return inputs


def test_deferred_updates_to_all_partitions_preserve_base_files(spark, sources, out):
    warehouse_models(spark, sources.path, out_dir=out)
    fact_path = out / "models/fact_viewlog.parquet"
    files_before = list_data_files(fact_path, ".parquet")
    merged_df = incremental_view_facts(spark, sources.path, out_dir=out, defer=True)
    assert collect_sorted_rows(merged_df, "rating") == [(9,)] * 3
    assert list_data_files(fact_path, ".parquet") == files_before

    export_models(spark, "no such folder", out_dir=out)
    assert [
        record[4] for record in read_csv_export(out / "exports/fact_viewlog")[1]
    ] == ["9.0"] * 3
    assert collect_sorted_rows(compact_tables(spark, out)) == [("fact_viewlog", 1)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(fact_path)), "rating") == [(9,)] * 3
    )


def read_fact_with_duckdb(out_dir):
    files = list_data_files(out_dir / "models/fact_viewlog.parquet", ".parquet")
    return duckdb.read_parquet(
        list(map(str, files)), hive_partitioning=False
    ).fetchall()


@pytest.mark.parametrize(
    "run", [incremental_view_facts, warehouse_refresh_run, view_fact_reconciliation]
)
def test_merged_rows_are_visible_to_external_readers(spark, odd_dir, out, run):
    run(spark, odd_dir, out_dir=out)
    merged_df = get_model_table(Workspace(spark, out), models.FACT_VIEWLOG).read()
    assert_same_rows(read_fact_with_duckdb(out), collect_sorted_rows(merged_df))
    if run is not view_fact_reconciliation:
        assert_matches_reference_sql(merged_df, "incremental_view_facts", odd_dir)


@pytest.mark.parametrize(
    "stop", [(StoredTable, "append"), (ChangeLog, "mark_compacted")]
)
def test_rerun_completes_compaction_without_data_loss_or_duplicates(
    spark, sources, out, stop
):
    moved_row = make_viewing(1, 2.0, loaded=21, month=6)
    new_row = make_viewing(7, 1.0, loaded=21)
    sources.add("view_updates", [(8, 2, *moved_row), (9, 2, *new_row)])
    with stopping_at(*stop):
        incremental_view_facts(spark, sources.path, out_dir=out)
    after_crash_df = get_model_table(Workspace(spark, out), models.FACT_VIEWLOG).read()
    assert_matches_reference_sql(after_crash_df, "incremental_view_facts", sources.path)

    after_rerun_df = incremental_view_facts(spark, sources.path, out_dir=out)
    assert_matches_reference_sql(after_rerun_df, "incremental_view_facts", sources.path)
    assert_same_rows(read_fact_with_duckdb(out), collect_sorted_rows(after_rerun_df))


def test_partition_with_only_inserts_keeps_existing_files(spark, inputs, out):
    def get_partition_files(month):
        return set(
            list_data_files(fact_path / f"view_date_month=2025{month:02}", ".parquet")
        )

    fact_path = out / "models/fact_viewlog.parquet"
    inputs.add("view_logs", [make_viewing(n, 5.0, loaded=10) for n in MONTHS])
    incremental_view_facts(spark, inputs.path, out_dir=out)
    jan_files, feb_files, mar_files = map(get_partition_files, MONTHS)

    moved_row = make_viewing(1, 2.0, loaded=20, month=2)
    new_row = make_viewing(9, 1.0, loaded=20, month=2)
    inputs.add("view_updates", [(1, 1, *moved_row), (2, 1, *new_row)])
    merged_df = incremental_view_facts(spark, inputs.path, out_dir=out)
    assert collect_sorted_rows(merged_df, "view_id", "rating") == [
        (1, 2),
        (2, 5),
        (3, 5),
        (9, 1),
    ]
    assert_same_rows(read_fact_with_duckdb(out), collect_sorted_rows(merged_df))
    assert (
        jan_files.isdisjoint(get_partition_files(1))
        and feb_files < get_partition_files(2)
        and mar_files == get_partition_files(3)
    )


def test_streamed_viewings_are_visible_to_reports_and_fact_load(spark, sources, out):
    stream_view_merge(spark, sources.path, out_dir=out)
    files_before = list_data_files(out / "tables/view_logs.parquet", ".parquet")
    sources.add(
        "view_updates",
        [(8, 2, *make_viewing(1, 1.0, loaded=21)), (9, 2, *make_viewing(4, 1.0, 1))],
    )
    stream_view_merge(spark, sources.path, out_dir=out)
    assert list_data_files(out / "tables/view_logs.parquet", ".parquet") == files_before
    assert collect_sorted_rows(rating_stats(spark, str(out / "tables"))) == [
        (4, 5.0, 1, 9)
    ]
    outcomes_df = load_view_facts(spark, sources.path, out_dir=out)
    assert collect_sorted_rows(outcomes_df, "outcome") == [("duplicate_id",)] * 5


def test_refresh_recovers_from_crash_at_each_stage(spark, sources, out):
    for stage in ((ChangeLog, "add"), (Workspace, "save"), (models, "write_csv")):
        with stopping_at(*stage):
            warehouse_refresh_run(spark, sources.path, out_dir=out)
    summary_df = warehouse_refresh_run(spark, sources.path, out_dir=out)
    assert collect_sorted_rows(
        summary_df.filter("test_failures > 0 OR rating_sum > 0")
    ) == [
        ("dim_movie", 2, None, None, None, 1),
        ("fact_viewlog", 3, 27, 3, datetime(2025, 12, 20), 0),
        ("movie_with_genre", 2, None, None, None, 1),
    ]
    assert spark.read.parquet(str(out / "reports/data_tests")).count() == 15


def test_each_data_test_type_detects_violations_in_stored_models(spark, sources, out):
    with pytest.raises(
        FileNotFoundError, match="dim_movie, dim_genre, dim_user, movie_with_genre"
    ):
        check_stored_models(spark, out)
    warehouse_models(spark, sources.path, out_dir=out)
    # Overwrite the mart with deliberately invalid data.
    mart_values = [(1, "", "Good"), (1, "Drama", "Great"), (2, None, None)]
    rows = [
        (movie_id, "", None, None, genres, 1, category)
        for movie_id, genres, category in mart_values
    ]
    table = get_model_table(Workspace(spark, out), models.MOVIE_WITH_GENRE)
    table.replace(spark.createDataFrame(rows, table.spec.ddl))
    mtimes_before = {path: path.stat().st_mtime_ns for path in out.rglob("*")}

    assert collect_sorted_rows(check_stored_models(spark, out)) == [
        ("dim_movie", "vote_average", "not_null", 2, 1),
        ("movie_with_genre", "genres", "not_null", 2, 1),
        ("movie_with_genre", "movie_id", "unique", 1, 2),
        ("movie_with_genre", "rating_category", "accepted_values", 1, 1),
        ("movie_with_genre", "rating_category", "not_null", 2, 1),
    ]
    results_df = warehouse_data_tests(spark, "no such folder", out_dir=out)
    assert collect_sorted_rows(results_df.groupBy("passed", "failures").count()) == [
        (False, 1, 5),
        (True, 0, 10),
    ]
    assert {path: path.stat().st_mtime_ns for path in out.rglob("*")} == mtimes_before


def test_reconciliation_saves_discrepancies_first_and_rerun_completes_repair(
    spark, sources, out
):
    sources.add(
        "view_updates",
        [(8, 2, *make_viewing(1, None, 20, month=6)), (9, 2, *make_viewing(4, 1.0, 1))],
    )
    incremental_view_facts(spark, sources.path, out_dir=out)
    with stopping_at(ChangeLog, "add"):
        view_fact_reconciliation(spark, sources.path, out_dir=out)
    assert read_report(out, "view_fact_reconciliation") == {"missing": 1, "stale": 1}

    assert collect_sorted_rows(
        view_fact_reconciliation(spark, sources.path, out_dir=out)
    ) == [
        (
            1,
            "stale",
            "rating,view_date",
            datetime(2025, 12, 20),
            datetime(2025, 12, 20),
        ),
        (4, "missing", None, None, datetime(2025, 12, 1)),
    ]
    repaired_df = incremental_view_facts(spark, sources.path, out_dir=out)
    assert collect_sorted_rows(repaired_df, "view_id", "rating") == [
        (1, None),
        (2, 9),
        (3, 9),
        (4, 1),
    ]
    assert view_fact_reconciliation(spark, sources.path, out_dir=out).isEmpty()


def test_late_arriving_response_splits_existing_rating_version(spark, tmp_path, out):
    def make_page(response_id, day, *ratings):
        results = [{"id": 7, "vote_average": rating} for rating in ratings]
        return response(
            response_id,
            "movie_page",
            {"results": results},
            fetched_at=f"2025-10-0{day}",
        )

    def update_history(dir_name, *pages):
        input_folder = InputFolder(tmp_path / dir_name)
        input_folder.add("api_responses", pages)
        rows = collect_sorted_rows(
            movie_rating_history(spark, input_folder.path, out_dir=out)
        )
        return [
            (version, rating, start.day, end and end.day)
            for _, version, rating, start, end in rows
        ]

    initial_pages = [
        make_page(1, 1, 7.95),
        make_page(5, 3, 2, 8.04),
        make_page(6, 4, 10.04, -0.01, "5", None),
    ]
    assert update_history("first", *initial_pages) == [(1, 8, 1, None)]
    for dir_name in ("late", "again"):
        assert update_history(dir_name, make_page(2, 2, 7.94), make_page(3, 3, 1)) == [
            (1, 8, 1, 2),
            (2, Decimal("7.9"), 2, 3),
            (3, 8, 3, None),
        ]
    with stopping_at(rating_history, "_replace_versions"):
        update_history("stopped", make_page(4, 2, 8))
    assert update_history("corrected", make_page(4, 2, 8)) == [(1, 8, 1, None)]


def test_rating_history_parses_only_new_pages_and_rebuilds_only_affected_movies(
    spark, inputs, out, monkeypatch
):
    def add_page(month, ratings):
        body = {
            "results": [
                {"id": n, "vote_average": rating} for n, rating in ratings.items()
            ]
        }
        fetched_at = f"2025-{month:02}-01"
        inputs.add(
            "api_responses",
            [response(month, "movie_page", body, fetched_at=fetched_at)],
        )

    def spy_on(func_name, column):
        original_func = getattr(rating_history, func_name)

        def capture_and_call(df):
            captured_ids[column] = collect_sorted_rows(df.select(column).distinct())
            return original_func(df)

        monkeypatch.setattr(rating_history, func_name, capture_and_call)

    add_page(1, {1: 5, 2: 5, 3: 5})
    add_page(2, {1: 6, 2: 6})
    movie_rating_history(spark, inputs.path, out_dir=out)
    jan_partition = out / "tables/movie_rating_history.parquet/valid_from_month=202501"
    captured_ids = {}
    files_before = list_data_files(jan_partition, ".parquet")
    spy_on("observed_ratings", "response_id")
    spy_on("rating_versions", "movie_id")

    add_page(3, {2: 7, 4: 7})
    history_df = movie_rating_history(spark, inputs.path, out_dir=out)
    assert_matches_reference_sql(history_df, "movie_rating_history", inputs.path)
    assert captured_ids == {"response_id": [(3,)], "movie_id": [(2,), (4,)]}
    assert files_before and list_data_files(jan_partition, ".parquet") == files_before
