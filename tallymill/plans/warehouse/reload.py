"""Full warehouse reload, from saved API responses to tested models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tallymill.actions import run_concurrently
from tallymill.jobs import job
from tallymill.operators.statistics import count_tables
from tallymill.plans.warehouse.catalogue import parse_genre_records, parse_movie_records
from tallymill.plans.warehouse.dimensions import reload_bridge, reload_dimension
from tallymill.plans.warehouse.facts import validate_viewings
from tallymill.plans.warehouse.models import store_models
from tallymill.plans.warehouse.quality import run_data_tests
from tallymill.plans.warehouse.star import (
    CALENDAR,
    INPUT_TABLES,
    STORED_VIEWERS,
    calendar,
    truncate_dependent_tables,
)
from tallymill.sources.inputs import (
    API_RESPONSES,
    GENRES,
    MOVIES,
    VIEW_LOGS,
    VIEWERS,
    read_tables,
)
from tallymill.sources.workspace import Workspace


@job
def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Reload the star schema, rebuild and test the models, and return each model's row count.

    Child tables are truncated before their parents change and loaded after them, so referential
    integrity holds throughout. Every table is overwritten, so an interrupted run is safe to retry.

    Movies, genres and the bridge table come from the saved responses. Viewer IDs are preserved,
    and orphan view logs are quarantined. Test results are written to ``reports/data_tests``.
    """
    workspace = Workspace(spark, out_dir)
    load_time = load_time or datetime.now(timezone.utc)
    responses, source_viewers, view_logs = read_tables(
        spark, data_dir, API_RESPONSES, VIEWERS, VIEW_LOGS
    )
    source_viewers = source_viewers.withColumn("source_user_id", col("user_id"))
    workspace.table(VIEWERS).require_other_source(source_viewers)
    workspace.table(VIEW_LOGS).require_other_source(view_logs)

    truncate_dependent_tables(workspace, MOVIES)
    run_concurrently(
        spark,
        lambda: reload_dimension(
            workspace, MOVIES, parse_movie_records(responses), load_time
        ),
        lambda: reload_dimension(
            workspace, GENRES, parse_genre_records(responses), load_time
        ),
        lambda: workspace.table(CALENDAR).replace(calendar(spark)),
        lambda: workspace.table(STORED_VIEWERS).replace(source_viewers),
    )
    movies, genres, viewers = (
        workspace.table(spec).read() for spec in (MOVIES, GENRES, VIEWERS)
    )
    run_concurrently(
        spark,
        lambda: reload_bridge(workspace, responses, movies, genres),
        lambda: reload_fact(workspace, view_logs, movies, viewers),
    )

    star_tables = {
        spec.name: workspace.table(spec).read() for spec in (*INPUT_TABLES, CALENDAR)
    }
    models = store_models(workspace, star_tables, reloaded=True)
    workspace.save(run_data_tests(models), "reports", "data_tests")
    return count_tables(models, "model")


def reload_fact(
    workspace: Workspace, view_logs: DataFrame, movies: DataFrame, viewers: DataFrame
) -> None:
    """Overwrite the fact table with view logs that have valid foreign keys; quarantine the rest."""
    validated_df = validate_viewings(view_logs, movies, viewers)
    inserted_count, rejected_count = run_concurrently(
        workspace.spark,
        lambda: workspace.table(VIEW_LOGS).replace(
            validated_df.filter(isnull("reject_reason"))
        ),
        lambda: workspace.set_aside(
            VIEW_LOGS.name, validated_df.filter(isnotnull("reject_reason"))
        ),
    )
    workspace.report("load_view_logs", inserted=inserted_count, rejected=rejected_count)
