"""Load the dimension tables and the movie-genre bridge table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, isnotnull, isnull, lit, when

from tallymill.actions import cached, run_concurrently
from tallymill.functions.dates import to_wall_clock
from tallymill.jobs import job
from tallymill.operators.conform import union_all
from tallymill.operators.joins import flag_parent_matches
from tallymill.operators.numbering import with_row_number
from tallymill.operators.ranking import earliest_per_key
from tallymill.plans.warehouse.catalogue import (
    parse_genre_records,
    get_latest_movie_details,
    parse_movie_records,
)
from tallymill.plans.warehouse.star import (
    MOVIE_OUTCOMES,
    STORED_VIEWERS,
    truncate_dependent_tables,
)
from tallymill.sources.inputs import (
    API_RESPONSES,
    GENRES,
    MOVIE_GENRES,
    MOVIES,
    VIEWERS,
    read_table,
)
from tallymill.sources.ledger import insert_with_ledger
from tallymill.sources.responses import ENTRY_ORDER
from tallymill.sources.schema import TableSpec
from tallymill.sources.workspace import Workspace

# The highest id assigned by each reload, one row per reload. Survives truncating the dimension.
VIEWER_IDS_USED = TableSpec("viewer_ids_used", {"user_id": "bigint"}, key=("user_id",))


def reload_dimension(
    workspace: Workspace,
    spec: TableSpec,
    records: DataFrame,
    load_time: datetime | None,
) -> None:
    """Overwrite a dimension with the earliest valid record per key, and report load counts."""
    with cached(records):
        total = records.count()
        deduplicated = earliest_per_key(
            records.filter(isnull("reject_reason")), spec.key, ENTRY_ORDER
        )
        timestamped = deduplicated.withColumn("created_at", to_wall_clock(load_time))
        inserted, rejected = run_concurrently(
            workspace.spark,
            lambda: workspace.table(spec).replace(timestamped),
            lambda: workspace.set_aside(
                spec.name, records.filter(isnotnull("reject_reason"))
            ),
        )
    skipped = total - inserted - rejected
    workspace.report(
        f"load_{spec.name}", inserted=inserted, skipped=skipped, rejected=rejected
    )


def reload_bridge(
    workspace: Workspace, responses: DataFrame, movies: DataFrame, genres: DataFrame
) -> None:
    """Overwrite the bridge with the known genres in each known movie's latest detail response."""
    movie_details = movies.select("movie_id").join(
        get_latest_movie_details(responses), "movie_id", "left"
    )
    with cached(movie_details):
        movie_count, with_details_count = movie_details.agg(
            count("*"), count("response_id")
        ).first()
        exploded = movie_details.select(
            "movie_id", "response_id", explode("genre_ids").alias("genre_id")
        )
        flagged = flag_parent_matches(exploded, {"genre_id": genres})
        valid_pairs = (
            flagged.filter("has_genre_id").select(*MOVIE_GENRES.key).distinct()
        )
        reason = when(isnull("genre_id"), "bad_genre_id").otherwise("unknown_genre")
        rejected_pairs = flagged.filter("NOT has_genre_id").select(
            *exploded.columns, reason.alias("reject_reason")
        )
        inserted, rejected = run_concurrently(
            workspace.spark,
            lambda: workspace.table(MOVIE_GENRES).replace(valid_pairs),
            lambda: workspace.set_aside(MOVIE_GENRES.name, rejected_pairs),
        )
    workspace.report(
        "load_movie_genres",
        movies_with_details=with_details_count,
        movies_without_details=movie_count - with_details_count,
        pairs=inserted,
        rejected=rejected,
    )


@job
def load_genres(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Truncate the bridge table and reload the genre dimension from the saved genre lists.

    A valid entry has an integer id and a name of at most 50 characters. The earliest valid entry
    per id is kept. The run report counts inserted, skipped and rejected entries. Returns the
    dimension.
    """
    workspace = Workspace(spark, out_dir)
    records = parse_genre_records(read_table(spark, data_dir, API_RESPONSES))
    truncate_dependent_tables(workspace, GENRES)
    reload_dimension(workspace, GENRES, records, load_time)
    return workspace.table(GENRES).read().drop("created_at")


@job
def load_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Truncate the fact and bridge tables and reload the movie dimension from the saved pages.

    Failed pages are skipped, invalid records are quarantined with a reject reason, and the earliest
    valid record per id is kept. Missing keys get defaults, and decimals are rounded to their
    column's scale. The run report counts inserted, skipped and rejected records. Returns the
    dimension.
    """
    workspace = Workspace(spark, out_dir)
    records = parse_movie_records(read_table(spark, data_dir, API_RESPONSES))
    truncate_dependent_tables(workspace, MOVIES)
    reload_dimension(workspace, MOVIES, records, load_time)
    return workspace.table(MOVIES).read().drop("created_at")


@job
def load_movie_genres(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the bridge table between known movies and genres from the saved detail responses.

    Only each movie's latest valid response is used, even if it lists no genres. Unknown genres are
    quarantined without affecting the movie's other pairs. Returns the distinct pairs.
    """
    workspace = Workspace(spark, out_dir)
    movies, genres = (
        workspace.read_current(spec, data_dir) for spec in (MOVIES, GENRES)
    )
    reload_bridge(workspace, read_table(spark, data_dir, API_RESPONSES), movies, genres)
    return workspace.table(MOVIE_GENRES).read()


@job
def movie_insert_ignore(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Insert new movies from the saved pages into the dimension, and return each record's outcome.

    Existing movies are never updated. A record is rejected if invalid, skipped if its id is already
    in the table or in an earlier valid record, and inserted otherwise. Reruns are idempotent: they
    return the same outcomes and insert no duplicates.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.continued_table(MOVIES, data_dir)
    ledger = workspace.table(MOVIE_OUTCOMES)
    records = parse_movie_records(read_table(spark, data_dir, API_RESPONSES))
    counts = insert_with_ledger(
        table,
        ledger,
        records.withColumn("created_at", to_wall_clock(load_time)),
        refusal=when(isnotnull("reject_reason"), "rejected").otherwise("skipped"),
        refusals=("skipped", "rejected"),
    )
    workspace.report("movie_insert_ignore", **counts)
    return ledger.read().select("response_id", "entry_no", "movie_id", "outcome")


@job
def load_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Truncate the fact table and reload the viewer dimension with new sequential surrogate keys.

    New ids start after the highest id ever used. They are reserved before any rows are written, so
    an id is never assigned twice, even after an interrupted run.

    Ids are assigned in source id order, and the source id is kept as ``source_user_id``. Returns
    the dimension.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table(STORED_VIEWERS)
    used_ids = workspace.table(VIEWER_IDS_USED)
    viewers = read_table(spark, data_dir, VIEWERS)

    known_ids = union_all(
        df.select("user_id") for df in (viewers, table.read(), used_ids.read())
    )
    (max_id,) = known_ids.agg(coalesce(F.max("user_id"), lit(0))).first()
    renumbered = with_row_number(
        viewers.withColumnRenamed("user_id", "source_user_id"),
        ["source_user_id"],
        "user_id",
        start=max_id + 1,
    )
    used_ids.append(renumbered.agg(F.max("user_id").alias("user_id")))
    truncate_dependent_tables(workspace, VIEWERS)
    table.replace(renumbered.withColumn("created_at", to_wall_clock(load_time)))
    return table.read().select(
        "user_id", "source_user_id", "username", "age_group", "region"
    )
