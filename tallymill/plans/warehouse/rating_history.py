"""SCD Type 2 history of each movie's vote average across repeated API fetches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.actions import cached
from tallymill.functions.json_values import json_typed
from tallymill.jobs import job
from tallymill.operators.conform import conform
from tallymill.operators.joins import filter_by_ids, star_join
from tallymill.operators.merge import get_new_rows, upsert, upsert_columns
from tallymill.operators.numbering import with_row_number
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.warehouse.catalogue import MOVIE_PAGES
from tallymill.sources.inputs import API_RESPONSES, MOVIES, read_table
from tallymill.sources.responses import ENTRY_ORDER, read_entries
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.scratch import Snapshot
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace

# A late-arriving response can split an existing version, so intermediate observations are retained.
RATING_OBSERVATIONS = TableSpec(
    "movie_rating_observations",
    {
        **MOVIES.pick("movie_id", "vote_average"),
        **API_RESPONSES.pick("fetched_at", "response_id"),
        "entry_no": "int",
    },
    key=("movie_id", "fetched_at"),
    partitioning=by_month("fetched_at"),
)
RATING_HISTORY = TableSpec(
    "movie_rating_history",
    {
        "movie_id": "bigint",
        "version_no": "int",
        "vote_average": "decimal(3,1)",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("movie_id", "version_no"),
    partitioning=by_month("valid_from"),
)
# Responses applied to the history. Written last, so they are reprocessed after an interrupted run.
APPLIED_PAGES = TableSpec(
    "movie_rating_pages",
    API_RESPONSES.pick("response_id", "fetched_at"),
    key=("response_id", "fetched_at"),
    partitioning=by_month("fetched_at"),
)

_TIEBREAK_COLUMNS = ("response_id", "entry_no")


@job
def movie_rating_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each movie's vote average.

    Unlike the movie dimension, which keeps only a movie's first record, this uses every entry with
    an integer ID and a vote average from 0 to 10, keeping the last per movie and fetch time. A
    version is valid from its first fetch until the next version starts; the latest is open-ended.

    Late-arriving and duplicate responses are accepted in any run. Each run parses only new
    responses and rebuilds only the affected movies. Returns the full history.
    """
    workspace = Workspace(spark, out_dir)
    tables = map(workspace.table, (APPLIED_PAGES, RATING_OBSERVATIONS, RATING_HISTORY))
    applied_pages_table, observations_table, history_table = tables
    pages = read_table(spark, data_dir, API_RESPONSES).filter(
        f"endpoint = '{MOVIE_PAGES.endpoint}'"
    )
    page_keys = pages.select(*APPLIED_PAGES.key)
    new_page_keys = Snapshot(
        get_new_rows(applied_pages_table.read(), page_keys, APPLIED_PAGES.key),
        "new-pages",
    ).rows

    upsert_latest = partial(
        upsert_columns,
        keys=RATING_OBSERVATIONS.key,
        columns=["vote_average"],
        version=_TIEBREAK_COLUMNS,
    )
    with cached(
        observed_ratings(filter_by_ids(pages, new_page_keys.select("response_id")))
    ) as new_observations:
        observations_table.upsert_differences(new_observations, upsert_latest)
        movies = Snapshot(
            new_observations.select("movie_id").distinct(), "listed-movies"
        ).rows
    affected_observations = star_join(
        observations_table.read(), {"movie_id": movies}, "semi"
    )
    _replace_versions(history_table, movies, rating_versions(affected_observations))
    applied_pages_table.insert_new(new_page_keys)
    return history_table.read()


def observed_ratings(responses: DataFrame) -> DataFrame:
    """Return the last valid vote average per movie and fetch time."""
    vote_average = col("entry.vote_average")
    ratings = (
        read_entries(responses, MOVIE_PAGES)
        .filter(json_typed(vote_average, "decimal(38,35)").between(0, 10))
        .withColumn("movie_id", json_typed(col("entry.id"), "bigint"))
        .select(
            "movie_id",
            json_typed(vote_average, "decimal(3,1)").alias("vote_average"),
            *ENTRY_ORDER,
        )
    )
    return latest_per_key(
        ratings.dropna(subset="movie_id"), RATING_OBSERVATIONS.key, _TIEBREAK_COLUMNS
    )


def rating_versions(observations: DataFrame) -> DataFrame:
    """Collapse each movie's consecutive observations with the same vote average into one version.

    Lag and lead are computed with self-joins on row number, because a window would put all
    observations of a frequently fetched movie into a single task.
    """

    def with_offset_value(
        df: DataFrame, offset: int, column: str, output_column: str
    ) -> DataFrame:
        shifted_number = (col("number") - offset).alias("number")
        shifted_df = df.select(
            "movie_id", shifted_number, col(column).alias(output_column)
        )
        return df.join(shifted_df, ["movie_id", "number"], "left")

    ratings = observations.select(
        "movie_id", "vote_average", col("fetched_at").alias("valid_from")
    )
    sort_columns = ["movie_id", "valid_from"]
    lagged_ratings = with_offset_value(
        with_row_number(ratings, sort_columns, "number"), -1, "vote_average", "previous"
    )
    changes = lagged_ratings.filter("vote_average IS DISTINCT FROM previous").select(
        ratings.columns
    )
    versions = with_row_number(changes, sort_columns, "number")
    first_row_numbers = versions.groupBy("movie_id").agg(F.min("number").alias("first"))
    intervals = star_join(
        with_offset_value(versions, 1, "valid_from", "valid_to"),
        {"movie_id": first_row_numbers},
    )
    return intervals.withColumn("version_no", col("number") - col("first") + 1)


def _replace_versions(
    history_table: StoredTable, movies: DataFrame, versions: DataFrame
) -> None:
    """Upsert changed versions of ``movies``. A null vote average marks a version for deletion."""
    old_versions = star_join(history_table.read(), {"movie_id": movies}, "semi")
    new_versions = conform(versions, RATING_HISTORY.columns)
    key_columns = list(RATING_HISTORY.key)
    tombstones = old_versions.join(new_versions, key_columns, "anti").withColumn(
        "vote_average", lit(None)
    )
    history_table.upsert(
        new_versions.subtract(old_versions).unionByName(tombstones),
        lambda stored_df, changes_df: upsert(stored_df, changes_df, key_columns).dropna(
            subset="vote_average"
        ),
    )
