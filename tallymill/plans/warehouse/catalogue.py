"""Parse saved movie catalogue API responses into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    transform,
    when,
)

from tallymill.functions.json_values import has_value, is_absent, json_text, json_typed
from tallymill.jobs import job
from tallymill.operators.ranking import latest_per_key
from tallymill.sources.inputs import API_RESPONSES, MOVIES, read_table
from tallymill.sources.responses import (
    ENTRY_ORDER,
    RESPONSE_ORDER,
    Feed,
    explode_entries,
    parse_responses,
    read_entries,
)
from tallymill.sources.saved_responses import read_saved_responses
from tallymill.sources.workspace import Workspace

# Maximum string lengths in the dimension tables, in characters.
TITLE_LIMIT, GENRE_NAME_LIMIT = 255, 50

# Defaults for keys missing from a movie record. Explicit nulls are preserved.
MOVIE_DEFAULTS = {
    "overview": "",
    "popularity": 0,
    "vote_average": 0,
    "vote_count": 0,
    "adult": False,
}

_MOVIE_COLUMNS = MOVIES.without("created_at")
_MOVIE_JSON_KEYS = {
    name: "id" if name == "movie_id" else name for name in _MOVIE_COLUMNS
}

MOVIE_PAGES = Feed("movie_page", "results", tuple(_MOVIE_JSON_KEYS.values()))
MOVIE_DETAILS = Feed("movie_detail", "genres", ("id",))
GENRE_LISTS = Feed("genre_list", "genres", ("id", "name"))


def parse_movie_records(responses: DataFrame) -> DataFrame:
    """Parse movie pages into typed records with arrival order and a nullable ``reject_reason``."""
    return cast_movie_entries(read_entries(responses, MOVIE_PAGES))


def cast_movie_entries(entries: DataFrame) -> DataFrame:
    """Cast and validate movie page entries, applying defaults for missing keys."""
    raw_cols = {name: col(f"entry.{key}") for name, key in _MOVIE_JSON_KEYS.items()}
    typed_cols = {
        name: json_typed(raw_cols[name], dtype)
        for name, dtype in _MOVIE_COLUMNS.items()
    }
    for name, default in MOVIE_DEFAULTS.items():
        fallback = lit(default).cast(_MOVIE_COLUMNS[name])
        typed_cols[name] = when(is_absent(raw_cols[name]), fallback).otherwise(
            typed_cols[name]
        )

    is_populated = {name: has_value(value) for name, value in raw_cols.items()}
    is_populated["release_date"] = json_text(raw_cols["release_date"]) != ""
    reject_rules = {
        "missing_movie_id": ~is_populated["movie_id"],
        "missing_title": ~is_populated["title"],
        "missing_original_title": is_absent(raw_cols["original_title"]),
        **{f"bad_{name}": is_populated[name] & isnull(name) for name in typed_cols},
        **{
            f"long_{name}": length(name) > TITLE_LIMIT
            for name in ("title", "original_title")
        },
    }
    return entries.withColumns(typed_cols).select(
        *ENTRY_ORDER, "page_no", *typed_cols, _first_reject_reason(reject_rules)
    )


def parse_genre_records(responses: DataFrame) -> DataFrame:
    """Parse genre lists into typed records with arrival order and a nullable ``reject_reason``."""
    reject_rules = {
        "bad_genre_id": isnull("genre_id"),
        "missing_genre_name": isnull("genre_name"),
        "long_genre_name": length("genre_name") > GENRE_NAME_LIMIT,
    }
    entries = read_entries(responses, GENRE_LISTS).select(
        *ENTRY_ORDER,
        json_typed(col("entry.id"), "bigint").alias("genre_id"),
        json_text(col("entry.name")).alias("genre_name"),
    )
    return entries.select("*", _first_reject_reason(reject_rules))


def get_latest_movie_details(responses: DataFrame) -> DataFrame:
    """Return ``genre_ids`` from each movie's latest valid detail response. Invalid ids are null."""
    genre_ids = transform("entries", lambda entry: json_typed(entry["id"], "bigint"))
    details = parse_responses(
        responses.filter(isnotnull("movie_id")), MOVIE_DETAILS
    ).select("movie_id", *RESPONSE_ORDER, genre_ids.alias("genre_ids"))
    return latest_per_key(details, ["movie_id"], RESPONSE_ORDER).drop("fetched_at")


@job
def movie_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paginated movie listings into typed records, with a reject reason for invalid ones.

    This previews ``load_movies`` without writing anything. A record is rejected if its id or a
    title is missing, or if a value has the wrong type or does not fit its column.
    """
    return parse_movie_records(read_table(spark, data_dir, API_RESPONSES))


@job
def read_saved_pages(
    spark: SparkSession, page_folder: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flatten movie listings saved as JSON files, one page per file, into typed records.

    Records and reject reasons are the same as in ``movie_page_records``. The page number, id and
    fetch time are parsed from file names such as ``page-3_id-17_at-20251001T093000.json``. Each
    part is optional: the id defaults to a hash of the path, and the time to the file's timestamp.
    Files that are not a single well-formed JSON object are listed under ``rejects/saved_pages``.
    """
    pages = read_saved_responses(spark, page_folder, MOVIE_PAGES)
    workspace = Workspace(spark, out_dir)
    malformed_count = workspace.set_aside(
        "saved_pages", pages.filter("NOT is_usable").select("file")
    )
    workspace.report("read_saved_pages", malformed=malformed_count)
    return cast_movie_entries(explode_entries(pages))


def _first_reject_reason(reject_rules: dict[str, Column]) -> Column:
    reasons = (when(condition, reason) for reason, condition in reject_rules.items())
    return coalesce(*reasons).alias("reject_reason")
