"""Flatten football API responses into league, fixture and standings tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, min_by, size, struct, when

from tallymill.functions.json_values import (
    is_absent,
    json_quoted_integer,
    json_text,
    json_typed,
)
from tallymill.jobs import job
from tallymill.operators.ranking import latest_per_key, top_k_per_key
from tallymill.sources.csv_files import write_csv
from tallymill.sources.inputs import API_RESPONSES, read_table
from tallymill.sources.responses import (
    ENTRY_ORDER,
    RESPONSE_ORDER,
    Feed,
    explode_entries,
    parse_responses,
    read_entries,
)
from tallymill.sources.workspace import Workspace

# Maps output column names to API field names for the standings columns other than rank and team.
STANDING_FIGURES = {
    "points": "intPoints",
    "played": "intPlayed",
    "won": "intWin",
    "drawn": "intDraw",
    "lost": "intLoss",
    "goals_for": "intGoalsFor",
    "goals_against": "intGoalsAgainst",
    "goal_difference": "intGoalDifference",
}

LEAGUES = Feed("leagues", "countries", ("idLeague", "strLeague", "strSport"))
FIXTURES = Feed(
    "fixtures",
    "events",
    ("dateEvent", "strTime", "strHomeTeam", "strAwayTeam", "strVenue", "strLeague"),
)
STANDINGS = Feed(
    "standings", "table", ("intRank", "strTeam", *STANDING_FIGURES.values())
)


@job
def football_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league lookup table from the latest entry for each league.

    Failed or malformed responses and entries without an integer ID are skipped. A name or sport
    missing from the latest entry is not filled in from older entries.
    """
    entries = read_entries(read_table(spark, data_dir, API_RESPONSES), LEAGUES).select(
        json_quoted_integer(_value("idLeague"), "bigint").alias("league_id"),
        json_text(_value("strLeague")).alias("league_name"),
        json_text(_value("strSport")).alias("sport"),
        *ENTRY_ORDER,
    )
    valid_entries = entries.filter(isnotnull("league_id"))
    return latest_per_key(valid_entries, ["league_id"], ENTRY_ORDER).drop(*ENTRY_ORDER)


def flatten_fixtures(responses: DataFrame) -> DataFrame:
    """Return one row per match entry that has the date, home team and away team fields."""

    def parse_optional_text(key: str) -> Column:
        return when(is_absent(_value(key)), "").otherwise(json_text(_value(key)))

    matches = read_entries(responses, FIXTURES)
    for key in ("dateEvent", "strHomeTeam", "strAwayTeam"):
        matches = matches.filter(~is_absent(_value(key)))
    return matches.select(
        "response_id",
        "entry_no",
        json_typed(_value("dateEvent"), "date").alias("match_date"),
        parse_optional_text("strTime").alias("match_time"),
        json_text(_value("strHomeTeam")).alias("home_team"),
        json_text(_value("strAwayTeam")).alias("away_team"),
        parse_optional_text("strVenue").alias("venue"),
        parse_optional_text("strLeague").alias("league_name"),
    )


@job
def football_fixtures_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date | None = None,
    leagues: Sequence[str] | None = None,
) -> DataFrame:
    """Export fixtures under the run date (default: today), optionally filtered by league.

    Returns one row per match entry, keyed by ``response_id`` and ``entry_no``. The date and both
    team fields must be present. An absent time, venue or league defaults to the empty string, and
    an invalid date becomes null.
    """
    fixtures = flatten_fixtures(read_table(spark, data_dir, API_RESPONSES))
    if leagues is not None:
        fixtures = fixtures.filter(col("league_name").isin(*leagues))
    return _save_and_export(Workspace(spark, out_dir), "fixtures", fixtures, run_date)


@job
def football_standings_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export typed league standings under the run date (default: today).

    Returns one row per entry in every standings snapshot. Quoted integers are accepted, and
    non-integer statistics become null. Values are not corrected or recomputed, so the goal
    difference may be inconsistent with the goals for and against.
    """
    entries = read_entries(read_table(spark, data_dir, API_RESPONSES), STANDINGS)
    standings = entries.select(
        "response_id", "entry_no", "league_id", *_standing_columns()
    )
    return _save_and_export(Workspace(spark, out_dir), "standings", standings, run_date)


@job
def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current standings with rank and point gains since the previous snapshot.

    The two latest non-empty snapshots are compared by team. Gains are null for new teams and for
    leagues with only one snapshot. If a team appears twice in a snapshot, its first entry is used.
    """
    responses = read_table(spark, data_dir, API_RESPONSES).filter(
        isnotnull("league_id")
    )
    snapshots = parse_responses(responses, STANDINGS).filter(size("entries") > 0)
    latest_two = top_k_per_key(
        snapshots, ["league_id"], [*map(desc, RESPONSE_ORDER)], 2
    )
    entries = explode_entries(latest_two).select(
        "league_id", "place", "entry_no", *_standing_columns()
    )

    def get_first_entry(snapshot_rank: int) -> Column:
        position = when(col("place") == snapshot_rank, col("entry_no"))
        return min_by(struct("team_rank", "points"), position)

    def subtract_columns(left: str, right: str) -> Column:
        return col(left).cast("bigint") - col(right)

    return (
        entries.filter(isnotnull("team"))
        .groupBy("league_id", "team")
        .agg(get_first_entry(1).alias("now"), get_first_entry(2).alias("before"))
        .filter(isnotnull("now"))
        .select(
            "league_id",
            "team",
            "now.*",
            subtract_columns("before.team_rank", "now.team_rank").alias(
                "places_gained"
            ),
            subtract_columns("now.points", "before.points").alias("points_gained"),
        )
    )


def _save_and_export(
    workspace: Workspace, name: str, df: DataFrame, run_date: date | None
) -> DataFrame:
    table = workspace.save(df, "tables", f"{name}.parquet")
    write_csv(table, workspace.dated_export(name, run_date), bom=True)
    return table


def _value(key: str) -> Column:
    return col(f"entry.{key}")


def _standing_columns() -> list[Column]:
    return [
        json_quoted_integer(_value("intRank"), "int").alias("team_rank"),
        json_text(_value("strTeam")).alias("team"),
        *(
            json_quoted_integer(_value(key), "int").alias(name)
            for name, key in STANDING_FIGURES.items()
        ),
    ]
