"""Star schema table definitions and foreign key relationships."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tallymill.functions.dates import date_parts
from tallymill.sources.inputs import (
    GENRES,
    MOVIE_GENRES,
    MOVIES,
    VIEW_LOGS,
    VIEWERS,
    read_tables,
)
from tallymill.sources.responses import ENTRY_ORDER
from tallymill.sources.schema import Period, TableSpec
from tallymill.sources.workspace import Workspace

# Default calendar bounds. These are session configs because all jobs must use the same date range.
CALENDAR_SETTINGS = {
    "spark.tallymill.calendar.firstDay": "2024-01-01",
    "spark.tallymill.calendar.lastDay": "2025-12-31",
}

CALENDAR = TableSpec(
    "calendar",
    {
        "date_id": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_id",),
)
STORED_VIEWERS = replace(
    VIEWERS, columns={**VIEWERS.columns, "source_user_id": "bigint"}
)
# Rows not written by an update have a null ``update_id``, so they lose ties on ``created_at``.
STORED_VIEWINGS = VIEW_LOGS.with_optional({"update_id": "bigint"})

# Audit tables with the load outcome of each input record. Each is truncated with its target table.
MOVIE_OUTCOMES = TableSpec(
    "movie_outcomes",
    {
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "entry_no": "int",
        "outcome": "string",
        "reject_reason": "string",
        **MOVIES.columns,
    },
    key=ENTRY_ORDER,
)
VIEWING_OUTCOMES = TableSpec(
    "viewing_outcomes",
    {"update_id": "bigint", "outcome": "string", **VIEW_LOGS.columns},
    key=("update_id",),
)
_LEDGERS = {MOVIES.name: MOVIE_OUTCOMES, VIEW_LOGS.name: VIEWING_OUTCOMES}

INPUT_TABLES = (MOVIES, GENRES, MOVIE_GENRES, VIEWERS, VIEW_LOGS)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` in ``child`` references the primary key of ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = (
    ForeignKey(MOVIE_GENRES, "movie_id", MOVIES),
    ForeignKey(MOVIE_GENRES, "genre_id", GENRES),
    ForeignKey(VIEW_LOGS, "movie_id", MOVIES),
    ForeignKey(VIEW_LOGS, "user_id", VIEWERS),
    ForeignKey(VIEW_LOGS, "view_date", CALENDAR),
)


def get_calendar_period(spark: SparkSession) -> Period:
    """Return the inclusive start and end dates of the date dimension."""
    start, end = (
        spark.conf.get(key, default) for key, default in CALENDAR_SETTINGS.items()
    )
    return date.fromisoformat(start), date.fromisoformat(end)


def calendar(spark: SparkSession) -> DataFrame:
    """Build the date dimension."""
    start_date, end_date = get_calendar_period(spark)
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_id")
    )
    return dates.withColumns(date_parts("date_id"))


def read_star_schema(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all six star schema tables, keyed by name."""
    tables = zip(INPUT_TABLES, read_tables(spark, data_dir, *INPUT_TABLES))
    return {spec.name: df for spec, df in tables} | {CALENDAR.name: calendar(spark)}


def truncate_dependent_tables(workspace: Workspace, spec: TableSpec) -> None:
    """Recursively truncate the audit and child tables of ``spec`` so a reload leaves no orphans."""
    if spec.name in _LEDGERS:
        workspace.table(_LEDGERS[spec.name]).clear()
    for fk in FOREIGN_KEYS:
        if fk.parent.name == spec.name:
            truncate_dependent_tables(workspace, fk.child)
            workspace.table(fk.child).clear()
