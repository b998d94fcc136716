"""Input table specs and readers. Each table is stored as Parquet at ``<data_dir>/<name>.parquet``.

A spec's partitioning applies when a job writes its own copy; inputs may use any partition layout.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.actions import run_concurrently
from tallymill.operators.conform import conform, empty_table
from tallymill.sources import filesystem
from tallymill.sources.schema import Period, TableSpec, by_month
from tallymill.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

USER_LOGS = TableSpec(
    "user_logs",
    {
        "log_id": "bigint",
        "user_id": "bigint",
        "action_name": "string",
        "created_at": "timestamp_ntz",
    },
    key=("log_id",),
)
SHOP_SALES = TableSpec(
    "shop_sales",
    {
        "sale_id": "bigint",
        "sale_date": "date",
        "category": "string",
        "product": "string",
        "quantity": "int",
        "price": "int",
        "created_at": "timestamp_ntz",
    },
    key=("sale_id",),
    partitioning=by_month("sale_date"),
)
DAILY_BARS = TableSpec(
    "daily_bars",
    {
        "symbol": "string",
        "trade_date": "date",
        "open_price": "bigint",
        "high_price": "bigint",
        "low_price": "bigint",
        "close_price": "bigint",
        "volume": "bigint",
        "change_rate": "double",
    },
    key=("symbol", "trade_date"),
    partitioning=by_month("trade_date"),
)
BAR_UPDATES = TableSpec(
    "bar_updates",
    {"update_id": "bigint", **DAILY_BARS.columns, "received_at": "timestamp_ntz"},
    key=("update_id",),
)
LANDED_FILES = TableSpec(
    "landed_files",
    {
        "arrival_id": "bigint",
        "object_key": "string",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    key=("arrival_id",),
)
API_RESPONSES = TableSpec(
    "api_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "page_no": "int",
        "movie_id": "bigint",
        "league_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
)
MOVIES = TableSpec(
    "movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "original_title": "string",
        "release_date": "date",
        "overview": "string",
        "popularity": "decimal(10,3)",
        "vote_average": "decimal(3,1)",
        "vote_count": "bigint",
        "adult": "boolean",
        "created_at": "timestamp_ntz",
    },
    key=("movie_id",),
)
GENRES = TableSpec(
    "genres",
    {"genre_id": "bigint", "genre_name": "string", "created_at": "timestamp_ntz"},
    key=("genre_id",),
)
MOVIE_GENRES = TableSpec(
    "movie_genres",
    {"movie_id": "bigint", "genre_id": "bigint"},
    key=("movie_id", "genre_id"),
)
VIEWERS = TableSpec(
    "viewers",
    {
        "user_id": "bigint",
        "username": "string",
        "age_group": "string",
        "region": "string",
        "created_at": "timestamp_ntz",
    },
    key=("user_id",),
)
VIEW_LOGS = TableSpec(
    "view_logs",
    {
        "view_id": "bigint",
        "movie_id": "bigint",
        "user_id": "bigint",
        "view_date": "date",
        "rating": "decimal(3,1)",
        "view_count": "int",
        "created_at": "timestamp_ntz",
    },
    key=("view_id",),
    partitioning=by_month("view_date"),
    defers_merges=True,
)
VIEW_UPDATES = TableSpec(
    "view_updates",
    {"update_id": "bigint", "run_no": "int", **VIEW_LOGS.columns},
    key=("update_id",),
)
INPUTS = {
    spec.name: spec
    for spec in (
        USER_LOGS,
        SHOP_SALES,
        DAILY_BARS,
        BAR_UPDATES,
        LANDED_FILES,
        API_RESPONSES,
        MOVIES,
        GENRES,
        MOVIE_GENRES,
        VIEWERS,
        VIEW_LOGS,
        VIEW_UPDATES,
    )
}


def get_input_spec(name: str) -> TableSpec:
    """Return the spec of the named input table."""
    if name not in INPUTS:
        raise ValueError(
            f"There is no input table {name}; choose from {', '.join(INPUTS)}"
        )
    return INPUTS[name]


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, period: Period | None = None
) -> DataFrame:
    """Read an input table with its declared types, optionally filtered on its date column.

    The schema is inferred from the files, so a job that needs a missing column fails. Passing the
    declared schema to the reader would silently fill that column with nulls. Tables maintained by
    other jobs are read with all pending merges applied.
    """
    path = f"{data_dir}/{spec.name}.parquet"
    df = spark.read.parquet(path)
    is_stored_table = spec.partitioning and spec.partitioning.is_layout_of(df)
    if period:
        df = spec.partitioning.within(df, period)
    actual_types = dict(df.dtypes)
    expected_types = {
        name: dtype for name, dtype in spec.columns.items() if name in actual_types
    }
    if list(actual_types.items()) != list(expected_types.items()):
        df = conform(df, expected_types)
    return StoredTable(spark, spec, path).current(df, period) if is_stored_table else df


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether an input table exists."""
    return filesystem.exists(spark, f"{data_dir}/{spec.name}.parquet")


def read_table_or_empty(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read the input that seeds a stored table; empty if missing, as on a new installation."""
    if has_table(spark, data_dir, spec):
        return read_table(spark, data_dir, spec)
    logger.warning(
        "There is no table %s in %s, so history starts empty", spec.name, data_dir
    )
    return empty_table(spark, spec.columns)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, spec) for spec in specs)
    )
