"""The seven analytics models: six cleaned copies of the star schema tables, plus the movie mart."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, count, lit, sort_array

from tallymill.actions import run_concurrently
from tallymill.functions.numbers import band
from tallymill.jobs import job
from tallymill.operators.conform import conform, union_all
from tallymill.operators.joins import star_join
from tallymill.operators.merge import filter_after_watermark, get_high_watermark
from tallymill.operators.statistics import null_counts
from tallymill.plans.warehouse.star import CALENDAR, read_star_schema
from tallymill.sources.csv_files import read_export, read_header, write_csv
from tallymill.sources.inputs import (
    GENRES,
    MOVIE_GENRES,
    MOVIES,
    VIEW_LOGS,
    VIEWERS,
    read_tables,
)
from tallymill.sources.schema import TableSpec
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace

# Minimum vote average for each rating category, and the fallback category for all other movies.
RATING_CATEGORIES = {8: "Excellent", 7: "Good", 6: "Average"}
LOWEST_CATEGORY = "Poor"

DIM_MOVIE = TableSpec(
    "dim_movie", MOVIES.without("overview", "adult", "created_at"), MOVIES.key
)
DIM_GENRE = TableSpec("dim_genre", GENRES.without("created_at"), GENRES.key)
MOVIE_GENRE = replace(MOVIE_GENRES, name="movie_genre")
DIM_DATE = replace(CALENDAR, name="dim_date")
DIM_USER = replace(VIEWERS, name="dim_user")
FACT_VIEWLOG = replace(VIEW_LOGS, name="fact_viewlog")
MOVIE_WITH_GENRE = TableSpec(
    "movie_with_genre",
    {
        **MOVIES.pick("movie_id", "title", "release_date", "vote_average"),
        "genres": "string",
        "genre_count": "bigint",
        "rating_category": "string",
    },
    MOVIES.key,
)

# (model, source table) pairs for the models copied from the star schema.
COPIED_MODELS = (
    (DIM_MOVIE, MOVIES),
    (DIM_GENRE, GENRES),
    (MOVIE_GENRE, MOVIE_GENRES),
    (DIM_DATE, CALENDAR),
    (DIM_USER, VIEWERS),
    (FACT_VIEWLOG, VIEW_LOGS),
)
MODELS = {
    spec.name: spec for spec in (*(spec for spec, _ in COPIED_MODELS), MOVIE_WITH_GENRE)
}


def build_movie_mart(
    movies: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Enrich movies with sorted genre names (null if none), genre count and rating category."""
    # Only known genres are collected, so list size is bounded by the genre dimension.
    genre_lists = (
        star_join(movie_genres, {"genre_id": genres})
        .groupBy("movie_id")
        .agg(
            array_join(sort_array(collect_list("genre_name")), ", ").alias("genres"),
            count("*").alias("genre_count"),
        )
    )
    rating_category = band(
        col("vote_average"), RATING_CATEGORIES, below=LOWEST_CATEGORY
    )
    return (
        movies.join(genre_lists, "movie_id", "left")
        .fillna({"genre_count": 0})
        .withColumn("rating_category", rating_category)
        .select(*MOVIE_WITH_GENRE.columns)
    )


def build_mart_from_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Build the movie mart from a mapping of model names to DataFrames."""
    return build_movie_mart(
        models[DIM_MOVIE.name], models[MOVIE_GENRE.name], models[DIM_GENRE.name]
    )


def define_models(star_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all models as lazy queries over the star schema, keyed by name."""
    models = {
        spec.name: conform(star_tables[source.name], spec.columns)
        for spec, source in COPIED_MODELS
    }
    return {**models, MOVIE_WITH_GENRE.name: build_mart_from_models(models)}


def get_model_table(
    workspace: Workspace, spec: TableSpec, starts_as: DataFrame | None = None
) -> StoredTable:
    """Return a model's table, which is stored separately from its source tables."""
    return workspace.table(spec, area="models", starts_as=starts_as)


def read_stored_models(
    workspace: Workspace, required: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Read the stored models, keyed by name. Raises if a ``required`` model is missing."""
    models = {
        name: workspace.stored(spec, area="models") for name, spec in MODELS.items()
    }
    if missing := [name for name in required if models[name] is None]:
        raise FileNotFoundError(
            f"Models are not stored in {workspace.root}: {', '.join(missing)}"
        )
    return {name: df for name, df in models.items() if df is not None}


def resolve_models(workspace: Workspace, data_dir: str) -> dict[str, DataFrame]:
    """Return all models, falling back to the sources only for those that are not stored."""
    stored_models = read_stored_models(workspace)
    if len(stored_models) == len(MODELS):
        return stored_models
    return define_models(read_star_schema(workspace.spark, data_dir)) | stored_models


def write_exports(
    workspace: Workspace, models: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each model's CSV export, then read the exports back and return them by name."""

    def export_model(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, workspace.path("exports", name))
        return read_export(workspace.spark, workspace.path("exports", name), df.schema)

    tasks = (partial(export_model, *item) for item in models.items())
    return dict(zip(models, run_concurrently(workspace.spark, *tasks)))


def store_models(
    workspace: Workspace,
    star_tables: Mapping[str, DataFrame],
    *,
    views: Sequence[str] = (),
    reloaded: bool = False,
) -> dict[str, DataFrame]:
    """Materialize the six copied models concurrently, then the mart, and return all by name.

    Models listed in ``views`` become temporary views instead of tables. An existing fact table is
    loaded incrementally from its ``created_at`` high watermark. If the star schema was just
    ``reloaded``, it is copied in full instead, without a shuffle since both tables share a layout.
    """
    models = define_models(star_tables)
    if unknown_models := set(views) - set(models):
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown_models))}")

    def materialize(spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.name in views:
            df.createOrReplaceTempView(spec.name)
            return workspace.spark.table(spec.name)
        table = get_model_table(workspace, spec)
        if spec is FACT_VIEWLOG and table.exists() and not reloaded:
            table.upsert(
                filter_after_watermark(
                    df, "created_at", get_high_watermark(table.read(), "created_at")
                )
            )
            table.compact()
        else:
            table.replace(df, shuffle=not reloaded)
        return table.read()

    tasks = {
        spec.name: partial(materialize, spec, models[spec.name])
        for spec, _ in COPIED_MODELS
    }
    stored_models = dict(zip(tasks, run_concurrently(workspace.spark, *tasks.values())))
    return {
        **stored_models,
        MOVIE_WITH_GENRE.name: materialize(
            MOVIE_WITH_GENRE, build_mart_from_models(stored_models)
        ),
    }


@job
def movie_with_genre(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build and store the movie mart: one row per movie with its genres and rating category.

    Genre names are sorted and comma-separated, or null for a movie with no genres. The category is
    Excellent for a vote average >= 8, Good for >= 7, Average for >= 6, and Poor otherwise.
    """
    table = get_model_table(Workspace(spark, out_dir), MOVIE_WITH_GENRE)
    table.replace(
        build_movie_mart(*read_tables(spark, data_dir, MOVIES, MOVIE_GENRES, GENRES))
    )
    return table.read()


@job
def warehouse_models(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    views: Sequence[str] = (),
) -> DataFrame:
    """Build all models and return the row count and null count for each column.

    Models are stored under ``models``, except those listed in ``views``, which become temporary
    views. The fact model is fully loaded on the first run and incrementally after that.
    """
    models = store_models(
        Workspace(spark, out_dir), read_star_schema(spark, data_dir), views=views
    )
    return union_all(
        null_counts(df).select(lit(name).alias("model"), "*")
        for name, df in models.items()
    )


@job
def export_models(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export every model to CSV and return the header and record count read from each export.

    The files are plain UTF-8 in database COPY format: quotes are escaped by doubling, nulls are
    empty fields, empty strings are quoted, and booleans are t and f.

    Models stored in ``out_dir`` are exported as is, including merged view log updates. The rest
    are computed from ``data_dir``, which is not read if all models are stored.
    """
    workspace = Workspace(spark, out_dir)

    def summarize_export(name: str, export_df: DataFrame) -> DataFrame:
        return export_df.select(
            lit(name).alias("model"),
            lit(read_header(spark, workspace.path("exports", name))).alias(
                "header_line"
            ),
            count("*").alias("record_count"),
        )

    exports = write_exports(workspace, resolve_models(workspace, data_dir))
    return union_all(
        run_concurrently(
            spark, *(partial(summarize_export, *item) for item in exports.items())
        )
    )
