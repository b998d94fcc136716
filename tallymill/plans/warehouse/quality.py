"""Data tests for the models and integrity checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.jobs import job
from tallymill.operators.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    failing_ids,
    orphan_keys,
    run_checks,
)
from tallymill.operators.conform import union_all
from tallymill.operators.statistics import count_tables
from tallymill.plans.warehouse.facts import REQUIRED_COLUMNS
from tallymill.plans.warehouse.models import (
    LOWEST_CATEGORY,
    MODELS,
    RATING_CATEGORIES,
    resolve_models,
    read_stored_models,
)
from tallymill.plans.warehouse.star import FOREIGN_KEYS, ForeignKey, read_star_schema
from tallymill.sources.inputs import VIEW_UPDATES, read_table
from tallymill.sources.workspace import Workspace

DATA_TESTS = {
    "dim_movie": (
        Unique("movie_id"),
        NotNull("movie_id"),
        NotNull("title"),
        NotNull("vote_average"),
    ),
    "dim_genre": (Unique("genre_id"), NotNull("genre_id"), NotNull("genre_name")),
    "dim_user": (Unique("user_id"), NotNull("user_id"), NotNull("username")),
    "movie_with_genre": (
        Unique("movie_id"),
        NotNull("movie_id"),
        NotNull("genres"),
        NotNull("rating_category"),
        AcceptedValues(
            "rating_category", (*RATING_CATEGORIES.values(), LOWEST_CATEGORY)
        ),
    ),
}


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all data tests and return one row per test. Failures are reported, not raised."""
    return union_all(
        run_checks(models[name], checks).select(lit(name).alias("model"), "*")
        for name, checks in DATA_TESTS.items()
    )


@job
def warehouse_data_tests(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the declared data tests on the models and count the failures per test.

    Models stored in ``out_dir`` are tested as is. The rest are computed from ``data_dir``.

    Keys must be unique and non-null, names and ratings non-null, and rating categories one of the
    four accepted values. Returns one row for each of the fifteen tests, whether it passed or failed.
    """
    return run_data_tests(resolve_models(Workspace(spark, out_dir), data_dir))


@job
def check_stored_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the IDs that fail each data test in the stored models.

    This read-only check detects a bad build without the source data, and raises only if a tested
    model is not stored. Returns one row per test and ID with its ``failing_rows`` count.
    """
    models = read_stored_models(Workspace(spark, out_dir), required=DATA_TESTS)
    return union_all(
        failing_ids(models[name], checks, *MODELS[name].key).select(
            lit(name).alias("model"), "*"
        )
        for name, checks in DATA_TESTS.items()
    )


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the bridge and fact tables, and count the rows per key.

    Files enforce no constraints, and the tables are copied at different times. Bridge rows must
    reference an existing movie and genre, and view logs an existing movie, viewer and calendar
    date. Returns no rows if referential integrity holds.
    """
    star_tables = read_star_schema(spark, data_dir)

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_df = star_tables[fk.child.name]
        parent_df = star_tables[fk.parent.name]
        return orphan_keys(child_df, fk.column, parent_df, *fk.parent.key).select(
            lit(fk.child.name).alias("child_table"),
            lit(fk.column).alias("child_column"),
            col(fk.column).cast("string").alias("missing_key"),
            "orphan_rows",
        )

    return union_all(map(find_orphans, FOREIGN_KEYS))


@job
def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the incoming view logs before they are loaded.

    Returns one test result each for view ID, movie, viewer and date.
    """
    updates = read_table(spark, data_dir, VIEW_UPDATES)
    return run_checks(updates, [NotNull(column) for column in REQUIRED_COLUMNS])


@job
def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table as a post-load sanity check.

    Includes the five input tables and the generated calendar.
    """
    return count_tables(read_star_schema(spark, data_dir), "table_name")
