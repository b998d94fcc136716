"""Analytical reports on the viewings fact table.

The fact table can be heavily skewed by movie or viewer. Where possible, viewings are pre-aggregated
by key before joining a dimension; otherwise ``star_join`` handles the skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from tallymill.functions.numbers import exact_mean, sum_or_zero
from tallymill.jobs import job
from tallymill.operators.joins import star_join
from tallymill.operators.ranking import top_k, top_k_per_key
from tallymill.operators.sizes import is_small
from tallymill.operators.statistics import count_by, value_distribution
from tallymill.plans.warehouse.star import calendar, get_calendar_period
from tallymill.sources.inputs import (
    GENRES,
    MOVIE_GENRES,
    MOVIES,
    VIEW_LOGS,
    VIEWERS,
    read_table,
    read_tables,
)
from tallymill.sources.scratch import Snapshot

# 2^13 HyperLogLog registers give the distinct count a standard error of about 1.2%.
AUDIENCE_SKETCH_BITS = 13
# Candidate viewings to join per requested preview row before falling back to the full table.
PREVIEW_TRIES = 100

_VIEWING_COLUMNS = (
    "view_id",
    "movie_id",
    "user_id",
    "view_date",
    "rating",
    "view_count",
)


def enrich_viewings(
    viewings: DataFrame, movies: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Replace movie and user IDs with the title and username, dropping unmatched viewings."""
    dimensions = {
        "user_id": viewers.select("user_id", "username"),
        "movie_id": movies.select("movie_id", "title"),
    }
    enriched = star_join(viewings.select(*_VIEWING_COLUMNS), dimensions)
    return enriched.select(
        "view_id", "title", "username", "view_date", "rating", "view_count"
    )


@job
def view_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each viewing with its movie title and username.

    Viewings with no matching movie or viewer are dropped; ``check_foreign_keys`` lists their keys.
    """
    return enrich_viewings(*read_tables(spark, data_dir, VIEW_LOGS, MOVIES, VIEWERS))


@job
def first_viewings(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Preview the first enriched viewings, ordered by ID.

    For a large table, the lowest IDs are joined first, which needs a scan but no shuffle. Falls
    back to joining the full table if too many of those have no matching movie or viewer.
    """
    viewings, *dimensions = read_tables(spark, data_dir, VIEW_LOGS, MOVIES, VIEWERS)
    if not is_small(viewings):
        candidates = viewings.orderBy("view_id").limit(count * PREVIEW_TRIES)
        preview = Snapshot(enrich_viewings(candidates, *dimensions), "first-viewings")
        if preview.count >= count:
            return top_k(preview.rows, ["view_id"], count)
    return top_k(enrich_viewings(viewings, *dimensions), ["view_id"], count)


@job
def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of viewings and their mean, minimum and maximum rating.

    Returns one row. Ratings are not weighted by view count.
    """
    return read_table(spark, data_dir, VIEW_LOGS).agg(
        F.count("*").alias("row_count"),
        exact_mean("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


@job
def view_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of view counts, as row counts and percentages.

    Null view counts form their own group, so the percentages sum to 100.
    """
    return value_distribution(read_table(spark, data_dir, VIEW_LOGS), "view_count")


@job
def top_viewed_titles(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most viewed titles, combining movies that share a title.

    Each title has its number of viewing rows (ignoring view count) and mean rating. Ties are broken
    by title.
    """
    per_movie = (
        read_table(spark, data_dir, VIEW_LOGS)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("view_rows"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("ratings"),
        )
    )
    mean_rating = try_divide(F.sum("rating_sum").cast("double"), F.sum("ratings"))
    per_title = (
        per_movie.join(read_table(spark, data_dir, MOVIES), "movie_id")
        .groupBy("title")
        .agg(F.sum("view_rows").alias("view_rows"), mean_rating.alias("avg_rating"))
    )
    return top_k(per_title, [desc("view_rows"), "title"], count)


@job
def top_movies_per_region(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most viewed movies in each region.

    Viewings with a matching movie and viewer are attributed to the viewer's region. Each movie has
    its number of viewings and mean rating in that region. Ties are broken by lowest movie ID.
    """
    viewings, viewers = read_tables(spark, data_dir, VIEW_LOGS, VIEWERS)
    regions = viewers.select("user_id", "region").dropna()
    per_movie = (
        star_join(
            viewings.select("view_id", "movie_id", "user_id", "rating"),
            {"user_id": regions},
        )
        .groupBy("region", "movie_id")
        .agg(F.count("*").alias("view_rows"), exact_mean("rating").alias("avg_rating"))
        .join(read_table(spark, data_dir, MOVIES), "movie_id")
    )
    ranked = top_k_per_key(
        per_movie, ["region"], [desc("view_rows"), "movie_id"], count
    )
    return ranked.select(
        "region", "place", "movie_id", "title", "view_rows", "avg_rating"
    )


@job
def viewing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of viewings per day.

    Days without viewings have a count of 0. Weekdays are numbered from 0 (Monday).
    """
    viewings = read_table(spark, data_dir, VIEW_LOGS).withColumnRenamed(
        "view_date", "date_id"
    )
    per_day = count_by(viewings, ["date_id"], "view_rows")
    return calendar(spark).join(per_day, "date_id", "left").fillna({"view_rows": 0})


@job
def weekend_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewings and days per quarter, split into weekends and weekdays.

    Divide viewings by days to get comparable daily rates. Every quarter in the date dimension is
    included, and viewings outside its range are excluded.
    """
    is_weekend = col("is_weekend")

    def sum_viewings_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("view_rows")))

    return (
        viewing_calendar(spark, data_dir)
        .groupBy("year", "quarter")
        .agg(
            count_if(is_weekend).alias("weekend_days"),
            count_if(~is_weekend).alias("weekday_days"),
            sum_viewings_if(is_weekend).alias("weekend_views"),
            sum_viewings_if(~is_weekend).alias("weekday_views"),
        )
    )


@job
def genre_audience_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewings, exact distinct viewers and mean rating by month, genre and age group.

    A viewing is counted once for each genre of its movie, and a null view count defaults to 1.

    Only viewings that match the movie, viewer and date dimensions are included. Null age groups
    form their own group.
    """
    viewings = read_table(
        spark, data_dir, VIEW_LOGS, get_calendar_period(spark)
    ).select(*_VIEWING_COLUMNS)
    bridge, movies, genres, viewers = read_tables(
        spark, data_dir, MOVIE_GENRES, MOVIES, GENRES, VIEWERS
    )
    # Collect genres into one small array per movie and explode it only after the fact table joins.
    genres_by_movie = (
        star_join(bridge, {"genre_id": genres}, "semi")
        .groupBy("movie_id")
        .agg(collect_list("genre_id").alias("genre_ids"))
        .join(movies, "movie_id", "semi")
    )
    age_groups = viewers.select("user_id", "age_group")
    measures = {
        "view_rows": F.count("*"),
        "total_views": F.sum(coalesce("view_count", lit(1))),
        "viewer_count": count_distinct("user_id"),
        "avg_rating": exact_mean("rating"),
    }
    return (
        star_join(viewings, {"movie_id": genres_by_movie, "user_id": age_groups})
        .withColumn("month_start", trunc("view_date", "month"))
        .withColumn("genre_id", explode("genre_ids"))
        .groupBy("month_start", "genre_id", "age_group")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(genres, "genre_id")
        .select("month_start", "genre_id", "age_group", "genre_name", *measures)
    )


@job
def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per movie using a HyperLogLog sketch.

    ``view_rows`` is exact. ``audience`` is the approximate distinct user count, which is nearly
    exact at low cardinality and within a few percent at high cardinality.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS))
    return (
        read_table(spark, data_dir, VIEW_LOGS)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("view_rows"),
            least(estimate, F.count("*")).alias("audience"),
        )
    )
