"""Reports on the movie and genre catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, desc_nulls_last

from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.operators.joins import star_join
from tallymill.operators.ranking import top_k
from tallymill.operators.statistics import count_by
from tallymill.sources.inputs import GENRES, MOVIE_GENRES, MOVIES, read_table


@job
def movie_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bridge table to movie titles and genre names, dropping orphan rows.

    Returns one row per movie-genre pair, so movies with no genres are excluded.
    """
    dimensions = {
        "genre_id": read_table(spark, data_dir, GENRES).select(
            "genre_id", "genre_name"
        ),
        "movie_id": read_table(spark, data_dir, MOVIES).select("movie_id", "title"),
    }
    movie_genres = star_join(read_table(spark, data_dir, MOVIE_GENRES), dimensions)
    return movie_genres.select("movie_id", "genre_id", "title", "genre_name")


@job
def avg_genres_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of genres per movie, excluding movies with no genres.

    Returns one row with the movie-genre pair count, movie count and average. Only the bridge table
    is read, so orphan rows are included.
    """
    counts_by_movie = count_by(
        read_table(spark, data_dir, MOVIE_GENRES), ["movie_id"], "pairs"
    )
    return counts_by_movie.agg(
        sum_or_zero("pairs").alias("pair_count"),
        F.count("*").alias("movie_count"),
        avg("pairs").alias("avg_genres"),
    )


@job
def top_popular_movies(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """List the most popular movies.

    Ties are broken by lowest movie ID, and null popularity sorts last.
    """
    movies = read_table(spark, data_dir, MOVIES).select(
        "movie_id", "title", "release_date", "vote_average", "popularity"
    )
    return top_k(movies, [desc_nulls_last("popularity"), "movie_id"], count)


@job
def top_genres(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """List the genres with the most movies, grouping genres that share a name.

    Counts bridge table rows, including those with no matching movie. Ties are broken by name.
    """
    counts_by_genre = (
        count_by(read_table(spark, data_dir, MOVIE_GENRES), ["genre_id"], "pairs")
        .join(read_table(spark, data_dir, GENRES), "genre_id")
        .groupBy("genre_name")
        .agg(F.sum("pairs").alias("movie_count"))
    )
    return top_k(counts_by_genre, [desc("movie_count"), "genre_name"], count)
