"""Baseline rating model: global mean + movie effect + viewer effect.

Each effect (bias term) is the sum of its residuals after subtracting the mean and the other effect,
divided by its rating count plus ``shrinkage``. This regularizes effects with few ratings towards 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from tallymill.operators.joins import star_join
from tallymill.sources.scratch import Snapshot

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
MOVIE_USER_KEY = ("movie_id", "user_id")

# Predictions benefit from weaker regularization than a published ranking requires.
PREDICTION_SHRINKAGE = 3.0

_PAIRS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class RatingSummary:
    """View logs aggregated to one row per movie-viewer pair.

    ``watched`` contains all pairs. ``rated`` contains the ``rated_count`` pairs that have a rating,
    with their rating count (``ratings``) and summed deviation from the ``mean`` (``excess``).
    """

    mean: float
    watched: DataFrame
    rated: DataFrame
    rated_count: int


@dataclass(frozen=True)
class BaselineEffects:
    """Fitted ``movie_effect`` and ``viewer_effect`` for the movies and viewers with ratings."""

    movies: DataFrame
    viewers: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join both effects on ``movie_id`` and ``user_id``; unmatched effects are null."""
        effects = {"movie_id": self.movies, "user_id": self.viewers}
        return star_join(df, effects, "left", broadcast=False)


def summarize_history(view_logs: DataFrame) -> RatingSummary:
    """Aggregate view logs by movie and viewer. With no ratings, the mean is the scale midpoint."""
    totals = Snapshot(
        view_logs.groupBy(*MOVIE_USER_KEY).agg(
            count("rating").alias("ratings"),
            F.sum("rating").cast("double").alias("total"),
        ),
        "rating-pairs",
        mean=try_divide(F.sum("total"), F.sum("ratings")),
        rated=count("total"),
    )
    rated_count = totals.figures["rated"]
    mean = (
        totals.figures["mean"] if rated_count else (LOWEST_RATING + HIGHEST_RATING) / 2
    )
    total_deviation = (col("total") - col("ratings") * mean).alias("excess")
    rated_pairs = totals.rows.filter("ratings > 0").select(
        *MOVIE_USER_KEY, "ratings", total_deviation
    )
    return RatingSummary(
        mean, totals.rows.select(*MOVIE_USER_KEY), rated_pairs, rated_count
    )


def estimate_effects(
    history: RatingSummary, shrinkage: float = PREDICTION_SHRINKAGE
) -> BaselineEffects:
    """Estimate the effects in three alternating passes: movies, viewers, then movies again.

    This matches the predictive accuracy of the exact solution at a fraction of the cost.
    """

    def fit_effects(
        key: str, output_col: str, pairs: DataFrame, other_effect: Column
    ) -> DataFrame:
        residual_sum = F.sum(col("excess") - col("ratings") * other_effect)
        effect = (residual_sum / (F.sum("ratings") + shrinkage)).alias(output_col)
        return Snapshot(pairs.groupBy(key).agg(effect), "effects").rows

    movie_effects = fit_effects("movie_id", "movie_effect", history.rated, lit(0))
    with_movie_effects = star_join(
        history.rated, {"movie_id": movie_effects}, broadcast=False
    )
    viewer_effects = fit_effects(
        "user_id", "viewer_effect", with_movie_effects, col("movie_effect")
    )
    with_viewer_effects = star_join(
        history.rated, {"user_id": viewer_effects}, broadcast=False
    )
    movie_effects = fit_effects(
        "movie_id", "movie_effect", with_viewer_effects, col("viewer_effect")
    )
    return BaselineEffects(movie_effects, viewer_effects)


def predict_rating(mean: float, *effect_cols: str) -> Column:
    """Return the mean plus the effects, clipped to the rating scale. Null effects count as 0."""
    rating = sum((zeroifnull(effect) for effect in effect_cols), lit(mean))
    return least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def get_partition_count(spark: SparkSession, pair_count: int) -> int:
    """Return the number of partitions to use for iterative passes over ``pair_count`` pairs."""
    return max(spark.sparkContext.defaultParallelism, pair_count // _PAIRS_PER_TASK)
