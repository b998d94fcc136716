"""Bias-adjusted movie ratings and per-view rating predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt

from tallymill.jobs import job
from tallymill.plans.ratings.effects import (
    MOVIE_USER_KEY,
    estimate_effects,
    predict_rating,
    summarize_history,
)
from tallymill.plans.ratings.exact_effects import solve_movie_effects
from tallymill.sources.inputs import VIEW_LOGS, read_table
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace


@job
def adjusted_movie_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = 10.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute each movie's rating, adjusted for viewer bias and small sample size.

    A raw mean overrates a movie seen only by viewers who rate highly. Each rating is modeled as the
    global mean plus a movie effect and a viewer effect, and ``adjusted_rating`` is the mean plus
    the movie effect. ``shrinkage`` acts as a prior of that many neutral ratings.
    """
    history = summarize_history(read_table(spark, data_dir, VIEW_LOGS))
    movie_effects = solve_movie_effects(history, shrinkage, tolerance)
    adjusted = col("movie_effect") + history.mean
    return movie_effects.select(
        "movie_id", "rating_count", adjusted.alias("adjusted_rating")
    )


@job
def rating_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = date(2025, 10, 1),
) -> DataFrame:
    """Predict a rating for each view on or after ``first_day``, training on earlier ratings.

    The report compares the holdout RMSE with that of a baseline that always predicts the mean.

    Each prediction is the global mean plus the movie and viewer effects, clipped to the range 1 to
    10. Cold-start movies and viewers get an effect of 0.
    """
    view_logs = read_table(spark, data_dir, VIEW_LOGS)
    is_training = col("view_date") < first_day
    history = summarize_history(view_logs.filter(is_training))

    holdout = view_logs.filter(~is_training).select(
        "view_id", *MOVIE_USER_KEY, "rating"
    )
    with_effects = estimate_effects(history).attach(holdout)
    predicted = predict_rating(history.mean, "movie_effect", "viewer_effect")

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("rating"), 2)))

    predictions = Snapshot(
        with_effects.select(*holdout.columns, predicted.alias("predicted_rating")),
        "predicted-ratings",
        held_out_ratings=count("rating"),
        rmse=compute_rmse(col("predicted_rating")),
        baseline_rmse=compute_rmse(lit(history.mean)),
    )
    Workspace(spark, out_dir).report("rating_prediction", **predictions.figures)
    return predictions.rows.drop("rating")
