"""Personalized movie recommendations with holdout evaluation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.jobs import job
from tallymill.operators.joins import star_join
from tallymill.plans.ratings.effects import (
    MOVIE_USER_KEY,
    BaselineEffects,
    estimate_effects,
    predict_rating,
    summarize_history,
)
from tallymill.plans.ratings.shortlists import recommend_top_unwatched
from tallymill.plans.ratings.tastes import (
    FACTOR_STEP,
    LatentFactors,
    interaction_score,
    fit_als,
    on_grid,
)
from tallymill.sources.inputs import MOVIES, VIEW_LOGS, VIEWERS, read_tables
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace

# Rated pairs are hashed into this many folds, one of which is held out for evaluation.
NUM_FOLDS = 10
SWEEPS, FINAL_SWEEPS = 10, 2


@job
def movie_recommendations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend the top-scoring unwatched movies in the catalog to each viewer.

    Cold-start viewers with no ratings get the movies rated best overall.

    The model is first trained with a 10% holdout. The report compares it with a non-personalized
    baseline on that holdout, using RMSE and each viewer's actual rating of their top-ranked holdout
    movie. The model is then refitted on all ratings.

    Returns ``count`` movies per viewer, best first, each with its title and ``predicted_rating``.
    """
    view_logs, movies, viewers = read_tables(
        spark, data_dir, VIEW_LOGS, MOVIES, VIEWERS
    )
    history = summarize_history(view_logs)
    is_holdout = pmod(xxhash64(*MOVIE_USER_KEY), lit(NUM_FOLDS)) == 0
    training = history.rated.filter(~is_holdout)
    holdout = history.rated.filter(is_holdout)

    effects = estimate_effects(replace(history, rated=training))
    factors = fit_als(_with_residuals(training, effects), SWEEPS)
    metrics = _compute_holdout_metrics(holdout, history.mean, effects, factors)
    Workspace(spark, out_dir).report("movie_recommendations", **metrics)

    effects = estimate_effects(history)
    factors = fit_als(
        _with_residuals(history.rated, effects), FINAL_SWEEPS, start=factors
    )
    movie_params = effects.movies.join(factors.movies.hint("merge"), "movie_id")
    catalog = movies.join(movie_params.hint("merge"), "movie_id", "left")
    recommendations = recommend_top_unwatched(
        viewers.join(factors.viewers.hint("merge"), "user_id", "left"),
        catalog.withColumn(
            "movie_effect", on_grid(col("movie_effect"), FACTOR_STEP**2)
        ),
        history.watched,
        count,
    ).join(effects.viewers.hint("merge"), "user_id", "left")
    predicted = predict_rating(history.mean, "score", "viewer_effect").alias(
        "predicted_rating"
    )
    predictions = Snapshot(
        recommendations.select("user_id", "place", "movie_id", predicted), "picks"
    ).rows
    with_titles = star_join(
        predictions, {"movie_id": movies.select("movie_id", "title")}
    )
    return with_titles.select(
        "user_id", "place", "movie_id", "title", "predicted_rating"
    )


def _with_residuals(rated_pairs: DataFrame, effects: BaselineEffects) -> DataFrame:
    """Add the baseline effects and the residual (``surprise``) of each pair's mean rating."""
    total_effect = zeroifnull("movie_effect") + zeroifnull("viewer_effect")
    return effects.attach(rated_pairs).withColumn(
        "surprise", expr("excess / ratings") - total_effect
    )


def _compute_holdout_metrics(
    holdout: DataFrame, mean: float, effects: BaselineEffects, factors: LatentFactors
) -> dict:
    rating = mean + expr("excess / ratings")
    baseline_score = zeroifnull("movie_effect")
    per_viewer = (
        factors.attach(_with_residuals(holdout, effects))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("pairs"),
            F.sum((col("surprise") - interaction_score()) ** 2).alias("personal_error"),
            F.sum(col("surprise") ** 2).alias("common_error"),
            max_by(
                rating, struct(baseline_score + interaction_score(), "movie_id")
            ).alias("personal_pick"),
            max_by(rating, struct(baseline_score, "movie_id")).alias("common_pick"),
        )
    )
    metrics = {"held_out_pairs": F.sum("pairs")}
    for model in ("personal", "common"):
        metrics[f"{model}_rmse"] = sqrt(F.sum(f"{model}_error") / F.sum("pairs"))
        metrics[f"{model}_top_rating"] = avg(
            when(col("pairs") > 1, col(f"{model}_pick"))
        )
    return dict(zip(metrics, per_viewer.agg(*metrics.values()).first()))
