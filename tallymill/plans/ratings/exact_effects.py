"""Exact solver for the movie effects of the baseline rating model.

Substituting the viewer equations into the movie equations gives a symmetric positive definite
system. It is solved by conjugate gradient, with vectors as DataFrames and two joins per
matrix-vector product. Alternating updates can take hundreds of passes to reach the same accuracy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymill.actions import cached
from tallymill.operators.joins import SaltedKey
from tallymill.operators.sizes import is_small
from tallymill.plans.ratings.effects import (
    MOVIE_USER_KEY,
    RatingSummary,
    get_partition_count,
)
from tallymill.sources.scratch import Snapshot

# Usually converges in under ten iterations. At this limit, raise instead of returning inexact results.
_MAX_ITERATIONS = 500


def solve_movie_effects(
    history: RatingSummary, shrinkage: float, tolerance: float
) -> DataFrame:
    """Return each rated movie's ``rating_count`` and ``movie_effect``, accurate to ``tolerance``."""
    if shrinkage <= 0 or tolerance <= 0:
        raise ValueError("The shrinkage and the tolerance must be positive")
    movie_key, viewer_key = (
        SaltedKey.measure(history.rated, key) for key in MOVIE_USER_KEY
    )
    by_movie = _repartition_and_sort(history, movie_key)
    by_viewer = _repartition_and_sort(history, viewer_key)
    weight = F.sum("ratings") + shrinkage

    def compute_viewer_term(directions: DataFrame) -> DataFrame:
        if is_small(directions):
            # A broadcast join keeps the viewer partitioning, avoiding a shuffle in the aggregation.
            joined = by_viewer.join(directions, "movie_id")
        else:
            joined = movie_key.join(by_movie, directions)
        shift = (F.sum(expr("ratings * direction")) / weight).alias("shift")
        viewer_shifts = joined.groupBy("user_id").agg(shift)
        viewer_term = F.sum(expr("ratings * shift")).alias("absorbed")
        return (
            viewer_key.join(by_viewer, viewer_shifts)
            .groupBy("movie_id")
            .agg(viewer_term)
        )

    with cached(by_movie), cached(by_viewer):
        initial_viewer_effects = by_viewer.groupBy("user_id").agg(
            (F.sum("excess") / weight).alias("viewer_effect"),
            (shrinkage / weight).alias("slack"),
        )
        equations = (
            viewer_key.join(by_viewer, initial_viewer_effects)
            .groupBy("movie_id")
            .agg(
                F.sum("ratings").alias("rating_count"),
                weight.alias("weight"),
                (F.sum(expr("ratings * slack")) + shrinkage).alias("margin"),
                F.sum(expr("excess - ratings * viewer_effect")).alias("residual"),
            )
        )
        return _solve_conjugate_gradient(equations, compute_viewer_term, tolerance)


def _repartition_and_sort(history: RatingSummary, key: SaltedKey) -> DataFrame:
    """Partition and sort the rated pairs by the salted join key to avoid reshuffling them later."""
    num_partitions = get_partition_count(
        history.rated.sparkSession, history.rated_count
    )
    partitioned = key.spread(history.rated, MOVIE_USER_KEY).repartition(
        num_partitions, *key.columns
    )
    return partitioned.sortWithinPartitions(*key.columns)


def _solve_conjugate_gradient(
    equations: DataFrame,
    compute_viewer_term: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Run conjugate gradient from zero effects, preconditioned by each movie's ``weight``.

    ``compute_viewer_term`` returns the part of a change in movie effects that is offset by the
    viewer effects. Each row of the system is diagonally dominant by ``margin``, so the error of
    every effect is bounded by the maximum ``|residual| / margin``.
    """
    convergence_metrics = {
        "size": expr("sum(residual * residual / weight)"),
        "error": expr("coalesce(max(abs(residual) / margin), 0)"),
    }
    preconditioned_residual = col("residual") / col("weight")
    snapshot = Snapshot(equations, "movie-effects", **convergence_metrics)
    norm_sq = snapshot.figures["size"]
    error_bound = snapshot.figures["error"]
    state = snapshot.rows.withColumns(
        {"movie_effect": lit(0.0), "direction": preconditioned_residual}
    )

    for _ in range(_MAX_ITERATIONS):
        if error_bound <= tolerance:
            return state.select("movie_id", "rating_count", "movie_effect")
        with_matvec = state.join(
            compute_viewer_term(state.select("movie_id", "direction")), "movie_id"
        )
        with_matvec = with_matvec.select(
            *state.columns, expr("weight * direction - absorbed AS response")
        )
        prev_snapshot = snapshot
        snapshot = Snapshot(
            with_matvec, "movie-effects", curvature=expr("sum(direction * response)")
        )
        prev_snapshot.discard()

        step_size = norm_sq / snapshot.figures["curvature"]
        updated = snapshot.rows.withColumns(
            {
                "movie_effect": col("movie_effect") + col("direction") * step_size,
                "residual": col("residual") - col("response") * step_size,
            }
        )
        prev_norm_sq, (norm_sq, error_bound) = (
            norm_sq,
            updated.agg(*convergence_metrics.values()).first(),
        )
        direction = preconditioned_residual + col("direction") * (
            norm_sq / prev_norm_sq
        )
        state = updated.withColumn("direction", direction).drop("response")
    raise ArithmeticError(f"The rating effects are still off by up to {error_bound}")
