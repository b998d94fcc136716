"""Matrix factorization of the baseline rating residuals, to model viewer preferences.

Alternating least squares (ALS) fits latent factors per movie and per viewer whose dot product
approximates the pair's residual (``surprise``). Each id's normal equations are sums over its
ratings, so Spark's partial aggregation handles hot keys exactly. Values are quantized to a binary
grid on which those sums have no rounding error, so the model is identical under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    rint,
    xxhash64,
    zeroifnull,
)

from tallymill.actions import cached
from tallymill.operators.joins import SaltedKey, star_join
from tallymill.plans.ratings.effects import MOVIE_USER_KEY, get_partition_count
from tallymill.sources.scratch import Snapshot

# A dozen ratings per viewer support only a few latent factors.
FACTOR_INDICES = range(3)
# L2 regularization of each id's factors: a constant term plus a per-rating term.
RIDGE, RIDGE_PER_RATING = 3.0, 0.1
FACTOR_STEP = 2.0**-10


@dataclass(frozen=True)
class LatentFactors:
    """Factor arrays for the movies (``traits``) and viewers (``taste``) with ratings."""

    movies: DataFrame
    viewers: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join both factor arrays on ``movie_id`` and ``user_id``; unmatched ones are null."""
        factors = {"movie_id": self.movies, "user_id": self.viewers}
        return star_join(df, factors, "left", broadcast=False)


def fit_als(
    residuals: DataFrame, sweeps: int, start: LatentFactors | None = None
) -> LatentFactors:
    """Run ``sweeps`` ALS iterations, each solving for viewer factors and then movie factors.

    Movie factors warm-start from ``start`` where available, or are seeded from a hash of the id.

    The ratings are partitioned once by movie and once by viewer. Each iteration shuffles the
    factors directly to the matching partitions, without collecting them to the driver.
    """
    quantized = residuals.select(
        *MOVIE_USER_KEY, on_grid(col("surprise")).alias("surprise")
    )
    snapshot = Snapshot(quantized, "rating-surprises")
    pairs = snapshot.rows
    num_partitions = get_partition_count(residuals.sparkSession, snapshot.count)
    salted_keys = {name: SaltedKey.measure(pairs, name) for name in MOVIE_USER_KEY}
    partitioned = {
        name: key.spread(pairs, MOVIE_USER_KEY).repartition(
            num_partitions, *key.columns
        )
        for name, key in salted_keys.items()
    }
    aggregates = {
        fixed_col: _normal_equations(fixed_col) for fixed_col in ("traits", "taste")
    }
    solution = _solve_normal_equations()

    def solve_factors(
        id_col: str, output_col: str, fixed_factors: DataFrame
    ) -> DataFrame:
        join_key, fixed_col = fixed_factors.columns
        joined = salted_keys[join_key].join(
            partitioned[join_key], fixed_factors.hint("shuffle_hash")
        )
        equations = joined.groupBy(id_col).agg(*aggregates[fixed_col])
        return Snapshot(
            equations.select(id_col, solution.alias(output_col)), "factors"
        ).rows

    seed_values = (xxhash64("movie_id", lit(n)) / 2.0**63 for n in FACTOR_INDICES)
    initial_factors = array(*map(on_grid, seed_values))
    movie_factors = pairs.select("movie_id").distinct()
    if start:
        initial_factors = coalesce("traits", initial_factors)
        movie_factors = movie_factors.join(
            start.movies.hint("merge"), "movie_id", "left"
        )
    movie_factors = movie_factors.withColumn("traits", initial_factors)
    with cached(partitioned["movie_id"], eager=True), cached(
        partitioned["user_id"], eager=True
    ):
        for _ in range(sweeps):
            viewer_factors = solve_factors("user_id", "taste", movie_factors)
            movie_factors = solve_factors("movie_id", "traits", viewer_factors)
    return LatentFactors(movie_factors, viewer_factors)


def interaction_score(viewer_factors_col: str = "taste") -> Column:
    """Return the dot product of the viewer and movie factors, or 0 if either is null."""
    return zeroifnull(
        sum(col(viewer_factors_col)[n] * col("traits")[n] for n in FACTOR_INDICES)
    )


def on_grid(value: Column, step: float = FACTOR_STEP) -> Column:
    """Round ``value`` to the nearest multiple of ``step``."""
    return rint(value / step) * step


def _normal_equations(fixed_col: str) -> list[Column]:
    """Build aggregates for an id's ridge regression: matrix ``a<i><j>``, right-hand side ``b<i>``."""
    factor = col(fixed_col)
    ridge = RIDGE + RIDGE_PER_RATING * count("*")
    matrix = [
        (F.sum(factor[i] * factor[j]) + (ridge if i == j else 0)).alias(f"a{i}{j}")
        for i, j in product(FACTOR_INDICES, FACTOR_INDICES)
    ]
    return [
        *matrix,
        *(F.sum(factor[i] * col("surprise")).alias(f"b{i}") for i in FACTOR_INDICES),
    ]


def _solve_normal_equations() -> Column:
    """Solve the normal equations for the factors using Cramer's rule."""

    def determinant(replaced_column: int | None = None) -> Column:
        def entry(row: int, column: int) -> Column:
            return col(
                f"b{row}" if column % 3 == replaced_column else f"a{row}{column % 3}"
            )

        cofactors = [
            entry(1, n + 1) * entry(2, n + 2) - entry(1, n + 2) * entry(2, n + 1)
            for n in FACTOR_INDICES
        ]
        return sum(entry(0, n) * cofactors[n] for n in FACTOR_INDICES)

    matrix_det = determinant()
    return array(*(on_grid(determinant(n) / matrix_det) for n in FACTOR_INDICES))
