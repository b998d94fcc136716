"""Exact top-k movie retrieval without scoring every movie-viewer pair.

The viewer factor space is recursively subdivided into octree cells. Within a cell, each movie's
score has a lower and an upper bound. A movie whose upper bound is below the lower bounds of enough
other movies cannot be in the top k of any viewer in that cell, so it is pruned from the child
cells. Each viewer is then scored only against their cell's candidates, with no loss of recall.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.joins import SaltedKey, star_join
from tallymill.operators.ranking import top_k_per_key
from tallymill.operators.statistics import count_by
from tallymill.plans.ratings.effects import MOVIE_USER_KEY
from tallymill.plans.ratings.tastes import FACTOR_INDICES, interaction_score
from tallymill.sources.scratch import Snapshot

# Movie hash buckets per required candidate. A cell's pruning threshold is one of the bucket maxima.
GROUPS_PER_RANK = 4
# The few viewers who need more candidates are scored against the full catalog, across many tasks.
LONGEST_SHORTLIST = 2**16


def recommend_top_unwatched(
    viewers: DataFrame, catalog: DataFrame, watched: DataFrame, count: int
) -> DataFrame:
    """Return each viewer's top ``count`` movies not in ``watched``, with ``place`` and ``score``.

    The score is ``movie_effect`` plus the dot product of the movie factors (``traits``) and viewer
    factors (``taste``). Nulls count as 0, and ties are broken by the lower movie id.
    """
    zeros = array(*(lit(0.0) for _ in FACTOR_INDICES))
    # With w watched movies, the top k unwatched are within the overall top w + k. Rounding that up
    # to a power of two leaves at most 64 distinct shortlist sizes.
    shortlist_size = F.pow(2, F.ceil(F.log2(zeroifnull("seen") + count))).cast("bigint")
    watched_counts = count_by(watched, ["user_id"], "seen")
    viewer_factors = Snapshot(
        viewers.join(watched_counts.hint("merge"), "user_id", "left").select(
            "user_id",
            coalesce("taste", zeros).alias("taste"),
            shortlist_size.alias("needed"),
        ),
        "tastes",
        reach=F.max(array_max(transform("taste", F.abs))),
    )
    shortlist_sizes = [
        row.needed for row in viewer_factors.rows.select("needed").distinct().collect()
    ]

    # Powers of two keep all bounds exact. The initial cells are the eight octants around the origin.
    side = 2.0 ** ceil(log2((viewer_factors.figures["reach"] or 0) + 2**-10))
    candidates = catalog.select(
        "movie_id",
        zeroifnull("movie_effect").alias("movie_effect"),
        coalesce("traits", zeros).alias("traits"),
        zeros.alias("centre"),
        explode(lit(shortlist_sizes).cast("array<bigint>")).alias("needed"),
    )
    for depth in range(max(ceil(log(viewer_factors.count + 1, 8)), 1)):
        viewer_cells = viewer_factors.rows.withColumn(
            "centre", _cell_centre(side / 2**depth)
        )
        viewer_cells = viewer_cells.withColumn("cube", _cell_key())
        candidates = _prune_dominated_movies(
            _subdivide_cells(candidates, viewer_cells, side / 2**depth), side / 2**depth
        )

    salted_key = SaltedKey.measure(viewer_cells, "cube")
    salted_viewers = salted_key.spread(
        viewer_cells.select("user_id", "taste", "cube"), ["user_id"]
    )
    score = col("movie_effect") + interaction_score()
    scored = salted_key.join(salted_viewers, candidates.hint("merge")).select(
        *MOVIE_USER_KEY, score.alias("score")
    )
    unwatched = scored.join(watched, list(MOVIE_USER_KEY), "anti")
    return top_k_per_key(unwatched, ["user_id"], [desc("score"), "movie_id"], count)


def _cell_centre(side: float) -> Column:
    return array(
        *((floor(col("taste")[n] / side) + 0.5) * side for n in FACTOR_INDICES)
    )


def _cell_key() -> Column:
    """Hash the shortlist size and cell centre into a join key."""
    return xxhash64("needed", "centre")


def _subdivide_cells(
    listed: DataFrame, viewer_cells: DataFrame, side: float
) -> DataFrame:
    """Split each cell into eight children and copy its candidates to those containing a viewer."""
    octant = col("corner")
    centre = array(
        *(
            col("centre")[n] + (bit_get(octant, lit(n)) - 0.5) * side
            for n in FACTOR_INDICES
        )
    )
    exploded = listed.withColumn("corner", explode(lit(list(range(8)))))
    child_candidates = (
        exploded.withColumn("centre", centre)
        .drop("corner")
        .withColumn("cube", _cell_key())
    )
    return star_join(
        child_candidates, {"cube": viewer_cells.select("cube").distinct()}, "semi"
    )


def _prune_dominated_movies(listed: DataFrame, side: float) -> DataFrame:
    """Drop candidates that are outranked by at least ``needed`` others throughout their cell."""
    centre_score = col("movie_effect") + interaction_score("centre")
    max_deviation = sum(F.abs(col("traits")[n]) for n in FACTOR_INDICES) * (side / 2)

    def sort_key(score: Column) -> Column:
        return struct(score.alias("score"), bitwise_not("movie_id").alias("tie"))

    bucket = pmod(xxhash64("movie_id"), col("needed") * GROUPS_PER_RANK)
    thresholds = (
        listed.filter(col("needed") <= LONGEST_SHORTLIST)
        .groupBy("cube", "needed", bucket)
        .agg(F.max(sort_key(centre_score - max_deviation)).alias("bar"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("cube").orderBy(desc("bar")))
        )
        .filter(col("place") == col("needed"))
    )
    materialized_thresholds = Snapshot(thresholds.select("cube", "bar"), "bars").rows
    with_thresholds = star_join(listed, {"cube": materialized_thresholds}, "left")
    candidates = with_thresholds.filter(
        isnull("bar") | (sort_key(centre_score + max_deviation) >= col("bar"))
    )
    return Snapshot(candidates.drop("bar").hint("rebalance"), "shortlists").rows
