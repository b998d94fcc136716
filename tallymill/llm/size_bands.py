"""Partition sets into size-banded tiles so that each similar pair is compared exactly once.

Similar sets fall in the same or adjacent size bands. They also share one of their rarest shingles
(the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), so a passage common to many texts makes
them candidates only if they contain little else.

Each set belongs to one block of bounded weight within its band. A tile is a pair of blocks, and it
receives only the members of each block that share a rare shingle with the other.
"""

from __future__ import annotations

from fractions import Fraction
from math import log

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.bitmaps import Tile
from tallymill.llm.frames import (
    checkpoint,
    salted_join,
    skew_safe_join,
    with_group_aggregates,
)
from tallymill.operators.conform import fill_defaults
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import Snapshot

# A set's weight is its shingle count plus a constant, which also caps the number of sets per block.
BLOCK_WEIGHT = 1_000_000
SET_WEIGHT = 2_000


def find_links_in_tiles(sets: DataFrame, threshold: Fraction) -> Snapshot:
    """Return ``node``, ``root`` and ``n_links`` for each node and each tile where it has a link.

    In addition to the columns :func:`tile_seats` requires, ``sets`` must have each node's
    ``signature`` and the number of ``copies`` it represents. A node's shingles are shuffled only to
    the tiles where it passes the signature filter.
    """

    def group_by_tile(tile_nodes: DataFrame, *columns: str) -> GroupedData:
        members = tile_nodes.join(
            sets.select("node", "size", *columns).hint("merge"), "node"
        )
        # Tiles are compute-heavy for their size, so partitions must not be coalesced by byte count.
        partitioned = members.repartition(
            get_shuffle_partitions(sets.sparkSession), "low", "high"
        )
        return partitioned.groupBy("low", "high")

    assignments = tile_seats(sets, threshold)
    candidates = group_by_tile(assignments.rows, "signature").applyInArrow(
        lambda table: Tile(table, threshold).hopefuls(),
        "low long, high long, node long, block long",
    )
    verified = group_by_tile(
        candidates, "signature", "shingles", "copies"
    ).applyInArrow(
        lambda table: Tile(table, threshold).links(),
        "node long, root long, n_links long",
    )
    links = checkpoint(verified, "links")
    assignments.discard()
    return links


def tile_seats(sets: DataFrame, threshold: Fraction) -> Snapshot:
    """Return tile assignments: each ``node``, its ``block`` and the tile's ``low`` and ``high``.

    ``sets`` has each ``node`` with its ``shingles`` and their count, ``size``. ``kin`` is optional:
    nodes with the same non-null value are known to be connected and need not be compared.
    """
    sets = fill_defaults(sets, {"kin": lit(None).cast("bigint")})
    prefixes = checkpoint(_select_rarest_cohorts(sets, threshold), "rarest")
    entries = checkpoint(_with_blocks(prefixes.rows, threshold), "blocks")
    prefixes.discard()

    by_block = entries.rows.groupBy("cohort", "band", "block", "kin")
    blocks = by_block.agg(bool_or("leads").alias("leads"))
    nearby_bands = explode(sequence(col("band") - 1, col("band") + 1))
    partners = blocks.toDF("cohort", "band", "partner", "partner_kin", "partner_leads")
    block_pairs = blocks.withColumn("band", nearby_bands).join(
        partners, ["cohort", "band"]
    )
    assignments = checkpoint(
        block_pairs.filter(
            "(leads OR partner_leads) AND (kin = partner_kin) IS NOT TRUE"
        )
        .select("cohort", "block", "partner", "partner_leads")
        .join(entries.rows, ["cohort", "block"])
        .filter("leads OR partner_leads")
        .select(
            "node",
            "block",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .distinct(),
        "seats",
    )
    entries.discard()
    return assignments


def _select_rarest_cohorts(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the cohorts that may hold the rarest shingle a ``node`` shares with a similar set.

    A ``cohort`` groups shingles that occur in exactly the same sets, so they can be treated as one.
    Shingles rarer than the rarest shared one are outside the overlap, so the threshold bounds the
    prefix length. The smaller set of a similar pair has a tighter bound; ``leads`` flags the
    cohorts within that shorter prefix.
    """
    postings = sets.select("node", "size", "kin", explode("shingles").alias("shingle"))
    cohorts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("cohort")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("cohort")
    )
    max_overlap, size, (numer, denom) = (
        col("left"),
        col("size"),
        threshold.as_integer_ratio(),
    )
    return (
        salted_join(postings, cohorts.filter("holders > 1"), "shingle")
        .groupBy("node", "size", "kin", "holders", "cohort")
        .count()
        .withColumn("left", F.sum("count").over(frequency_window))
        .filter(max_overlap * denom >= size * numer)
        .withColumn("leads", max_overlap * (denom + numer) >= size * 2 * numer)
        .select("node", "size", "kin", "cohort", "leads")
    )


def _with_blocks(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix entries that can form a candidate pair, with their ``band`` and ``block``.

    Nodes in a band with the same most frequent cohort share a ``home`` key, which co-locates
    near-duplicates. Large groups are split into blocks, while small ones share blocks to limit the
    number of tiles.
    """
    counted = with_group_aggregates(
        prefixes, "cohort", nodes=count("*"), is_led=bool_or("leads")
    )
    # Widen the bands slightly so that rounding errors cannot skip a band.
    band = floor(F.log("size") / (1e-6 - log(threshold)))
    keyed_nodes = checkpoint(
        counted.filter("nodes > 1 AND is_led")
        .groupBy("node", "size", "kin", band.alias("band"))
        .agg(
            F.max(struct("nodes", "cohort")).alias("busiest"),
            collect_list(struct("cohort", "leads")).alias("entries"),
        )
        .withColumn("home", xxhash64("busiest.cohort", "band", "kin")),
        "homes",
    ).rows
    is_large = col("weight") > BLOCK_WEIGHT / 4
    groups = (
        keyed_nodes.groupBy("home", xxhash64("band", "kin").alias("pool"))
        .agg(F.sum(col("size") + SET_WEIGHT).alias("weight"))
        .withColumn("pool", when(is_large, col("home")).otherwise(col("pool")))
    )
    pooled = with_group_aggregates(
        groups, "pool", blocks=ceil(F.sum("weight") / BLOCK_WEIGHT)
    )
    bucket_hash = xxhash64(when(is_large, col("node")).otherwise(col("home")))
    block = xxhash64("pool", pmod(bucket_hash, col("blocks")))
    return skew_safe_join(keyed_nodes, checkpoint(pooled, "pools").rows, "home").select(
        "node", "band", "kin", block.alias("block"), inline("entries")
    )
