"""Exact comparison of candidates that remain unconnected after comparison with their pivot.

A pivot's members are grouped into families: components of nodes already known to be connected. The
family with the largest weight is the core, whose members need not be compared with each other. It
is split into bounded-size blocks, and each block is compared with the non-core members in a tile.
A tile emits only the links needed to connect its families, never all similar pairs.

When the non-core members exceed one block, as happens with templates or widely quoted passages, the
group is oversized (``crowds``). The same texts then appear under many pivots, so all such groups
are searched in one pass using prefix filtering and bitmap signatures (``size_bands``).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.bitmaps import signature
from tallymill.llm.frames import checkpoint, salted_join, with_group_aggregates
from tallymill.llm.minhash import Similarity
from tallymill.llm.size_bands import find_links_in_tiles
from tallymill.llm.tasks import lengths_to_offsets
from tallymill.sources.scratch import Snapshot

# A node's weight is its shingle count plus a constant, which also caps the nodes per block.
BLOCK_WEIGHT = 250_000
NODE_WEIGHT = 500


def find_links_between_families(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links connecting all families that have similar members under a common pivot.

    ``members`` has ``pivot``, ``node``, ``size`` and ``family`` columns. ``sets`` has each node's
    ``shingles``.
    """
    layouts = _plan_block_layouts(members)
    in_core = col("family") == col("core")
    core_blocks = col("core_blocks")
    assigned_block = array(pmod(xxhash64("node"), core_blocks))
    blocks = when(in_core, assigned_block).otherwise(sequence(lit(0), core_blocks - 1))
    links = (
        salted_join(members, layouts.rows.filter("outer_blocks = 1"), "pivot")
        .withColumn("block", explode(blocks))
        .select("pivot", "block", "node", "family", in_core.alias("in_core"))
        .join(sets.hint("merge"), "node")
        .groupBy("pivot", "block")
        .applyInArrow(
            lambda tile: _link_within_tile(tile, similarity), "family long, other long"
        )
    )
    if not layouts.figures["crowds"]:
        return links
    oversized = salted_join(
        members, layouts.rows.filter("outer_blocks > 1"), "pivot", "left_semi"
    )
    return links.union(_find_links_in_large_groups(oversized, sets, similarity))


def _plan_block_layouts(members: DataFrame) -> Snapshot:
    """Compute ``core``, ``core_blocks`` and ``outer_blocks`` for each multi-family pivot."""
    weight = F.sum(col("size") + NODE_WEIGHT).alias("weight")
    layouts = (
        members.groupBy("pivot", "family")
        .agg(weight)
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "family"))["family"].alias("core"),
            ceil(F.max("weight") / BLOCK_WEIGHT).alias("core_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    return checkpoint(layouts, "layouts", crowds=count_if(col("outer_blocks") > 1))


def _find_links_in_large_groups(
    crowds: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find links across all oversized groups, skipping comparisons within large families."""

    def compute_signatures(shingles: pa.Array) -> pa.Array:
        return pa.array(
            [signature(row.values.to_numpy()) for row in shingles], pa.binary()
        )

    nodes = checkpoint(
        crowds.select("node", "family", "size").distinct(), "crowds"
    ).rows
    with_signatures = checkpoint(
        with_group_aggregates(nodes, "family", weight=F.sum(col("size") + NODE_WEIGHT))
        .join(sets.hint("merge"), "node")
        .withColumn("kin", when(col("weight") > BLOCK_WEIGHT, col("family")))
        .withColumn("signature", arrow_udf(compute_signatures, "binary")("shingles"))
        .withColumn("copies", lit(1)),
        "crowd-sets",
    )
    links = find_links_in_tiles(
        with_signatures.rows, Fraction(similarity.threshold).limit_denominator()
    )
    with_signatures.discard()
    return links.rows.filter("node != root").select("node", "root")


def _link_within_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes)
    is_candidate = similarity.reaches(
        np.add.reduceat(frequencies[codes] > 1, offsets[:-1]), sizes
    )

    families = tile["family"].to_numpy()
    components = families.copy()
    for member in np.flatnonzero(is_candidate & ~tile["in_core"].to_numpy()):
        size = sizes[member]
        passes_size_filter = similarity.reaches(
            np.minimum(sizes, size), np.maximum(sizes, size)
        )
        should_compare = (
            is_candidate & passes_size_filter & (components != components[member])
        )
        if should_compare.any():
            in_member_set = np.zeros(len(frequencies), bool)
            in_member_set[codes[offsets[member] : offsets[member + 1]]] = True
            overlap = np.add.reduceat(in_member_set[codes], offsets[:-1])
            is_similar = should_compare & similarity.reaches(
                overlap, sizes + size - overlap
            )
            components[np.isin(components, components[is_similar])] = components[member]
    links = np.unique(
        np.column_stack([components, families])[components != families], axis=0
    )
    return pa.table({"family": links[:, 0], "other": links[:, 1]})
