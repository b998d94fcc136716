"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with identical shingle sets are deduplicated into one node, so exact copies add no
   further cost.
2. Prefix filtering prunes nodes with too many unshared shingles to have a link. It needs only
   about a quarter of each set and eliminates most of a corpus.
3. The remaining candidates are partitioned into size-banded tiles (``size_bands``).
4. Only bitmap signatures are sent to the tiles at first. Full sets are sent and intersected only
   for members whose bit counts do not rule out a link (``bitmaps``).
5. Each tile emits a link count per member and just enough links to connect its members, rather than
   all similar pairs. Connected components are then computed from those links.

Nothing is sampled or capped, so unlike MinHash there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallymill.functions.parsing import evaluate_once
from tallymill.llm.bitmaps import signature
from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.components import connected_components
from tallymill.llm.frames import checkpoint, skew_safe_join, with_group_aggregates
from tallymill.llm.size_bands import find_links_in_tiles
from tallymill.llm.tasks import build_list_array, map_texts, build_struct_array
from tallymill.llm.words import shingle_sets
from tallymill.sources.scratch import Snapshot

# Extra prefix length, as a fraction of set size, beyond the shingles that a similar set may lack.
PREFIX_MARGIN = Fraction(1, 16)


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a
    shorter text forms a single shingle. Two rows are linked if the Jaccard similarity of their sets
    is at least ``threshold``. ``n_links`` is the number of rows linked to this one, and
    ``component_id`` is the smallest id in its connected component, including its own.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. A text that is null or has
    no words has no links. Duplicate rows each get a result and are linked to each other. A row with
    a null id joins its text's component, whose id is null only if all of its rows have null ids.
    Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "It takes one word per shingle, and a threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator()

    sketch = _sketch(shingle_words, min_similarity).alias("sketch")
    sketched = documents.select("doc_id", _row_hash().alias("row_hash"), sketch)
    sketches = checkpoint(sketched.select("doc_id", "row_hash", "sketch.*"), "sketches")
    rows = checkpoint(sketches.rows.select("doc_id", "digest", "size"), "rows").rows
    prefixes = checkpoint(
        sketches.rows.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("row_hash", "head", "most_private")),
        )
        .withColumn("node", monotonically_increasing_id()),
        "heads",
    )
    sketches.discard()
    nodes = checkpoint(
        _flag_candidates(prefixes.rows), "nodes", suspects=count_if("is_suspect")
    )
    prefixes.discard()

    sets = _load_shingle_sets(documents, nodes, shingle_words)
    links = find_links_in_tiles(sets.rows, min_similarity)
    sets.discard()
    components = checkpoint(_assign_components(nodes.rows, links.rows), "groups").rows
    for snapshot in (nodes, links):
        snapshot.discard()
    return skew_safe_join(rows, components, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _sketch(shingle_words: int, min_similarity: Fraction) -> Column:
    """Return a struct of the shingle set's ``digest``, ``size``, ``head`` and ``most_private``.

    ``head`` is the set's prefix, i.e. its lowest hashes. It is long enough that the first few hashes
    shared by two similar sets fall in both prefixes. ``most_private`` is the number of remaining
    hashes: the maximum that can be absent from every other prefix if the set has a link.
    """

    def compute_prefix_bounds(size: int) -> tuple[int, int]:
        min_overlap = ceil(size * min_similarity)
        prefix_length = min(size - min_overlap + ceil(size * PREFIX_MARGIN), size)
        return prefix_length, prefix_length - ceil(min_overlap * PREFIX_MARGIN)

    def build_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        prefix_lengths, max_unshared = np.array(
            [compute_prefix_bounds(len(shingles)) for shingles in sets]
        ).T
        return build_struct_array(
            digest=_hash_shingle_sets(sets),
            size=np.array(list(map(len, sets))),
            head=_to_list_array(
                [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
            ),
            most_private=max_unshared,
        )

    schema = "digest binary, size bigint, head array<bigint>, most_private bigint"
    return map_texts(build_sketches, "text", schema)


def _flag_candidates(nodes: DataFrame) -> DataFrame:
    """Replace ``head`` with ``is_suspect``, true if enough of the prefix is shared to allow a link."""
    unshared_counts = (
        nodes.select("node", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    nodes_with_counts = nodes.drop("head").join(unshared_counts, "node", "left")
    is_candidate = zeroifnull("count") <= col("most_private")
    return nodes_with_counts.withColumn("is_suspect", is_candidate).drop(
        "count", "most_private"
    )


def _load_shingle_sets(
    documents: DataFrame, nodes: Snapshot, shingle_words: int
) -> Snapshot:
    """Re-read each candidate's text to compute its ``shingles``, ``size`` and ``signature``."""

    def build_full_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        signatures = pa.array(map(signature, sets), pa.binary())
        return build_struct_array(
            digest=_hash_shingle_sets(sets),
            shingles=_to_list_array(sets),
            signature=signatures,
        )

    candidates = nodes.rows.filter("is_suspect").select(
        "digest", "row_hash", "node", "copies"
    )
    bloom_filter = BlockedBloomFilter(candidates, "row_hash", nodes.figures["suspects"])
    full_set = map_texts(
        build_full_sets, "text", "digest binary, shingles array<long>, signature binary"
    )
    return checkpoint(
        bloom_filter.possible_hits(
            documents.select(_row_hash().alias("row_hash"), "text")
        )
        .select(evaluate_once(full_set).alias("set"))
        .select("set.*")
        .dropDuplicates(["digest"])
        .join(candidates.hint("merge"), "digest")
        .withColumn("size", F.size("shingles").cast("bigint"))
        .drop("digest", "row_hash"),
        "sets",
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` shared by the rows with each ``digest``."""
    components = connected_components(
        links.filter("node != root").select("node", "root")
    )
    linked_nodes = checkpoint(
        components.join(nodes.select("node", "first_id"), "node"), "linked"
    ).rows
    labelled_nodes = with_group_aggregates(
        linked_nodes, "component", smallest=F.min("first_id")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        nodes.join(labelled_nodes.select("node", "smallest"), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            coalesce("smallest", "first_id").alias("component_id"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
    )


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return build_list_array(list(map(len, sets)), np.concatenate(sets).view(np.int64))
