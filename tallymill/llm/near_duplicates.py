"""Near-duplicate detection using MinHash LSH, verified against full shingle sets.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Nodes that share an LSH key form a bucket. The most central node is the pivot, and each member is
   compared with the pivot only. This resolves a bucket of near duplicates in linear time.
3. If a pivot's members are still not all connected, the remaining ones are compared with all other
   members that could match, in tiles of bounded size. Bucket size is never capped.
4. The verified edges are grouped into connected components.

Texts are never shuffled. They are rescanned to build full shingle sets for the candidates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.parsing import evaluate_once
from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.components import connected_components
from tallymill.llm.frames import (
    checkpoint,
    salted_join,
    skew_safe_join,
    unique_column_name,
    with_group_aggregates,
)
from tallymill.llm.minhash import Similarity, table_keys
from tallymill.llm.tiles import find_links_between_families
from tallymill.sources.scratch import Snapshot


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and
    ``kept`` is true if that is the row's own id. Only ``doc_id`` and ``text`` are read, and texts
    are never truncated. A text that is null or has no words matches nothing. Duplicate rows each
    get a result. A row with a null id belongs to its text's group and is kept only if all ids in
    that group are null. Empty input gives no rows.
    """
    component_id = col("leader.doc_id")
    return _with_representatives(documents, similarity).select(
        "identity.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("identity.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are
    deduplicated. Apart from that, all texts that are null or have no words are kept. A Bloom filter
    lets unaffected documents bypass the shuffle.
    """
    key_col = unique_column_name(documents, "identity")
    is_duplicate_col = unique_column_name(documents, "is_copy")
    duplicates = checkpoint(
        _with_representatives(documents, similarity)
        .groupBy("identity", (col("identity") != col("leader")).alias("is_copy"))
        .count()
        .filter(col("is_copy") | (col("count") > 1))
        .select(col("identity").alias(key_col), col("is_copy").alias(is_duplicate_col)),
        "affected",
    )
    bloom_filter = BlockedBloomFilter(duplicates.rows, key_col, duplicates.count)
    keyed = documents.withColumn(key_col, _row_key())
    flagged = skew_safe_join(
        bloom_filter.possible_hits(keyed), duplicates.rows, key_col, "left"
    )
    deduplicated = flagged.filter(
        ~col(is_duplicate_col).eqNullSafe(True)
    ).dropDuplicates([key_col])
    return (
        bloom_filter.certain_misses(keyed)
        .union(deduplicated.drop(is_duplicate_col))
        .drop(key_col)
    )


def _row_key() -> Column:
    """Build a row key that handles null or duplicate ids. The smallest key represents its group."""
    is_null_id = isnull("doc_id").alias("no_id")
    text_hash = xxhash64("text").alias("text_hash")
    return struct(is_null_id, col("doc_id").alias("doc_id"), text_hash)


def _with_representatives(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and representative key (``leader``)."""
    sketched = documents.select(
        _row_key().alias("identity"), similarity.sketch("text").alias("s")
    )
    sketches = checkpoint(sketched.select("identity", "s.*"), "sketches").rows
    nodes = checkpoint(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("identity").alias("identity"), first("half_keys").alias("half_keys"))
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    ).rows

    candidates = _find_candidate_pairs(nodes)
    sets = _load_shingle_sets(documents, nodes, candidates.rows, similarity)
    members = checkpoint(
        _compare_with_pivots(candidates.rows, sets.rows, similarity), "members"
    )
    pivot_edges = members.rows.filter("alike").select("pivot", "node")
    edges = pivot_edges.union(
        find_links_between_families(members.rows, sets.rows, similarity)
    )
    components = checkpoint(
        connected_components(edges).join(nodes.drop("half_keys"), "node"), "linked"
    ).rows
    for snapshot in (candidates, sets, members):
        snapshot.discard()

    labeled = with_group_aggregates(components, "component", leader=F.min("identity"))
    representatives = nodes.join(
        labeled.select("node", "leader"), "node", "left"
    ).select("digest", coalesce("leader", "identity").alias("leader"))
    return skew_safe_join(
        sketches.drop("half_keys"), representatives, "digest", "left"
    ).select("identity", "n_shingles", coalesce("leader", "identity").alias("leader"))


def _find_candidate_pairs(nodes: DataFrame) -> Snapshot:
    """Pair each ``node`` with the ``pivot`` of each of its buckets, plus that pivot's ``crowd``.

    A half key unique to one node cannot be part of a shared LSH key, so only shared half keys are
    paired. ``crowd`` is a centrality score: the summed frequency of a node's shared half keys. It
    is highest for the text that the others were derived from.
    """
    half_keys = nodes.select("node", explode("half_keys").alias("half"))
    shared = salted_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    scored = checkpoint(
        shared.groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("crowd"),
        )
        .filter(F.size("halves") > 1),
        "crowded",
    )
    entries = scored.rows.select(
        "node", "crowd", explode(table_keys("halves")).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.max(struct("crowd", col("node").alias("pivot"))).alias("best"),
        count("*").alias("members"),
    )
    pairs = salted_join(entries.drop("crowd"), buckets.filter("members > 1"), "bucket")
    candidates = checkpoint(
        pairs.select("best.*", "node").filter("node != pivot").distinct(), "candidates"
    )
    scored.discard()
    return candidates


def _load_shingle_sets(
    documents: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
) -> Snapshot:
    """Return ``node`` and ``shingles`` for every node that appears in a candidate pair."""
    node_ids = candidates.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_nodes = checkpoint(
        nodes.drop("half_keys").join(node_ids, "node", "left_semi"), "wanted"
    )
    bloom_filter = BlockedBloomFilter(
        candidate_nodes.rows, "identity", candidate_nodes.count
    )
    texts = bloom_filter.possible_hits(
        documents.select(_row_key().alias("identity"), "text")
    )
    sets = texts.select(evaluate_once(similarity.full_set("text")).alias("s")).select(
        "s.*"
    )
    node_sets = sets.dropDuplicates(["digest"]).join(
        candidate_nodes.rows.hint("merge"), "digest"
    )
    result = checkpoint(node_sets.select("node", "shingles"), "sets")
    candidate_nodes.discard()
    return result


def _compare_with_pivots(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return whether each pair matches (``alike``), with the node's ``size`` and ``family``.

    ``family`` is the most central pivot that the node matches, or else the node itself, so nodes
    in the same family are known to be connected. A node has at most one pivot per LSH table.
    """
    with_shingles = candidates.join(sets.hint("merge"), "node")
    pairs = salted_join(
        with_shingles, sets.toDF("pivot", "pivot_shingles"), "pivot", counted=candidates
    )
    size = F.size("shingles").cast("bigint")
    compared = pairs.select(
        *candidates.columns,
        size.alias("size"),
        (size + F.size("pivot_shingles")).alias("sizes"),
        F.size(array_intersect("shingles", "pivot_shingles"))
        .cast("bigint")
        .alias("common"),
    ).withColumn(
        "alike", similarity.reaches(col("common"), col("sizes") - col("common"))
    )
    matched_pivot = when(col("alike"), struct("crowd", "pivot"))
    best_pivot = F.max(matched_pivot).over(Window.partitionBy("node"))
    cluster_id = coalesce(best_pivot["pivot"], col("node"))
    return compared.select("pivot", "node", "alike", "size", cluster_id.alias("family"))
