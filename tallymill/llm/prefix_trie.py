"""A prefix trie over conversation turns, built by van Emde Boas recursion.

A trie is split at half its height, and the prefixes ending at the split are assigned ids. This
leaves an upper trie and a forest of lower subtries, each rooted at one of those prefixes. All have
half the height, so one recursive call builds them together. Each subtrie's totals are then
propagated to its ancestors. The number of steps is logarithmic in the maximum conversation length.

Turns remain separate rows throughout, and texts are hashed before the first shuffle. Every step is
an aggregation or a salted join, so neither a very long conversation nor a very common one is
collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallymill.llm.frames import checkpoint, skew_safe_join, with_group_aggregates
from tallymill.llm.id_digests import EMPTY_DIGEST, id_list_digests
from tallymill.llm.words import word_count
from tallymill.operators.groups import with_group_row_number

# A node is keyed by its smallest member conversation id and its depth.
NODE = ["conv_id", "depth"]

# A prefix id has 128 bits: the XOR of the hashes of its turns, each hashed with its depth.
_PREFIX_ID_COLUMNS = ("name_high", "name_low")
_TOTALS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and ``ends``, which maps each ``member`` conversation to its last node.

    A node is a distinct prefix of turns, and its members are the conversations that start with it.
    It has its ``depth``, its smallest member id as ``conv_id``, the ``parent_conv_id``, ``n_convs``
    members, ``n_children``, and ``n_words`` in its last turn. Over its subtree, including itself,
    ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` counts the words saved by processing
    each node's turn once rather than once per member.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the conversation ids ending there."""
        digests = id_list_digests(self.ends, NODE, "member", "ends_sha256")
        return self.nodes.join(digests, NODE, "left").fillna(
            {"ends_sha256": EMPTY_DIGEST}
        )


def build_prefix_trie(
    conversations: DataFrame, members: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of all conversations, matching turns on ``role`` and ``text``.

    ``members`` may list additional ``conv_id`` values. Those without any turns end at the root.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. A null role or text is treated as
    empty, and texts are never truncated. Null turn numbers sort first, and ties are broken by role
    and then by the SHA-256 of the text. A duplicate row counts as an additional turn. Rows with a
    null ``conv_id`` are dropped. Empty input gives an empty trie with no root.
    """
    text = coalesce("text", lit(""))
    hashed = conversations.dropna(subset="conv_id").select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        unhex(sha2(text, 256)).alias("digest"),
        word_count(text).alias("n_words"),
    )
    ranked = with_group_row_number(
        hashed, "conv_id", ["turn", "role", "digest"], "depth", "length"
    )
    hashes = (
        xxhash64(lit(id_col), "digest", "role", "depth").alias(id_col)
        for id_col in _PREFIX_ID_COLUMNS
    )
    turns = checkpoint(
        ranked.select(*NODE, "length", "n_words", *hashes),
        "turns",
        longest=F.max("length"),
    )

    lengths = turns.rows.filter("depth = 1").select("conv_id", "length")
    if members is not None:
        default_lengths = members.select(col("conv_id").cast("bigint"), lit(0)).dropna()
        lengths = (
            lengths.union(default_lengths)
            .groupBy("conv_id")
            .agg(F.max("length").alias("length"))
        )
    zeros = dict.fromkeys(
        ("depth", "n_words", *_PREFIX_ID_COLUMNS), lit(0).cast("bigint")
    )
    roots = checkpoint(lengths.withColumns(zeros), "roots").rows

    trie = _build(
        turns.rows, roots, height=1 << (turns.figures["longest"] or 0).bit_length()
    )
    nodes = trie.nodes.join(_sum_node_totals(trie.totals), NODE)
    return PrefixTrie(
        nodes.select(
            *NODE, "parent_conv_id", "n_convs", "n_children", *_TOTALS, "n_words"
        ),
        trie.paths.filter("depth = length").select("member", *NODE),
    )


@dataclass(frozen=True)
class _Tries:
    """A forest of equal-height tries that together hold all ``nodes``.

    ``paths`` maps each ``member`` to its node at each depth. Summing ``totals`` by node gives the
    totals of that node's subtree within its own trie.
    """

    nodes: DataFrame
    paths: DataFrame
    totals: DataFrame


def _build(turns: DataFrame, roots: DataFrame, height: int) -> _Tries:
    """Build the tries under ``roots``, the prefixes with ids at depths divisible by ``height``."""
    if height == 1:
        return _build_single_node_tries(roots)
    half_height = height // 2
    subtries = _build(
        turns,
        roots.unionByName(_identify_split_prefixes(turns, roots, half_height)),
        half_height,
    )
    return replace(
        subtries,
        totals=subtries.totals.unionByName(
            _propagate_subtrie_totals(subtries, half_height)
        ),
    )


def _split_depth(depth: Column, half_height: int) -> Column:
    """Return the depth at which the trie containing ``depth`` is split."""
    return depth - depth % (2 * half_height) + half_height


def _identify_split_prefixes(
    turns: DataFrame, roots: DataFrame, half_height: int
) -> DataFrame:
    """Compute each split prefix's id from its root's id and the next ``half_height`` turns."""
    depth, split_depth = col("depth"), col("cut")
    parts = roots.withColumn("cut", depth + half_height).unionByName(
        turns.withColumn("cut", _split_depth(depth - 1, half_height))
    )
    prefixes = (
        parts.filter(
            (col("length") >= half_height) & split_depth.between(depth, col("length"))
        )
        .groupBy("conv_id", "length", "cut")
        .agg(
            max_by("n_words", depth).alias("n_words"),
            *(bit_xor(c).alias(c) for c in _PREFIX_ID_COLUMNS),
        )
    )
    return checkpoint(prefixes.withColumnRenamed("cut", "depth"), "cuts").rows


def _build_single_node_tries(prefixes: DataFrame) -> _Tries:
    """Build a single-node trie per prefix id (the base case, once every prefix has an id)."""
    prefix_id = struct(*_PREFIX_ID_COLUMNS).alias("name")
    keyed = prefixes.select(
        col("conv_id").alias("member"), "depth", "length", "n_words", prefix_id
    )
    aggregates = {"conv_id": F.min("member"), "n_convs": count("*")}
    paths = checkpoint(
        with_group_aggregates(keyed, "name", **aggregates).drop("name"), "paths"
    ).rows

    parents = paths.selectExpr(
        "member", "depth + 1 AS depth", "conv_id AS parent_conv_id"
    )
    with_parents = paths.filter("member = conv_id").join(
        parents, ["member", "depth"], "left"
    )
    child_counts = (
        with_parents.filter("depth > 0")
        .groupBy("parent_conv_id", col("depth") - 1)
        .count()
    )
    with_counts = with_parents.join(
        child_counts.toDF(*NODE, "n_children"), NODE, "left"
    )
    nodes = checkpoint(
        with_counts.fillna({"n_children": 0}).drop("member", "length"), "nodes"
    ).rows

    node_totals = nodes.select(
        *NODE,
        (col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((col("n_convs") - 1) * col("n_words")).alias("saved_tokens"),
    )
    return _Tries(nodes, paths, node_totals)


def _propagate_subtrie_totals(subtries: _Tries, half_height: int) -> DataFrame:
    """Roll up each lower subtrie's totals to the upper nodes on its smallest member's path."""
    depth = col("depth")
    split_depth = _split_depth(col("depth"), half_height)

    def build_join_key(member_col: str) -> Column:
        return struct(col(member_col).alias("member"), split_depth.alias("cut")).alias(
            "graft"
        )

    lower_totals = _sum_node_totals(
        subtries.totals.filter((depth >= half_height) & (depth == split_depth))
    )
    upper_paths = subtries.paths.filter(
        (col("length") >= half_height) & split_depth.between(depth + 1, col("length"))
    )
    keyed_totals = lower_totals.select(build_join_key("conv_id"), *_TOTALS)
    propagated = skew_safe_join(
        upper_paths.select(build_join_key("member"), *NODE), keyed_totals, "graft"
    )
    return checkpoint(_sum_node_totals(propagated), "grafts").rows


def _sum_node_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*NODE).agg(*(F.sum(name).alias(name) for name in _TOTALS))
