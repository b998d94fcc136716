"""Connected components by iterative graph contraction.

Each iteration labels every node with the highest-degree node among itself and its neighbours, then
relabels the edges to match. A star of any size contracts in one iteration. Ties are broken by a
hash reseeded on each iteration, which shortens paths by a constant factor each time (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallymill.llm.frames import checkpoint, skew_safe_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge list.

    A component's ID is one of its node IDs. Edge direction is ignored and duplicates are allowed.
    """
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = inline(array(struct("node", "other"), reversed_edge))
    edges = checkpoint(edges_df.toDF("node", "other").select(symmetric_edges), "edges")
    label_dfs: list[DataFrame] = []
    while edges.count or not label_dfs:
        label_dfs.append(
            checkpoint(
                _assign_component_labels(edges.rows, seed=len(label_dfs)), "names"
            ).rows
        )
        prev_edges = edges
        edges = checkpoint(_contract_edges(edges.rows, label_dfs[-1]), "edges")
        prev_edges.discard()
    edges.discard()

    components_df = label_dfs.pop()
    for labels_df in reversed(label_dfs):
        joined_df = skew_safe_join(
            labels_df, components_df.toDF("component", "final"), "component", "left"
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components_df


def _assign_component_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_key(node_col: str, degree: Column) -> Column:
        tiebreaker = xxhash64(node_col, lit(seed))
        return struct(
            degree.alias("degree"), tiebreaker.alias("tie"), col(node_col).alias("node")
        )

    neighbours_df = skew_safe_join(edges_df, edges_df.groupBy("other").count(), "other")
    best = greatest(
        rank_key("node", count("*")), F.max(rank_key("other", col("count")))
    )
    return neighbours_df.groupBy("node").agg(best["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Relabel edge endpoints, then drop self-loops and duplicate edges."""
    for endpoint in ("node", "other"):
        edges_df = skew_safe_join(
            edges_df, labels_df.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    relabelled_df = edges_df.select(
        col("new_node").alias("node"), col("new_other").alias("other")
    )
    return relabelled_df.filter(col("node") != col("other")).distinct()
