"""Audit replicas of a WARC archive with Merkle trees.

Each replica is read once, in place, to build a small hash tree. The leaves are its records,
followed by offset ranges, file sections, files, hash buckets of files (``shelf``) and the root.
Nodes cover fixed offset ranges rather than fixed record counts, so the trees of two replicas stay
aligned when a record is missing or unreadable. An audit compares the roots and descends only into
the nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    isnull,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.frames import checkpoint
from tallymill.llm.warc import read_warc
from tallymill.sources.scratch import Snapshot, create_scratch_folder

# A node at depth d is keyed by the first d of these columns.
PATH = ("shelf", "file", "section", "range", "offset")
SHELVES = 1_024
SECTION_BYTES = 2**24
RANGE_BYTES = 2**16

_FINDINGS = (
    "file string, offset bigint, length bigint, verdict string, record_id string, url string, "
    "readable_in_first boolean, readable_in_second boolean"
)


class MerkleTree:
    """A Merkle tree stored in ``folder`` as one Parquet table per depth."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @classmethod
    def build(
        cls, spark: SparkSession, archive: str, folder: str | None = None
    ) -> MerkleTree:
        """Hash every byte of the WARC files under ``archive`` into a tree in a new ``folder``.

        A node's hash covers its depth and its children's keys and hashes, in order. ``folder``
        defaults to scratch space; retain it to audit the same replica for changes over time.
        """
        tree = cls(spark, folder or create_scratch_folder(spark, "merkle").path)
        spans_df = read_warc(spark, archive, with_content=False).filter("place = 0")
        nodes = spans_df.select(
            pmod(xxhash64("file"), lit(SHELVES)).alias("shelf"),
            "file",
            floor(col("offset") / SECTION_BYTES).alias("section"),
            floor(col("offset") / RANGE_BYTES).alias("range"),
            *("offset", "digest", "length", "readable", "record_id", "url"),
        )
        for depth in range(len(PATH), 0, -1):
            *parent_keys, child_key = PATH[:depth]
            children_json = to_json(
                sort_array(collect_list(struct(child_key, "digest")))
            )
            digest = unhex(sha2(concat(lit(f"{depth}"), children_json), 256))
            nodes = (
                tree._store(depth, nodes)
                .groupBy(*parent_keys)
                .agg(digest.alias("digest"))
            )
        tree._store(0, nodes)
        return tree

    def root(self) -> str:
        """Return the replica's root hash as a hex string. Defined even for an empty archive."""
        return self.level(0).first()["digest"].hex()

    def level(self, depth: int, parents: Snapshot | None = None) -> DataFrame:
        """Return the nodes at ``depth``, optionally limited to those under the keys in ``parents``.

        Nodes are stored sorted by key, so the scan can skip buckets that are not in ``shelves``.
        """
        nodes = self.spark.read.parquet(self._path(depth))
        if parents is None:
            return nodes
        pruned_df = nodes.filter(col("shelf").isin(parents.figures["shelves"]))
        return pruned_df.join(parents.rows, parents.rows.columns, "left_semi")

    def _store(self, depth: int, nodes: DataFrame) -> DataFrame:
        nodes.sortWithinPartitions(*PATH[:depth], "digest").write.parquet(
            self._path(depth)
        )
        return self.spark.read.schema(nodes.schema).parquet(self._path(depth))

    def _path(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"


def diff_replicas(first: MerkleTree, second: MerkleTree) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where the replicas differ, or none if they match.

    ``verdict`` is ``altered`` if the bytes at that offset differ, ``missing`` if only the first
    replica has the span, ``extra`` if only the second has it, and ``moved`` if the second has the
    same bytes elsewhere in the file, e.g. after an insertion. ``length``, ``record_id`` and ``url``
    come from the first replica when available. ``readable_in_first`` and ``readable_in_second``
    indicate which copy to restore from, and are null where a replica has no span. Empty files are
    treated as absent, and duplicate records are distinguished by offset. Records in the same gzip
    member form one span.
    """
    if first.root() == second.root():
        return first.spark.createDataFrame([], _FINDINGS)

    mismatches = None
    for depth in range(1, len(PATH)):
        join_keys = list(PATH[:depth])
        first_df = first.level(depth, mismatches)
        second_df = second.level(depth, mismatches).withColumnRenamed("digest", "other")
        diff_df = first_df.join(second_df, join_keys, "full").filter(
            "digest IS DISTINCT FROM other"
        )
        mismatches = checkpoint(
            diff_df.select(join_keys), "suspects", shelves=collect_set("shelf")
        )
    return _compare_spans(
        first.level(len(PATH), mismatches), second.level(len(PATH), mismatches)
    )


def _compare_spans(first: DataFrame, second: DataFrame) -> DataFrame:
    exact_keys = ["file", "offset", "digest"]
    content_keys = ["file", "digest"]
    first_only_df = first.join(second, exact_keys, "anti")
    second_only_df = second.join(first, exact_keys, "anti")
    first_digests_df = first_only_df.select(content_keys).distinct()
    second_digests_df = second_only_df.select(content_keys).distinct()

    def select_spans(df: DataFrame, side: str) -> DataFrame:
        span = struct("length", "record_id", "url", "readable").alias(side)
        return df.select("file", "offset", span)

    moved_df = select_spans(
        first_only_df.join(second_digests_df, content_keys, "semi"), "ours"
    )
    removed_df = select_spans(
        first_only_df.join(second_digests_df, content_keys, "anti"), "ours"
    )
    added_df = select_spans(
        second_only_df.join(first_digests_df, content_keys, "anti"), "theirs"
    )
    verdict = when(isnull("theirs"), "missing").when(isnull("ours"), "extra")
    diff_df = (
        removed_df.join(added_df, ["file", "offset"], "full")
        .withColumn("verdict", verdict.otherwise("altered"))
        .unionByName(
            moved_df.withColumns({"theirs": col("ours"), "verdict": lit("moved")})
        )
    )
    return diff_df.select(
        "file",
        "offset",
        coalesce("ours.length", "theirs.length").alias("length"),
        "verdict",
        coalesce("ours.record_id", "theirs.record_id").alias("record_id"),
        coalesce("ours.url", "theirs.url").alias("url"),
        col("ours.readable").alias("readable_in_first"),
        col("theirs.readable").alias("readable_in_second"),
    )
