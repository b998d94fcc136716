"""Detect boilerplate lines shared by many unrelated documents, such as menus, notices and footers.

Frequency alone would also flag the content of heavily duplicated documents, so a frequent line
counts as common only if the documents containing it are mostly dissimilar. This is measured by the
variance of their MinHash keys, which equals the variance of a random key multiplied by the
probability that two of the documents have different keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_list,
    desc,
    explode,
    lit,
    split,
    struct,
    transform,
    var_samp,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.frames import (
    checkpoint,
    skew_safe_join,
    unique_column_name,
    with_udf_columns,
)
from tallymill.llm.minhash import Similarity
from tallymill.llm.tasks import as_text, iter_slices, prepare_workers

# Maximum number of common lines to broadcast, most frequent first. The rest are looked up by join.
MOST_SHARED_LINES = 2_000_000

# Maps each trimmed line to its document frequency, or to 1 if it is not a common line.
SpreadLookup = Callable[[pa.Array], np.ndarray]

_SKETCH = Similarity(shingle_words=3, half_keys=16, minima_per_half_key=1)
_WHITE_SPACE, _SPARK_HASH_SEED = " \t\n\v\f\r", 42


@dataclass(frozen=True)
class CommonLines:
    """A corpus's ``count`` common lines, with hash (``line``) and document count (``spread``)."""

    count: int = 0
    shared: Broadcast | None = None
    others: DataFrame | None = None

    @classmethod
    def find(
        cls, documents: DataFrame, min_documents: int = 10, min_distance: float = 0.5
    ) -> CommonLines:
        """Find lines that occur in at least ``min_documents`` documents.

        The estimated mean Jaccard distance of those documents must be at least ``min_distance``.
        """
        minhash_keys = _SKETCH.sketch("text")["half_keys"].alias("keys")
        sketches = checkpoint(
            documents.select(_line_hashes().alias("lines"), minhash_keys), "lines"
        )
        occurrences_df = sketches.rows.select(explode("lines").alias("line"), "keys")
        counts_df = occurrences_df.groupBy("line").count()
        frequent = checkpoint(
            counts_df.filter(col("count") >= min_documents), "frequent-lines"
        )

        variances = (
            var_samp(col("keys")[i] / 2.0**64) for i in range(_SKETCH.half_keys)
        )
        common = checkpoint(
            BlockedBloomFilter(frequent.rows, "line", frequent.count)
            .possible_hits(occurrences_df)
            .groupBy("line")
            .agg(F.count("*").alias("spread"), sum(variances).alias("variance"))
            .filter(col("spread") >= min_documents)
            .filter(col("variance") >= min_distance * _SKETCH.half_keys / 12)
            .drop("variance"),
            "common-lines",
        )
        for snapshot in (sketches, frequent):
            snapshot.discard()

        top_df, overflow_df = common.rows, None
        if common.count > MOST_SHARED_LINES:
            top_df = common.rows.orderBy(desc("spread"), "line").limit(
                MOST_SHARED_LINES
            )
            overflow_df = checkpoint(
                common.rows.join(top_df, "line", "anti"), "other-lines"
            ).rows
        table = _build_lookup_table(*top_df.toArrow().columns)
        return cls(
            common.count,
            documents.sparkSession.sparkContext.broadcast(table),
            overflow_df,
        )

    def examine(
        self,
        documents: DataFrame,
        func: Callable[[pa.Array, SpreadLookup], pa.Array],
        return_type: str,
        derive_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Apply ``func``, which returns one value per text, and add the columns derived from it."""
        broadcast = self.shared
        overflow_col = unique_column_name(documents, "other_lines")

        def process_batch(texts: pa.Array, overflow_lines: pa.Array) -> pa.Array:
            overflow = _build_lookup_table(*overflow_lines.flatten().flatten())
            lookup = partial(
                _lookup_spreads,
                [overflow, broadcast.value] if broadcast else [overflow],
            )
            return pa.concat_arrays(
                [func(texts[chunk], lookup) for chunk in iter_slices(texts)]
            )

        prepare_workers(documents.sparkSession)
        apply_udf = partial(arrow_udf(process_batch, return_type), as_text("text"))
        if self.others is None:
            empty_array = array().cast("array<struct<line: bigint, spread: bigint>>")
            return with_udf_columns(documents, apply_udf(empty_array), derive_columns)
        result_df = with_udf_columns(
            self._with_others(documents, overflow_col),
            apply_udf(overflow_col),
            derive_columns,
        )
        return result_df.drop(overflow_col)

    def _with_others(self, documents: DataFrame, name: str) -> DataFrame:
        """Add an array column ``name`` with each text's common lines that were not broadcast."""
        join_key = unique_column_name(documents, "text_hash")
        keyed_df = documents.withColumn(join_key, xxhash64("text"))
        lines_df = keyed_df.select(
            join_key, explode(_line_hashes()).alias("line")
        ).distinct()
        grouped_matches = skew_safe_join(lines_df, self.others, "line").groupBy(
            join_key
        )
        overflow_df = grouped_matches.agg(
            collect_list(struct("line", "spread")).alias(name)
        )
        return skew_safe_join(
            keyed_df, checkpoint(overflow_df, "listed-lines").rows, join_key, "left"
        ).drop(join_key)


def _line_hashes() -> Column:
    lines = split(as_text("text"), "\n")
    trimmed = array_remove(
        transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE))), ""
    )
    return array_distinct(transform(trimmed, lambda line: xxhash64(line)))


def _build_lookup_table(lines: pa.Array, doc_freqs: pa.Array) -> np.ndarray:
    table = np.array([lines.to_numpy(), doc_freqs.to_numpy()], np.int64)
    return np.ascontiguousarray(table[:, np.argsort(table[0])])


def _lookup_spreads(tables: list[np.ndarray], lines: pa.Array) -> np.ndarray:
    encoded_lines = lines.cast(pa.large_binary()).to_pylist()
    digests = (xxh64_intdigest(line, _SPARK_HASH_SEED) for line in encoded_lines)
    hashes = np.fromiter(digests, np.uint64).view(np.int64)
    result = np.ones(len(lines), np.int64)
    for table_hashes, doc_freqs in (table for table in tables if table.size):
        indices = np.minimum(
            np.searchsorted(table_hashes, hashes), len(table_hashes) - 1
        )
        result = np.where(table_hashes[indices] == hashes, doc_freqs[indices], result)
    return result
