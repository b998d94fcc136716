"""Find terms with a high document frequency by iteratively pruning on byte prefixes.

Most distinct terms in a corpus are rare, and counting them all would shuffle them all. A term's
document frequency cannot exceed that of its prefix, so short prefixes are counted first and only
those that meet the threshold are extended. The rest are pruned, along with all their terms, before
the next shuffle.

Texts are read once. Each block is pre-aggregated into a digest with one row per language and term.
At each level, a document is attributed only to the first of its terms with a given prefix, so a
plain sum over the digest gives the distinct document count for that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    substring,
    when,
    xxhash64,
)

from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.frames import checkpoint
from tallymill.llm.tasks import (
    as_text,
    build_list_array,
    lengths_to_offsets,
    prepare_workers,
)
from tallymill.llm.words import Words
from tallymill.operators.conform import union_all
from tallymill.sources.scratch import Snapshot

# Prefix length in bytes at the first level. It doubles at each subsequent level.
FIRST_PREFIX_BYTES = 3
BLOCK_BYTES = 8 * 1024**2

# Terms consist of lowercased ASCII letters and any non-ASCII characters.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_DIGEST = "lang string, term binary, documents array<int>, sources array<string>, counts array<int>"


def frequent_term_counts(documents: DataFrame, min_documents: int) -> Snapshot:
    """Return the occurrence ``count`` of frequent terms by ``lang``, ``source`` and ``term``.

    A term is frequent in a language if it appears in at least ``min_documents`` of that language's
    rows. Nulls are treated as empty strings.
    """
    digest = checkpoint(term_digest(documents), "term-digest")
    frequent_terms = _find_frequent_terms(digest, min_documents)
    counts = checkpoint(
        _prefilter_by_prefix(
            digest.rows, col("term"), frequent_terms.rows, frequent_terms.count
        )
        .select("lang", "term", inline(arrays_zip("sources", "counts")))
        .groupBy("lang", col("sources").alias("source"), "term")
        .agg(F.sum("counts").alias("count"))
        .join(frequent_terms.rows, ["lang", "term"])
        .withColumn("term", col("term").cast("string")),
        "term-counts",
    )
    for snapshot in (digest, frequent_terms):
        snapshot.discard()
    return counts


def term_digest(documents: DataFrame) -> DataFrame:
    """Pre-aggregate each block of texts into one row per ``lang`` and ``term``.

    ``documents`` holds the number of documents attributed to the term at each level, up to the
    level where the term is complete. ``counts`` holds its occurrences in each of its ``sources``.
    """
    block_bytes = BLOCK_BYTES

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            yield from _build_term_digest(block).to_batches(max_chunksize=20_000)
            pa.default_memory_pool().release_unused()

    prepare_workers(documents.sparkSession)
    texts = documents.select(
        *(as_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    return texts.mapInArrow(digest_partition, _DIGEST)


def prefix_counts(digest: DataFrame, level: int) -> DataFrame:
    """Count ``documents`` and digest ``rows`` per ``lang`` and prefix at the given level.

    The prefix is returned in ``term``. ``is_complete`` is true if it is shorter than the level's
    prefix length, which means it is a whole term. Terms completed at an earlier level are excluded.
    """
    return (
        digest.filter(F.size("documents") > level)
        .groupBy("lang", _prefix(level).alias("term"))
        .agg(
            F.sum(col("documents")[level]).alias("documents"),
            F.count("*").alias("rows"),
        )
        .withColumn("is_complete", F.length("term") < FIRST_PREFIX_BYTES << level)
    )


def _find_frequent_terms(digest: Snapshot, min_documents: int) -> Snapshot:
    is_incomplete = ~col("is_complete")
    base_df = candidates = digest.rows.select("lang", "term", "documents")
    base_row_count, complete_terms = digest.count, []
    for level in count():
        frequent = checkpoint(
            prefix_counts(candidates, level).filter(col("documents") >= min_documents),
            "prefixes",
            open_prefixes=count_if(is_incomplete),
            open_rows=F.sum(when(is_incomplete, col("rows"))),
        )
        complete_terms.append(
            frequent.rows.filter(~is_incomplete).select("lang", "term")
        )
        prefix_count = frequent.figures["open_prefixes"]
        row_count = frequent.figures["open_rows"]
        if not prefix_count:
            return checkpoint(union_all(complete_terms), "kept-terms")
        longer_terms = base_df.filter(F.size("documents") > level + 1)
        candidates = _prefilter_by_prefix(
            longer_terms,
            _prefix(level),
            frequent.rows.filter(is_incomplete),
            prefix_count,
        )
        # A few very long terms can take many levels, so avoid rescanning the full digest each time.
        if 4 * row_count <= base_row_count:
            pruned = checkpoint(candidates, "candidates")
            base_df = pruned.rows
            candidates = pruned.rows
            base_row_count = pruned.count


def _prefix(level: int) -> Column:
    return substring("term", 1, FIRST_PREFIX_BYTES << level)


def _prefilter_by_prefix(
    digest: DataFrame, prefix: Column, listed: DataFrame, size: int
) -> DataFrame:
    """Keep rows whose lang and ``prefix`` are in ``listed``, using a Bloom filter to avoid a shuffle.

    False positives are harmless: any extension of a rare prefix fails the threshold once counted.
    """
    keys = listed.select(xxhash64("lang", "term").alias("key"))
    keyed = digest.withColumn("key", xxhash64("lang", prefix))
    return BlockedBloomFilter(keys, "key", size).possible_hits(keyed).drop("key")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_term_digest(block: pa.RecordBatch) -> pa.Table:
    block = block.sort_by([("lang", "ascending"), ("source", "ascending")])
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    words = Words(
        pa.array([text.translate(_TERM_BYTES) for text in texts], pa.large_string())
    )
    order = pc.sort_indices(words.vocabulary).to_numpy()
    vocabulary = words.vocabulary.take(order).cast(pa.binary())

    # A posting is a (term, document) pair. Postings sort by term, then by lang and source.
    keys = np.argsort(order)[words.codes] * len(block) + words.owners
    postings, occurrences = np.unique(keys, return_counts=True)
    term_ids, doc_indices = np.divmod(postings, len(block))
    langs, sources = (
        block[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    is_row_start = _changes(term_ids) | _changes(langs[doc_indices])
    posting_rows = np.cumsum(is_row_start) - 1
    row_starts = np.flatnonzero(is_row_start)
    source_starts = np.flatnonzero(is_row_start | _changes(sources[doc_indices]))
    sources_per_row = np.bincount(posting_rows[source_starts])

    lengths = pc.binary_length(vocabulary).to_numpy()[term_ids[row_starts]]
    levels = np.frexp(lengths // FIRST_PREFIX_BYTES)[1] + 1
    offsets = lengths_to_offsets(levels)
    positions = offsets[posting_rows] + _first_unique_prefix_levels(
        vocabulary, term_ids, doc_indices
    )
    cumulative_counts = lengths_to_offsets(
        np.bincount(positions, minlength=offsets[-1])
    )
    doc_counts = cumulative_counts[1:] - np.repeat(
        cumulative_counts[offsets[:-1]], levels
    )
    return pa.table(
        {
            "lang": block["lang"].take(doc_indices[row_starts]),
            "term": vocabulary.take(term_ids[row_starts]),
            "documents": build_list_array(levels, doc_counts.astype(np.int32)),
            "sources": build_list_array(
                sources_per_row, block["source"].take(doc_indices[source_starts])
            ),
            "counts": build_list_array(
                sources_per_row,
                np.add.reduceat(occurrences, source_starts).astype(np.int32),
            ),
        }
    )


def _first_unique_prefix_levels(
    vocabulary: pa.Array, term_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each posting's first level at which no earlier term in its document shares its prefix."""
    doc_order = np.argsort(
        doc_indices.astype(np.min_scalar_type(doc_indices.max(initial=0))), stable=True
    )
    non_first_positions = np.flatnonzero(~_changes(doc_indices[doc_order]))
    postings = doc_order[non_first_positions]
    previous_terms = term_ids[doc_order[non_first_positions - 1]]
    levels = np.zeros(len(term_ids), np.int64)
    length = FIRST_PREFIX_BYTES
    while len(postings):
        prefixes = pc.binary_slice(vocabulary, 0, length)
        prefix_ids = lengths_to_offsets(
            pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False)
        )
        is_shared = prefix_ids[term_ids[postings]] == prefix_ids[previous_terms]
        postings = postings[is_shared]
        previous_terms = previous_terms[is_shared]
        length = 2 * length
        levels[postings] += 1
    return levels


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0
