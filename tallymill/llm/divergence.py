"""Compare term distributions across the sources of a language and find overrepresented terms.

An outlier source is often spam, boilerplate or mislabelled, and two near-identical sources are
often the same crawl. Probabilities are smoothed and stored as integer parts per billion, so results
are exact and reproducible on any cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallymill.llm.frames import checkpoint, skew_safe_join
from tallymill.llm.iceberg import frequent_term_counts
from tallymill.llm.tasks import as_text

SCALE = 10**9
# Approximate tile dimensions. Each tile compares two panels of sources over one slice of terms.
PANEL_SOURCES, SLICE_TERMS = 64, 2_048


def source_divergence(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compute pairwise distances between sources and each source's most overrepresented terms.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term is a run of lowercased ASCII letters and non-ASCII characters. Each language's vocabulary
    is the V terms found in at least ``min_documents`` of its rows. Given N total occurrences of
    them, a term's probability is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``.

    When ``part`` is ``pair``, the items are the other sources of the language and the value is the
    L1 distance between the two distributions, or 0 if the vocabulary is empty. When ``part`` is
    ``term``, the items are the ``top_terms`` terms occurring in the source whose probability most
    exceeds the language-wide one, and the value is the difference. Items are ranked by descending
    value, then in byte order.

    Only ``lang``, ``source`` and ``text`` are read, with nulls treated as empty strings. Texts and
    terms are never truncated, and duplicate rows count as separate documents. Sources with no terms
    are still compared. Empty input returns no rows.
    """
    if min_documents < 1 or smoothing < 1:
        raise ValueError("min_documents and smoothing must be at least 1")
    counts = frequent_term_counts(documents, min_documents)
    lang_counts_df = counts.rows.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count")
    )
    vocabulary = checkpoint(lang_counts_df, "vocabulary")
    stats_df = checkpoint(
        _compute_group_stats(documents, counts.rows, vocabulary.rows), "groups"
    ).rows

    term_counts_df = counts.rows.join(vocabulary.rows, ["lang", "term"]).withColumn(
        "group", _group()
    )
    probs_df = checkpoint(
        skew_safe_join(term_counts_df, stats_df.drop("lang", "source"), "group").select(
            *("lang", "source", "term", "n_terms", "n_sources"),
            _smoothed_probability("count", "total", smoothing).alias("share"),
            _smoothed_probability("lang_count", "lang_total", smoothing).alias(
                "lang_share"
            ),
        ),
        "shares",
    ).rows
    for snapshot in (counts, vocabulary):
        snapshot.discard()

    pairs_df = _compute_pairwise_distances(
        probs_df,
        stats_df.withColumn("share", _smoothed_probability("0", "total", smoothing)),
    )
    excess_df = probs_df.selectExpr(
        "lang", "source", "term AS item", "share - lang_share AS value"
    )
    terms_df = _rank_items(excess_df.filter("value > 0"), "term").filter(
        col("rank") <= top_terms
    )
    return _rank_items(pairs_df, "pair").union(terms_df)


def _group() -> Column:
    return struct("lang", "source")


def _compute_group_stats(
    documents: DataFrame, counts: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Return each ``group`` with its ``total`` in-vocabulary term count and its language stats."""
    zero_counts_df = documents.select(as_text("lang"), as_text("source"), lit(0))
    totals_df = checkpoint(
        counts.select("lang", "source", "count")
        .union(zero_counts_df)
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total")),
        "totals",
    ).rows
    lang_stats_df = (
        totals_df.groupBy("lang")
        .agg(F.sum("total").alias("lang_total"), F.count("*").alias("n_sources"))
        .join(
            vocab_df.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left"
        )
        .fillna({"n_terms": 0})
    )
    groups_df = totals_df.withColumn("group", _group())
    return skew_safe_join(groups_df, checkpoint(lang_stats_df, "langs").rows, "lang")


def _smoothed_probability(count: str, total: str, smoothing: int) -> Column:
    """Return a term's scaled, smoothed probability. Uses a decimal to avoid 64-bit overflow."""
    numerator = f"CAST({count} + {smoothing} AS DECIMAL(20, 0)) * {SCALE}"
    return expr(f"1 + ({numerator}) div greatest({total} + {smoothing} * n_terms, 1)")


def _compute_pairwise_distances(
    probs_df: DataFrame, default_probs_df: DataFrame
) -> DataFrame:
    """Compute the L1 distance (``value``) from each ``source`` to each other ``item`` per ``lang``.

    ``probs_df`` holds only the terms that occur in a source; ``default_probs_df`` holds the
    probability of its unseen terms. Each default is replicated to every slice as a null-term row.
    """
    n_slices = greatest(ceil(col("n_terms") / SLICE_TERMS), lit(1))
    n_panels = ceil(col("n_sources") / PANEL_SOURCES)
    entries_df = probs_df.withColumn(
        "slice", pmod(xxhash64("term"), n_slices)
    ).unionByName(
        default_probs_df.withColumn("slice", explode(sequence(lit(0), n_slices - 1))),
        allowMissingColumns=True,
    )
    return (
        entries_df.withColumn("panel", pmod(xxhash64("source"), n_panels))
        .withColumn("partner", explode(sequence(lit(0), n_panels - 1)))
        .select(
            "lang", "source", "term", "share", "n_terms", "slice", "panel", "partner"
        )
        .groupBy(
            "lang", "slice", least("panel", "partner"), greatest("panel", "partner")
        )
        .applyInArrow(
            _compute_tile_distances,
            "lang string, source string, item string, value long",
        )
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term slice's contribution to each pairwise distance.

    The first slice adds a baseline that treats the whole vocabulary as unseen in both sources.
    Every slice then corrects that baseline for the terms it contains.
    """
    sources = tile.filter(pc.is_null(tile["term"]))
    entries = tile.filter(pc.is_valid(tile["term"]))
    terms = pc.unique(entries["term"])
    default_probs = sources["share"].to_numpy()
    probs = np.repeat(default_probs[:, None], len(terms), axis=1)
    row_indices = pc.index_in(entries["source"], sources["source"]).to_numpy()
    probs[row_indices, pc.index_in(entries["term"], terms).to_numpy()] = entries[
        "share"
    ].to_numpy()

    n_unseen = (
        tile["n_terms"][0].as_py() if tile["slice"][0].as_py() == 0 else 0
    ) - len(terms)
    distances = np.array(
        [np.abs(probs - source_probs).sum(axis=1) for source_probs in probs]
    )
    distances += n_unseen * np.abs(default_probs - default_probs[:, None])
    pair_mask = sources["partner"].to_numpy()[:, None] == sources["panel"].to_numpy()
    left, right = np.nonzero(pair_mask & ~np.eye(len(sources), dtype=bool))
    keys = [
        sources["lang"].take(left),
        sources["source"].take(left),
        sources["source"].take(right),
    ]
    return pa.table(
        [*keys, distances[left, right]], ["lang", "source", "item", "value"]
    )


def _rank_items(items_df: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window).alias("rank")
    return items_df.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank
    )
