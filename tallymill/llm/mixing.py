"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source that would be repeated more than
``max_epochs`` times is capped, and its excess is redistributed by weight until no source exceeds
its cap. Every document is then emitted once per full epoch of its source. For the remaining partial
epoch, documents are sampled in a seeded random order, up to the cutoff closest to the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.frames import checkpoint, skew_safe_join, unique_column_name
from tallymill.llm.words import word_count
from tallymill.operators.numbering import with_row_number

# A document's random sort key consists of three radix digits of 12 bits each.
DIGITS, DIGIT_BITS = 3, 12


class Mixer:
    """Counts the words in ``documents`` once, then plans and applies any number of mixes.

    Reads ``doc_id``, ``text`` and ``source``. A null source is treated as a separate source, and a
    null text has no words. Texts are never truncated, so a source misses its target by at most half
    a document. Rows with duplicate id and text, including nulls, are all counted and sampled
    identically. Empty input gives an empty mix. For a given seed, the mix is deterministic
    regardless of partitioning.
    """

    def __init__(self, documents: DataFrame, seed: int = 0) -> None:
        self._documents = documents
        # Wrap the join key in a struct so that null sources still match.
        self._origin = struct(col("source").cast("string").alias("source"))
        row_hash = xxhash64(lit(seed), "doc_id", "text")
        self._draw = shiftrightunsigned(row_hash, 64 - DIGITS * DIGIT_BITS)
        doc_sizes = documents.select(
            "doc_id",
            self._origin.alias("origin"),
            self._draw.alias("draw"),
            word_count("text").alias("size"),
        )
        self._sizes = checkpoint(doc_sizes, "sizes").rows
        source_sizes = self._sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = checkpoint(source_sizes, "sources", words=F.sum("source_size"))

    def weights_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
        names = self._sources.rows.select("origin.source")
        ranked = with_row_number(names, [asc_nulls_last("source")], "place", start=0)
        weight_index = (col("place") % len(weights)).cast("int")
        weight = get(lit(list(map(float, weights))), weight_index)
        return ranked.select("source", weight.alias("weight"))

    def plan(
        self,
        weights: Mapping[str | None, float] | DataFrame,
        budget: float | None = None,
        max_epochs: float = 3,
    ) -> DataFrame:
        """Compute ``source_size``, ``target``, full ``epochs`` and sampling ``cutoff`` per source.

        ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``; a source without a
        positive weight gets a target of zero. ``budget`` is in words and defaults to the total word
        count. If it exceeds the combined caps, every weighted source is set to its cap.
        """
        if isinstance(weights, Mapping):
            pairs = [(source, float(weight)) for source, weight in weights.items()]
            weights = self._sizes.sparkSession.createDataFrame(
                pairs, "source string, weight double"
            )
        source_weights = weights.groupBy(self._origin.alias("origin")).agg(
            F.sum("weight").alias("weight")
        )
        sources = self._sources.rows.join(source_weights, "origin", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * max_epochs,
            }
        )
        sources = checkpoint(sources, "weights").rows
        total_words = self._sources.figures["words"] or 0
        words_per_weight = _solve_words_per_weight(
            sources, total_words if budget is None else budget
        )
        target = least(col("weight") * words_per_weight, "cap").cast("double")
        return self._with_cutoffs(
            sources.select("origin", "source_size", target.alias("target"))
        )

    def takings(self, plan: DataFrame) -> DataFrame:
        """Return each row's ``size``, source statistics, ``copies`` and words ``taken``."""
        copies = _num_copies(col("draw"), col("epochs"), col("cutoff"))
        return skew_safe_join(
            self._sizes, plan.withColumn("origin", self._origin), "origin"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def mix(self, plan: DataFrame) -> DataFrame:
        """Resample the documents according to ``plan``, preserving all columns."""
        origin_col, quota_col, copy_col = (
            unique_column_name(self._documents, n) for n in ("origin", "share", "copy")
        )
        quotas = plan.select(
            self._origin.alias(origin_col), struct("epochs", "cutoff").alias(quota_col)
        )
        joined = skew_safe_join(
            self._documents.withColumn(origin_col, self._origin), quotas, origin_col
        )
        copies = _num_copies(
            self._draw, col(quota_col)["epochs"], col(quota_col)["cutoff"]
        )
        repeated = joined.withColumn(
            copy_col, explode(array_repeat(lit(0), copies.cast("int")))
        )
        return repeated.drop(origin_col, quota_col, copy_col)

    def _with_cutoffs(self, targets: DataFrame) -> DataFrame:
        """Find the sort key cutoff for each source's final, partial epoch.

        Uses radix selection over word counts per digit, so no source's documents are ever sorted or
        collected. ``missing`` holds the words still to be sampled from the keys under ``prefix``.
        """
        target_words = F.round("target").cast("bigint")
        size = greatest("source_size", lit(1))
        epochs = call_function("div", target_words, size).alias("epochs")
        search_state = targets.select(
            "*", epochs, (target_words % size).alias("missing"), lit(0).alias("prefix")
        )
        state_cols = [*targets.columns, "epochs", "missing"]
        prefix_window = Window.partitionBy("origin").orderBy("prefix")
        for shift in reversed(range(0, DIGITS * DIGIT_BITS, DIGIT_BITS)):
            histogram = (
                skew_safe_join(
                    self._sizes, search_state.select(*state_cols, "prefix"), "origin"
                )
                .filter(shiftright("draw", shift + DIGIT_BITS) == col("prefix"))
                .groupBy(*state_cols, shiftright("draw", shift).alias("prefix"))
                .agg(F.sum("size").alias("words"))
            )
            preceding_words = F.sum("words").over(prefix_window) - col("words")
            boundary = (
                histogram.withColumn("missing", col("missing") - preceding_words)
                .filter(col("missing") <= col("words"))
                .withColumn("place", row_number().over(prefix_window))
                .filter(col("place") == 1)
            )
            search_state = checkpoint(boundary, "cutoffs").rows
        round_up = (2 * col("missing") > col("words")).cast("bigint")
        cutoff = (col("prefix") + round_up).alias("cutoff")
        return search_state.select(
            "origin.source", "source_size", "target", "epochs", cutoff
        )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight to the sources below their caps."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _num_copies(sort_key: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + (sort_key < cutoff).cast("bigint")
