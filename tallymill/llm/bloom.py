"""A blocked Bloom filter, built by an aggregation and probed by a broadcast join.

Each key hashes to one 512-bit block (one cache line) and sets one bit in each of the block's
eight words (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
Applied before an exact join, it keeps nearly all unmatched rows out of the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallymill.llm.frames import unique_column_name

WORDS_PER_BLOCK = 8
# Cap the broadcast bitset at 64 MiB. Overfilling adds false positives but never false negatives.
MOST_BLOCKS = 2**20


class BlockedBloomFilter:
    """Bloom filter over the ``key`` column of ``listed``, sized for ``count`` values.

    With 12 bits per key, the false positive rate is about 0.5%.
    """

    def __init__(
        self, listed: DataFrame, key: str, count: int, bits_per_key: float = 12
    ) -> None:
        self.key = key
        required_blocks = ceil(count * bits_per_key / (64 * WORDS_PER_BLOCK))
        self.block_count = min(max(required_blocks, 1), MOST_BLOCKS)
        self._blocks = listed.groupBy(self._block()).agg(
            array(*map(bit_or, self._masks()))
        )

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return self._probe(rows, "left_semi")

    def certain_misses(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._probe(rows, "left_anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        block_col = unique_column_name(rows, "block")
        words_col = unique_column_name(rows, "words")
        bits_are_set = [
            col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(self._masks())
        ]
        blocks = broadcast(self._blocks.toDF(block_col, words_col))
        return rows.join(blocks, [self._block() == col(block_col), *bits_are_set], how)

    def _block(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.block_count))

    def _masks(self) -> list[Column]:
        """Return a single-bit mask for each word, selected by six bits of a second hash."""
        bit_hash = xxhash64(lit("bits"), self.key)
        one = lit(1).cast("bigint")
        positions = (
            shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
        )
        return [call_function("shiftleft", one, pos.cast("int")) for pos in positions]
