"""Set similarity within a tile: prune pairs by bitmap signature, then verify the exact overlap.

A set's signature has one bit flipped for each of its hashes. Each bit that differs between two
signatures implies at least one hash in their symmetric difference, so the Hamming distance gives an
upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallymill.llm.tasks import build_list_array, lengths_to_offsets

BITS_PER_SHINGLE = 2


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature. Its power-of-two width allows XOR-folding to any narrower one."""
    width = max(1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), 64)
    flips = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flips & 1).tobytes()


class Tile:
    """Pairwise comparison of the rows in two blocks, or within a single block.

    ``rows`` must contain ``node``, ``block``, ``size`` and ``signature``, plus the tile's
    ``low`` and ``high`` block ids.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self._rows, self._threshold = rows, threshold
        self._sizes = rows["size"].to_numpy()

    def hopefuls(self) -> pa.Table:
        """Return the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(self._rows), bool)
        for idx, others in self.candidates():
            is_candidate[idx] = is_candidate[others] = True
        return self._rows.select(["low", "high", "node", "block"]).filter(is_candidate)

    def links(self) -> pa.Table:
        """Return each matched ``node``, its component's ``root`` in the tile and its ``n_links``.

        Requires a ``shingles`` column, sorted as unsigned integers, and a ``copies`` column with
        the number of duplicates each row represents.
        """
        nodes = self._rows["node"].to_numpy()
        copies = self._rows["copies"].to_numpy()
        shingles = self._rows["shingles"].combine_chunks().flatten().to_numpy()
        sets = _diff_against_majority(
            build_list_array(self._sizes, shingles.view(np.uint64))
        )
        roots = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for idx, others in self.candidates():
            diff_sizes = _count_symmetric_differences(
                sets[idx].values.to_numpy(), sets.take(others)
            )
            matches = others[self._are_alike(idx, others, diff_sizes)]
            n_links[idx] += copies[matches].sum()
            n_links[matches] += copies[idx]
            should_merge = np.zeros(len(nodes), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[idx]
        components = pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links})
        return components.filter(n_links > 0)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield row indices with their candidates that pass the size and bitmap filters.

        Each pair is emitted once.
        """
        blocks = self._rows["block"].to_numpy()
        bitmaps = self._bitmaps()
        low, high = (
            np.flatnonzero(blocks == self._rows[b][0].as_py()) for b in ("low", "high")
        )
        is_self_join = np.array_equal(low, high)
        for pos, idx in enumerate(low, start=1):
            others = high[pos:] if is_self_join else high
            hamming = np.bitwise_count(bitmaps[others] ^ bitmaps[idx]).sum(
                axis=1, dtype=np.int64
            )
            min_diff_sizes = np.maximum(
                hamming, np.abs(self._sizes[others] - self._sizes[idx])
            )
            if len(others := others[self._are_alike(idx, others, min_diff_sizes)]):
                yield idx, others

    def _are_alike(
        self, idx: int, others: np.ndarray, diff_sizes: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, given their symmetric difference sizes."""
        total_sizes = self._sizes[others] + self._sizes[idx]
        overlap = (total_sizes - diff_sizes) // 2
        threshold = self._threshold
        return (
            overlap * threshold.denominator
            >= (total_sizes - overlap) * threshold.numerator
        )

    def _bitmaps(self) -> np.ndarray:
        """Return the signatures as rows of 64-bit words, XOR-folded to the narrowest width."""
        bitmaps = [
            np.frombuffer(bits, np.uint64)
            for bits in self._rows["signature"].to_pylist()
        ]
        n_words = min(map(len, bitmaps))
        return np.array(
            [np.bitwise_xor.reduce(bits.reshape(-1, n_words)) for bits in bitmaps]
        )


def _count_symmetric_differences(query: np.ndarray, others: pa.ListArray) -> np.ndarray:
    """Return the symmetric difference size between the sorted ``query`` and each of ``others``."""
    sizes = others.value_lengths().to_numpy()
    values = others.flatten().to_numpy()
    if not len(query):
        return sizes
    is_common = query.take(np.searchsorted(query, values), mode="clip") == values
    return (
        len(query)
        + sizes
        - 2 * np.diff(lengths_to_offsets(is_common)[lengths_to_offsets(sizes)])
    )


def _diff_against_majority(sets: pa.ListArray) -> pa.ListArray:
    """Return each sorted set's symmetric difference with the values found in most of the sets.

    This preserves pairwise symmetric differences while making the sets much smaller for
    near-duplicates of the same text.
    """
    if len(sets) <= 2:
        return sets
    values, counts = np.unique(sets.flatten().to_numpy(), return_counts=True)
    majority = values[2 * counts > len(sets)]
    diffs = [
        np.setxor1d(row.values.to_numpy(), majority, assume_unique=True) for row in sets
    ]
    return build_list_array(list(map(len, diffs)), np.concatenate(diffs))
