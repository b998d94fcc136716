"""Shingle sets and their MinHash keys, using tensored LSH banding.

Standard banding computes separate MinHash values for every hash table. Here each document gets a
small set of half keys, and every pair of them forms the key of one table (Andoni and Indyk's scheme
for reusing hash functions). With the defaults, 96 MinHash values yield 276 tables of eight values
each, which would otherwise require 2,208.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size, transform, xxhash64
from xxhash import xxh3_128_digest

from tallymill.llm.tasks import (
    build_list_array,
    map_texts,
    lengths_to_offsets,
    build_struct_array,
)
from tallymill.llm.words import mix64, shingle_sets

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, ASCII-lowercased, as
    64-bit hashes. A shorter text yields a single shingle of all its words, and a text without words
    yields none. Two sets match if their Jaccard similarity is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 24
    minima_per_half_key: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if self.shingle_words < 1 or self.half_keys < 2 or self.minima_per_half_key < 1:
            raise ValueError(
                "It takes one word per shingle, two half keys and one minimum in each"
            )

    def chance_of_miss(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no LSH bucket.

        This false negative rate is 1 in 18,000 at the default threshold.
        """
        p_match = similarity**self.minima_per_half_key
        num_keys = self.half_keys
        return (1 - p_match) ** num_keys + num_keys * p_match * (1 - p_match) ** (
            num_keys - 1
        )

    def reaches(self, numerator: _Numbers, denominator: _Numbers) -> _Numbers:
        """Check whether ``numerator / denominator`` meets the threshold, in exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's ``digest``, ``n_shingles`` and ``half_keys``."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            keys = self._half_keys(
                np.concatenate(sets), lengths_to_offsets(sizes)[:-1][sizes > 0]
            )
            half_keys = build_list_array(
                (sizes > 0) * self.half_keys, keys.ravel().view(np.int64)
            )
            return build_struct_array(
                digest=_hash_shingle_sets(sets), n_shingles=sizes, half_keys=half_keys
            )

        schema = "digest binary, n_shingles bigint, half_keys array<bigint>"
        return map_texts(sketch_batch, text, schema)

    def full_set(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's ``digest`` and all its ``shingles``."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            shingles = build_list_array(
                list(map(len, sets)), np.concatenate(sets).view(np.int64)
            )
            return build_struct_array(
                digest=_hash_shingle_sets(sets), shingles=shingles
            )

        return map_texts(shingle_batch, text, "digest binary, shingles array<bigint>")

    def _half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per set, given the sets' start offsets in ``shingles``."""
        num_perm = self.half_keys * self.minima_per_half_key
        seeds = mix64(
            np.arange(1, num_perm + 1, dtype=np.uint64)
            + np.uint64(self.seed * num_perm)
        )
        permutations = seeds.view(np.uint32).reshape(self.half_keys, -1, 2)
        values = shingles.astype(np.uint32)
        keys = np.tile(mix64(seeds[: self.half_keys]), (len(offsets), 1))
        for key, group in zip(keys.T, permutations):
            for factor, shift in group:
                key[:] = mix64(
                    key + np.minimum.reduceat(values * (factor | 1) + shift, offsets)
                )
        return keys


def table_keys(half_keys: Column | str) -> Column:
    """Return an LSH bucket key for every pair in a sorted array of half keys."""

    def hash_pairs_from(first: Column, index: Column) -> Column:
        remaining = F.slice(half_keys, index + 2, size(half_keys))
        return transform(remaining, lambda second: xxhash64(first, second))

    return flatten(transform(half_keys, hash_pairs_from))


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
