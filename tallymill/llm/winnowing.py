"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of ``k`` code points is hashed. From each ``window`` consecutive hashes, the minimum
(rightmost on ties) is selected along with its position. Two texts that share a substring of
``k + window - 1`` code points therefore share a fingerprint within it, and substrings shorter than
``k`` never match. About ``2 / (window + 1)`` of the hashes are selected.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallymill.llm.tasks import (
    as_text,
    build_list_array,
    map_texts,
    prepare_workers,
    build_struct_array,
)
from tallymill.llm.words import mix64

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Texts are processed in overlapping segments to bound memory use. During the minimum search,
# the low 16 bits of each hash are overwritten to encode its position in the segment.
_SEGMENT_LENGTH = 2**16

# A fingerprint is serialized as the Base64 encoding of these records, 16 characters per record.
_FINGERPRINT_DTYPE = np.dtype([("hash", "<i8"), ("position", "<i4")])
_COMPARISON_TYPE = pa.list_(
    pa.struct(
        {"fingerprint": pa.string(), "size": pa.int64(), "likeness": pa.float64()}
    )
)


@dataclass(frozen=True)
class Winnowing:
    """K-gram and window sizes. The defaults detect any shared substring of 39+ code points."""

    k: int = 16
    window: int = 24

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1 or self.guarantee > _SEGMENT_LENGTH // 2:
            raise ValueError(
                f"k and window must be positive, and at most {_SEGMENT_LENGTH // 2} together"
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: shared substrings at least this long are always detected."""
        return self.k + self.window - 1

    def fingerprints(self, text: Column | str) -> Column:
        """Return an array of ``hash`` and ``position`` (0-based code point offset), in text order.

        Null or empty text has no fingerprints. Text too short for a window yields its minimum hash,
        and text shorter than ``k`` yields the hash of the whole text. Long texts are not truncated.
        """

        def winnow_batch(texts: pa.Array) -> pa.Array:
            hashes, positions = zip(*map(self._winnow, texts.to_pylist()))
            structs = build_struct_array(
                hash=np.concatenate(hashes).view(np.int64),
                position=np.concatenate(positions).astype(np.int32),
            )
            return build_list_array(list(map(len, hashes)), structs)

        return map_texts(winnow_batch, text, "array<struct<hash:bigint,position:int>>")

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return ``fingerprint``, ``size`` and ``likeness`` for ``text``, then each of ``others``.

        The fingerprint serializes all ``size`` hashes and positions into one string, readable with
        :func:`decode_fingerprint`. ``likeness`` is the Jaccard similarity to ``text``, as in
        :func:`likeness`.
        """

        def compare_row(row: Sequence[pa.Scalar]) -> list[tuple]:
            winnowed = [self._winnow(value.as_py()) for value in row]
            hash_sets = [set(hashes.tolist()) for hashes, _ in winnowed]
            results = []
            for (hashes, positions), hash_set in zip(winnowed, hash_sets):
                packed = np.empty(len(hashes), _FINGERPRINT_DTYPE)
                intersection_size = len(hash_set & hash_sets[0])
                packed["hash"], packed["position"] = hashes.view(np.int64), positions
                union_size = len(hash_set) + len(hash_sets[0]) - intersection_size
                results.append(
                    (
                        b64encode(packed),
                        len(packed),
                        intersection_size / union_size if union_size else 1.0,
                    )
                )
            return results

        def compare_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(map(compare_row, zip(*columns)), _COMPARISON_TYPE)

        prepare_workers(SparkSession.active())
        return arrow_udf(compare_batch, from_arrow_type(_COMPARISON_TYPE))(
            *map(as_text, (text, *others))
        )

    def _winnow(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        k = min(self.k, len(code_points))
        window = min(self.window, len(code_points) - k + 1)
        overlap, last_position = k + window - 2, -1
        selected_hashes, selected_positions = [], []
        for start in range(0, len(code_points) - overlap, _SEGMENT_LENGTH - overlap):
            hashes = rolling_hashes(code_points[start : start + _SEGMENT_LENGTH], k)
            min_positions = _rightmost_minima(hashes, window) + start
            positions = min_positions[
                min_positions != np.append(last_position, min_positions[:-1])
            ]
            last_position = min_positions[-1]
            selected_hashes.append(hashes[positions - start])
            selected_positions.append(positions)
        return np.concatenate(selected_hashes), np.concatenate(selected_positions)


def with_fingerprints(
    documents_df: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add or replace the ``fingerprints`` column, computed from each row's ``text``.

    Requires no shuffle. All rows are preserved regardless of their other columns, and identical
    texts get identical fingerprints. Empty input returns no rows.
    """
    return documents_df.withColumn("fingerprints", winnowing.fingerprints("text"))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def decode_fingerprint(fingerprint: str) -> np.ndarray:
    """Decode a :meth:`Winnowing.compare` fingerprint into ``hash`` and ``position`` records."""
    return np.frombuffer(b64decode(fingerprint), _FINGERPRINT_DTYPE)


def rolling_hashes(code_points: np.ndarray, k: int) -> np.ndarray:
    """Hash each k-gram of code points using the difference of two polynomial prefix sums."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        (code_points + np.uint32(1)) * _powers(_BASE)[: len(code_points)],
        out=prefix_sums[1:],
    )
    kgram_sums = prefix_sums[k:] - prefix_sums[:-k]
    return mix64(kgram_sums * _powers(_INVERSE)[: len(kgram_sums)])


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Find the index of each window's rightmost minimum by repeatedly doubling the search width."""
    position_mask = np.uint64(_SEGMENT_LENGTH - 1)
    minima = (hashes | position_mask) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (~minima & position_mask).view(np.int64)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_SEGMENT_LENGTH, base, np.uint64))
