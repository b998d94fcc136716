"""Compressed integer sequences that support vectorized queries without decompression.

Each structure is a view over raw byte buffers, so it can be backed by a memory-mapped file.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

Buffer = bytes | memoryview

_HEADER_BYTES = 24
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


class PackedInts:
    """Integers bit-packed as offsets from the minimum, using ``width`` bits each (at most 56)."""

    def __init__(self, buffer: Buffer) -> None:
        self._least, self.width, self._count = np.frombuffer(buffer, "<i8", 3).tolist()
        # Overlapping 64-bit words with a one-byte stride: each lookup is one read, shift and mask.
        self._words = np.ndarray(
            len(buffer) - _HEADER_BYTES - 7, "<i8", buffer, _HEADER_BYTES, 1
        )

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> bytes:
        """Pack values into a buffer, using the minimum bit width by default."""
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length() if width is None else width
        offset_bytes = (values - min_value).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(offset_bytes, axis=1, bitorder="little")[:, :width]
        header = np.array([min_value, width, len(values)], "<i8")
        return (
            header.tobytes() + np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_pos = places * self.width
        return (
            (self._words[bit_pos >> 3] >> (bit_pos & 7)) & (2**self.width - 1)
        ) + self._least


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(largest / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts each
    bucket of equal high bits, followed by a one for each value in the bucket.
    """

    def __init__(self, low_bits: Buffer, high_bits: Buffer) -> None:
        self._lows = PackedInts(low_bits)
        self._highs = np.frombuffer(high_bits, np.uint8)

    @staticmethod
    def encode(values: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a non-empty array of non-negative values as low-bit and high-bit buffers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        high_bits = np.zeros(len(values) + (values[-1] >> width) + 3, bool)
        high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        low_bits = PackedInts.encode(values & (2**width - 1), width)
        return low_bits, np.packbits(high_bits, bitorder="little").tobytes()

    def __len__(self) -> int:
        return len(self._lows)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones[places] - places - 1) << self._lows.width | self._lows[
            places
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._lows.width, len(self._zeros) - 2)
        low_bits = targets & (2**self._lows.width - 1)
        begin = self._zeros[bucket] - bucket
        end = self._zeros[bucket + 1] - bucket - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(begin < end)
        while len(active):
            middle = (begin[active] + end[active]) >> 1
            diff = self._lows[middle] - low_bits[active]
            is_equal[active] |= diff == 0
            begin[active] = np.where(diff < 0, middle + 1, begin[active])
            end[active] = np.where(diff < 0, end[active], middle)
            active = active[begin[active] < end[active]]
        return begin, is_equal

    @cached_property
    def _ones(self) -> _SetBits:
        return _SetBits(self._highs)

    @cached_property
    def _zeros(self) -> _SetBits:
        return _SetBits(~self._highs)


class _SetBits:
    """Select index that locates the nth set bit using per-byte cumulative popcounts."""

    def __init__(self, bits: np.ndarray) -> None:
        self._bits = bits
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
        )

    def __len__(self) -> int:
        return int(self._before[-1])

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte_idx
            + _NTH_SET_BIT[self._bits[byte_idx], ranks - self._before[byte_idx]]
        )
