"""Pack integer arrays into compressed blobs to reduce the number of rows and bytes shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_BUNDLE_BYTES = 16 * 1024**2


def pack(rows: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd after grouping their bytes by significance."""
    as_bytes = rows.astype("<i8", copy=False).ravel().view(np.uint8).reshape(-1, 8)
    return zstandard.compress(as_bytes.T.ravel(), 1)


def unpack(blob: bytes | None, rows: int) -> np.ndarray:
    """Decompress a blob into an integer array of ``rows`` rows. A missing blob gives empty rows."""
    byte_planes = np.frombuffer(zstandard.decompress(blob) if blob else b"", np.uint8)
    values = np.ascontiguousarray(byte_planes.reshape(8, -1).T).ravel().view("<i8")
    return values.reshape(rows, -1)


def pack_by_shard(shards: np.ndarray, *rows: np.ndarray) -> dict[int, bytes]:
    """Partition the columns of ``rows`` by shard, preserving order, and pack each partition."""
    order = pc.sort_indices(pa.array(shards)).to_numpy()
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    partitions = np.split(np.stack([row[order] for row in rows]), starts[1:], axis=1)
    return dict(zip(shards[order[starts]].tolist(), map(pack, partitions)))


def batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch records to amortize per-call overhead while bounding their decompressed size."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        blobs = (value for value in record.values() if isinstance(value, bytes))
        batch_bytes += sum(map(zstandard.frame_content_size, blobs))
        if batch_bytes >= _BUNDLE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
