"""Streaming SHA-256 digests of id lists that may not fit in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.llm.tasks import prepare_workers

EMPTY_DIGEST = sha256().hexdigest()
# Ids that differ only in this many low bits are serialized as one sorted run, bounding its size.
RUN_BITS = 14

_ROWS_PER_BATCH = 10_000


def id_list_digests(
    rows: DataFrame, keys: Sequence[str], ids: str, name: str
) -> DataFrame:
    """Group by ``keys`` and return the hex digest of the distinct ``ids``, ascending and comma-joined.

    Runs of ids are sorted and serialized in parallel. Hashing is order-dependent, so each group's
    runs are then streamed through a single task, which holds one batch in memory at a time.
    """
    serialized_ids = array_join(sort_array(collect_set(ids)).cast("array<string>"), ",")
    runs = rows.groupBy(*keys, shiftright(ids, RUN_BITS).alias("_run")).agg(
        serialized_ids.alias(name)
    )
    sorted_runs = (
        runs.repartition(*keys).sortWithinPartitions(*keys, "_run").drop("_run")
    )
    schema = to_arrow_schema(sorted_runs.schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        all_runs = (
            run for batch in batches for run in zip(*batch.to_pydict().values())
        )
        for key, group in groupby(all_runs, key=lambda run: run[:-1]):
            digest = sha256(next(group)[-1].encode())
            for *_, text in group:
                digest.update(f",{text}".encode())
            yield *key, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    prepare_workers(rows.sparkSession)
    return sorted_runs.mapInArrow(digest_partition, sorted_runs.schema)
