"""Helpers for running Arrow and NumPy code on bounded-size chunks inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallymill.session import is_local, limit_arrow_batches
from tallymill.sources import filesystem

# Intermediate arrays are many times larger than the input text.
SLICE_BYTES = 1024**2
BATCH_BYTES = 4 * SLICE_BYTES

_LIBRARY_HOME = str(Path(__file__).parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session for tasks that run this package's code.

    Limits the Arrow batch size. In local mode, also adds the package to the workers'
    ``PYTHONPATH``, so it does not need to be installed.
    """
    limit_arrow_batches(spark)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and _LIBRARY_HOME not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, _LIBRARY_HOME])
        )


def as_text(column: Column | str) -> Column:
    """Coerce a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes (elements for arrays), never splitting a value.

    After the last slice is consumed, Arrow's unused pooled memory is released to the OS.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        // target_size
    )
    bounds = np.flatnonzero(np.diff(slice_ids)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *bounds.tolist(), len(values)])
    )
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one value per text and never gets nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    prepare_workers(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(as_text(text))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def task_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow can resolve on any executor."""
    return filesystem.to_uri(spark, path).replace("s3a://", "s3://", 1)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    arrow_fs, directory = fs.FileSystem.from_uri(folder_uri)
    arrow_fs.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as sink:
        yield sink
    arrow_fs.move(temp_path, f"{directory}/{name}")
