"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tallymill.actions import write_with_metrics
from tallymill.session import is_local
from tallymill.sources.filesystem import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_roots: list[TempFolder] = []
_current_scratch_root: ContextVar[TempFolder | None] = ContextVar(
    "own_space", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """Return a new folder for temporary files."""
    root = _current_scratch_root.get() or (
        _active_scratch_roots[-1] if _active_scratch_roots else None
    )
    return TempFolder(
        spark, root.path if root else f"{get_shared_folder(spark)}/tallymill", label
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary files created by jobs that ran inside the block.

    Results are lazy and may read those files, so they must be consumed inside the block.
    """
    _active_scratch_roots.append(create_scratch_folder(spark, "run"))
    try:
        yield
    finally:
        _active_scratch_roots.pop().remove()


@contextmanager
def own_scratch_space(spark: SparkSession) -> Iterator[None]:
    """Provide a thread-local :func:`scratch_space` so other jobs can run concurrently."""
    root = create_scratch_folder(spark, "step")
    token = _current_scratch_root.set(root)
    try:
        yield
    finally:
        _current_scratch_root.reset(token)
        root.remove()


class Snapshot:
    """A DataFrame materialized to shared storage to truncate its lineage and freeze its values.

    The row ``count`` and the named aggregates in ``figures`` are computed during the write.
    """

    def __init__(self, rows: DataFrame, label: str, **aggregates: Column) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, label)
        self.figures = write_with_metrics(
            rows, self._write, count=count("*"), **aggregates
        )
        self.count: int = self.figures.pop("count")
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the snapshot's files. Call this only when ``rows`` is no longer needed."""
        self._folder.remove()

    def _write(self, rows: DataFrame) -> None:
        rows.write.parquet(self._folder.path)
