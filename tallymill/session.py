"""Spark session configuration tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution uses runtime sizes to choose broadcast joins and balance partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs exceed the default cache of 100 generated classes, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs, so sessions can share a class loader and its generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2

_settings_lock = RLock()
# Maps each overridden (session, setting) to its reference count and original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallymill").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, regardless of row width.

    Spark defaults to 64 MB per batch, and several copies are held off-heap. A lower limit is set
    unless the session already configures one. It must remain set after this call because
    DataFrames are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def briefly(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Override settings under a lock for a short call that copies them, e.g. starting a stream."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@contextmanager
def holding(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a setting during a long-running operation without blocking other threads.

    Contexts may overlap across threads. The last one to exit restores the original value.
    """
    with _settings_lock:
        ref_count, original = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, _ = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original
            else:
                spark.conf.set(name, original)
