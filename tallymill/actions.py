"""Helpers for jobs that run several Spark actions on the same DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallymill.session import briefly

MAX_CONCURRENT_ACTIONS = 16

# Let AQE coalesce cached plans. Otherwise, small results write one file per shuffle partition.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed.

    ``eager`` materializes the cache up front. Concurrent actions would otherwise each compute the
    DataFrame on different executors.
    """
    if rows.is_cached:
        yield rows
        return
    with briefly(rows.sparkSession, _ADAPTIVE_CACHING):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Returns results in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], None], **aggregates: Column
) -> dict[str, Any]:
    """Call ``write`` on ``rows`` and return the named aggregates, computed in the same pass."""
    observation = Observation()
    write(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return observation.get


def write_with_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the row count."""
    return write_with_metrics(rows, write, row_count=count("*"))["row_count"]
