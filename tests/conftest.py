"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from tallymill import build_session
from tallymill.sources.scratch import scratch_space
from tests.odd_tables import populate_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS, InputFolder

# Thousands of tiny queries do not benefit from the optimising JIT compiler or a concurrent GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    with scratch_space(session):
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans on small tables: no broadcasts and multiple partitions."""
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def inputs(tmp_path):
    """Return empty input tables for a test to populate."""
    return InputFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small input tables with nulls, ties, duplicates and malformed text."""
    folder = InputFolder(tmp_path_factory.mktemp("odd"))
    populate_edge_case_rows(folder, seed=1)
    return folder.path
