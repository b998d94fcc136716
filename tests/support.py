"""Test helpers for building small input tables and comparing job results with reference SQL."""

from __future__ import annotations

import csv
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill.expected import expected_sql
from tallymill.sources.inputs import INPUTS

BOM = "\N{BYTE ORDER MARK}"
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(3,1)": pa.decimal128(3, 1),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: Any, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Expect the block to be stopped by the first call of ``owner.name`` that ``when`` accepts."""
    original = getattr(owner, name)

    def crash_or_call(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_or_call), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


class InputFolder:
    """A data directory in which every input table is initially empty."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        for name in INPUTS:
            self.add(name, [])

    def add(
        self, table: str, rows: Iterable[Sequence[Any] | Mapping[str, Any]]
    ) -> Path:
        """Append a Parquet file. Dates and timestamps may be ISO text; omitted columns are null."""
        columns = INPUTS[table].columns
        records = [
            row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
        ]
        arrays = {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
        path = Path(self.path, f"{table}.parquet", f"{uuid4().hex}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(arrays), path)
        return path


def response(
    response_id: int, endpoint: str, body: Any, **columns: Any
) -> dict[str, Any]:
    """Build an HTTP 200 ``api_responses`` row. The body is JSON-encoded unless a string or None."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "fetched_at": "2025-10-01",
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.sql(statement)


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that a result's columns, types and rows match the named reference query."""
    expected = run_sql(expected_sql(name), data_dir)
    types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert result_df.dtypes == list(zip(expected.columns, types)), result_df.dtypes
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


def list_data_files(directory: Path, suffix: str) -> list[Path]:
    """List data files under ``directory``, skipping hidden and metadata paths as readers do."""
    return sorted(
        path
        for path in directory.rglob(f"*{suffix}")
        if path.is_file()
        and not any(p[0] in "._" for p in path.relative_to(directory).parts)
    )


def read_csv_export(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Parse an export with Python's CSV reader and return its header and sorted records."""
    headers, records = [], []
    for path in list_data_files(directory, ".csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        headers.append(header)
        records.extend(rows)
    assert all(header == headers[0] for header in headers), headers
    return headers[0], sorted(records)


def read_report(out_dir: Path, name: str) -> dict[str, Any]:
    """Load the metrics from a job's JSON report."""
    return json.loads((out_dir / "reports" / f"{name}.json").read_text())


def _coerce_value(value: Any, dtype: str) -> Any:
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and dtype.startswith("decimal")
        else value
    )


def _values_equal(first: Any, second: Any) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    return [
        (1,) if value is None else (2,) if value != value else (0, value)
        for value in row
    ]
