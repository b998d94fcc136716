"""Ingest input tables from a drop folder, CSV files or a database.

These jobs write to ``<out_dir>/tables``. Pass that folder to downstream jobs as ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import to_wall_clock
from tallymill.jobs import job
from tallymill.operators.conform import conform
from tallymill.sources.csv_files import read_csv
from tallymill.sources.inputs import LANDED_FILES, get_input_spec
from tallymill.sources.jdbc import Database
from tallymill.sources.objects import read_objects
from tallymill.sources.schema import TableSpec
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace


@job
def collect_landed_files(
    spark: SparkSession,
    drop_folder: str,
    *,
    out_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Ingest new and modified files from a folder into the ``landed_files`` table.

    Relative paths, such as ``bars/a.csv`` and ``sales/b.csv``, become the object keys. To load a
    large folder incrementally, pass the previous run's start time as ``since`` to skip older files.
    """
    table = Workspace(spark, out_dir).table(LANDED_FILES)
    table.insert_new(read_objects(spark, drop_folder, since))
    return table.read()


@job
def import_csv_files(
    spark: SparkSession,
    path: str,
    *,
    into: str,
    out_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the input table ``into`` with rows from CSV files that share a header.

    ``renames`` maps CSV headers to target column names. Values are read as strings and then cast
    to their declared types, so codes keep their leading zeros.
    """
    source_df = read_csv(spark, path, infer_types=False).withColumnsRenamed(
        dict(renames or {})
    )
    return _replace_input(
        Workspace(spark, out_dir), get_input_spec(into), source_df, load_time
    )


@job
def import_database_table(
    spark: SparkSession,
    url: str,
    *,
    table: str,
    split_by: str,
    into: str,
    out_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
    load_time: datetime | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Overwrite the input table ``into`` with a database table or parenthesised subquery.

    The JDBC read is partitioned on ``split_by``, a numeric or date column, with one range per
    connection. ``renames`` maps source column names to target column names.
    """
    source_df = Database(url, properties or {}, connections).read_in_ranges(
        spark, table, split_by
    )
    renamed_df = source_df.withColumnsRenamed(dict(renames or {}))
    return _replace_input(
        Workspace(spark, out_dir), get_input_spec(into), renamed_df, load_time
    )


def _replace_input(
    workspace: Workspace, spec: TableSpec, df: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Cast and materialize all rows before overwriting, so a bad value leaves the table intact."""
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", to_wall_clock(load_time))
    snapshot = Snapshot(conform(df, spec.columns), "import")
    table = workspace.table(spec)
    workspace.report(f"import_{spec.name}", loaded=table.replace(snapshot.rows))
    snapshot.discard()
    return table.read()
