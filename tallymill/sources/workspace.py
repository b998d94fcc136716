"""A job's output directory and its layout."""

from __future__ import annotations

import json
import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.actions import write_with_count
from tallymill.sources import filesystem
from tallymill.sources.inputs import read_table_or_empty, read_table
from tallymill.sources.schema import TableSpec
from tallymill.sources.scratch import create_scratch_folder
from tallymill.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)


class Workspace:
    """An output directory. Jobs that use the same directory share its stored tables.

    If ``out_dir`` is omitted, a new directory is created in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(out_dir).rstrip("/")
            if out_dir
            else create_scratch_folder(spark, "job").path
        )

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root, *parts])

    def dated_export(self, name: str, run_date: date | None = None) -> str:
        """Return an export path suffixed with ``run_date``, which defaults to today."""
        return self.path("exports", f"{name}_{run_date or date.today():%Y%m%d}")

    def table(
        self,
        spec: TableSpec,
        *,
        area: str = "tables",
        starts_as: DataFrame | None = None,
    ) -> StoredTable:
        """Open a table for writing, first committing any merge left pending by an interrupted run.

        Paths follow the input table naming convention, so other jobs can use an area as input.
        """
        table = self._locate(spec, area, starts_as)
        table.recover()
        return table

    def stored(self, spec: TableSpec, *, area: str = "tables") -> DataFrame | None:
        """Read another job's table without modifying it, or return None if it does not exist."""
        table = self._locate(spec, area)
        return table.read() if table.exists() else None

    def continued_table(self, spec: TableSpec, data_dir: str) -> StoredTable:
        """Open a stored table, seeding it from the input table only if it does not exist yet."""
        table = self.table(spec)
        if table.exists():
            return table
        return self.table(
            spec, starts_as=read_table_or_empty(self.spark, data_dir, spec)
        )

    def read_current(self, spec: TableSpec, data_dir: str) -> DataFrame:
        """Read a table from the workspace, falling back to the input table in ``data_dir``."""
        stored = self.stored(spec)
        return read_table(self.spark, data_dir, spec) if stored is None else stored

    def save(self, rows: DataFrame, *parts: str) -> DataFrame:
        """Write ``rows`` as Parquet, overwriting any previous output, and read the result back."""
        rows.write.mode("overwrite").parquet(self.path(*parts))
        return self.spark.read.schema(rows.schema).parquet(self.path(*parts))

    def set_aside(self, name: str, rows: DataFrame) -> int:
        """Quarantine rejected rows in ``rejects/<name>`` for inspection and return their count."""
        path = self.path("rejects", name)
        return write_with_count(
            rows, lambda df: df.write.mode("overwrite").parquet(path)
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and write them to ``reports/<name>.json``."""
        text = json.dumps(metrics, default=str)
        logger.info("%s: %s", name, text)
        filesystem.write_text(
            self.spark, self.path("reports", f"{name}.json"), text + "\n"
        )

    def last_report(self, name: str) -> dict[str, Any]:
        """Return the metrics last reported under ``name``, or an empty dict if there are none."""
        text = filesystem.read_text(self.spark, self.path("reports", f"{name}.json"))
        return json.loads(text or "{}")

    def _locate(
        self, spec: TableSpec, area: str, starts_as: DataFrame | None = None
    ) -> StoredTable:
        path = self.path(area, f"{spec.name}.{spec.file_format}")
        return StoredTable(self.spark, spec, path, starts_as)
