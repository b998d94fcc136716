"""An append-only Parquet table with additive schema evolution and no file rewrites."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, from_json, lit, to_json, when

from tallymill.sources import filesystem

# Lists the columns in a row's source, to distinguish an explicit null from a missing column.
DELIVERED_COLUMN = "_delivered"
# Partition column. No leading underscore, since some readers treat such directories as hidden.
LOAD_RUN_COLUMN = "load_run"


def escape_column_name(name: str) -> str:
    """Percent-encode a column name for storage; ``urllib.parse.unquote`` restores the original.

    Most names are unchanged. Escapes characters that Spark would case-fold or parse as column path
    syntax, and the first character of any name that looks like an internal column.
    """

    def escape_char(index: int, char: str) -> str:
        is_special = char in "%.`*" or (index == 0 and _is_internal_column(name))
        if is_special or char.upper().lower() != char:
            return "".join(f"%{byte:02x}" for byte in char.encode())
        return char

    return "".join(map(escape_char, range(len(name)), name))


def get_original_column_names(df: DataFrame) -> dict[str, str]:
    """Map each data column's stored name to its original, unescaped name."""
    return {name: unquote(name) for name in df.columns if not _is_internal_column(name)}


class EvolvingTable:
    """A table with one ``load_run=<number>`` partition per append, each with its own schema.

    Any Spark reader can see all columns by enabling ``mergeSchema``. A run is committed once Spark
    writes its ``_SUCCESS`` marker.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def has_run(self, run_id: int) -> bool:
        """Return whether the given run has been committed."""
        return filesystem.exists(self.spark, f"{self._folder(run_id)}/_SUCCESS")

    def append(
        self,
        run_id: int,
        df: DataFrame,
        column_exprs: Mapping[str, Column],
        source_cols: Column,
    ) -> None:
        """Write a run, overwriting any partial output from an interrupted attempt.

        ``column_exprs`` maps data column names to expressions, and ``source_cols`` lists the names
        present in each row's source. Underscore-prefixed columns of ``df`` are preserved.
        """
        internal_cols = [name for name in df.columns if name.startswith("_")]
        data_cols = (
            expr.alias(escape_column_name(name)) for name, expr in column_exprs.items()
        )
        output = df.select(
            *internal_cols, to_json(source_cols).alias(DELIVERED_COLUMN), *data_cols
        )
        output.write.mode("overwrite").parquet(self._folder(run_id))

    def read(self, defaults: Mapping[str, object] | None = None) -> DataFrame:
        """Read with the merged schema. Columns missing from a row's source get a default or null.

        Defaults are applied at read time rather than stored, so they also cover historical rows.
        """
        names = filesystem.list_names(self.spark, self.path)
        *prior_runs, last_run = sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(LOAD_RUN_COLUMN)
        )
        runs = prior_runs + [last_run] * self.has_run(last_run)
        reader = self.spark.read.options(mergeSchema=True, basePath=self.path)
        df = reader.parquet(*map(self._folder, runs))

        source_cols = from_json(DELIVERED_COLUMN, "array<string>")
        fill_exprs = {}
        for stored_name, name in get_original_column_names(df).items():
            if name in (defaults or {}):
                is_missing = ~array_contains(source_cols, lit(name))
                fill_exprs[stored_name] = when(
                    is_missing, lit(defaults[name])
                ).otherwise(col(stored_name))
        return df.withColumns(fill_exprs).drop(DELIVERED_COLUMN)

    def _folder(self, run_id: int) -> str:
        return f"{self.path}/{LOAD_RUN_COLUMN}={run_id}"


def _is_internal_column(name: str) -> bool:
    return name.startswith("_") or name == LOAD_RUN_COLUMN
