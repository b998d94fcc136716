"""A merge-on-read change log stored alongside a table, so merges write only the changed rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.ranking import latest_per_key
from tallymill.sources import filesystem
from tallymill.sources.schema import TableSpec


class ChangeLog:
    """A change log with one Parquet directory per batch, at ``<table>/_changes/<batch_id>``.

    A batch is visible only once Spark writes its ``_SUCCESS`` marker, so it is applied atomically.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, table_path: str) -> None:
        self._spark = spark
        self._spec = spec
        self._root = f"{table_path}/_changes"
        self._compacted_note = f"{self._root}/compacted"

    def batches(self) -> list[int]:
        """Return the IDs of committed batches not yet compacted into the base table."""
        return [
            batch_id
            for batch_id in self._started()
            if self._has(f"{batch_id}/_SUCCESS")
        ]

    def read(self, batch_ids: list[int]) -> DataFrame:
        """Return the latest row per key across one or more batches."""
        df = self.versions(batch_ids)
        latest = (
            latest_per_key(df, self._spec.key, ["_batch"]) if len(batch_ids) > 1 else df
        )
        return latest.drop("_batch")

    def versions(self, batch_ids: list[int]) -> DataFrame:
        """Return all rows from one or more batches, with the batch ID in ``_batch``."""
        reader = self._spark.read.schema(f"{self._spec.ddl}, _batch bigint")
        return reader.parquet(*(f"{self._root}/{batch_id}" for batch_id in batch_ids))

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch. Its keys must be unique."""
        batch_id = self._started().stop
        batch_df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        batch_df.hint("rebalance").write.save(f"{self._root}/{batch_id}", "parquet")

    def mark_compacted(self, batch_ids: list[int]) -> None:
        """Mark batches as compacted. Their directories are retained for in-flight readers."""
        filesystem.write_text(self._spark, self._compacted_note, str(max(batch_ids)))

    def _started(self) -> range:
        """Return uncompacted batch IDs. IDs are contiguous, so no directory listing is needed."""
        first_id = self._compacted() + 1
        return range(
            first_id,
            next(batch_id for batch_id in count(first_id) if not self._has(batch_id)),
        )

    def _has(self, name: str | int) -> bool:
        return filesystem.exists(self._spark, f"{self._root}/{name}")

    def _compacted(self) -> int:
        return int(filesystem.read_text(self._spark, self._compacted_note) or 0)
