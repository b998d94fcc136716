"""Job-managed tables, stored as plain Parquet or JSON directories with a single writer."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit

from tallymill.actions import cached, write_with_count
from tallymill.operators.conform import conform, empty_table, fill_defaults
from tallymill.operators.merge import split_by_changed_key, get_new_rows, upsert
from tallymill.operators.sizes import estimated_bytes, is_small
from tallymill.sources import filesystem
from tallymill.sources.change_folders import ChangeLog
from tallymill.sources.schema import Period, TableSpec

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Compact partitions once they have this many excess files and the mean file size is below this.
MOST_SMALL_FILES, SMALL_FILE_BYTES = 200, 1024**2
# Consolidate the change log once it has this many batches. If it has also reached this fraction of
# the table's size, compact it into the base files instead.
MOST_CHANGE_FOLDERS = 16
LARGEST_DEFERRED_SHARE = 0.1

# By default, Spark truncates JSON timestamps to milliseconds.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


def get_table_version(spark: SparkSession, path: str) -> str:
    """Return a version token that changes whenever a job replaces the table's files."""
    return filesystem.read_text(spark, f"{path}/_edition")


class StoredTable:
    """A table defined by a spec and stored at a path that any Spark reader can load.

    Before its first write, the table reads as ``starts_as``, or as empty. The first write persists
    those initial rows together with the changes, to avoid copying and immediately rewriting them.

    Later merges rewrite only the affected partitions. Spark overwrites a partition by deleting it
    first, so the new data is staged and a pending marker is written before anything is replaced.
    If the job fails in between, the next write completes the commit from the staged data.

    A table that defers merges is merge-on-read: changed rows go to a separate change log. Reads
    through this library apply the log; other readers see the changes after :meth:`compact`. The
    writer limits the number of change log batches and compacts when the log grows large.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        starts_as: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        self._starts_as = starts_as
        self._levels = spec.partitioning.folder_values() if spec.partitioning else {}
        self._options = _FORMAT_OPTIONS[spec.file_format]
        self._staging = f"{path}/_staging"
        self._changes = ChangeLog(spark, spec, path)
        # This marker exists once the table is fully written. It is empty except during a commit.
        self._pending_note = f"{path}/_pending"

    def exists(self) -> bool:
        """Return whether the table has been fully written.

        Raises ValueError if its partition layout differs from the spec, as merges would corrupt it.
        """
        if filesystem.exists(self.spark, self._pending_note):
            return True
        if not filesystem.exists(self.spark, f"{self.path}/_SUCCESS"):
            return False
        if self._levels and not self.spec.partitioning.is_layout_of(
            self._open([self.path])
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(self._levels)}"
            )
        return True

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``period`` if it is partitioned by date."""
        exists = self.exists()
        if exists:
            rows = self._open([self.path])
        else:
            rows = self._open([]) if self._starts_as is None else self._starts_as
        if period:
            rows = self.spec.partitioning.within(rows, period)
        return (
            self.current(self._conform(rows), period) if exists else self._conform(rows)
        )

    def current(self, rows: DataFrame, period: Period | None = None) -> DataFrame:
        """Apply the change log to ``rows``, the base rows of the whole table or of ``period``.

        Raises RuntimeError if a merge commit is in progress or was interrupted.
        """
        if filesystem.read_text(self.spark, self._pending_note):
            raise RuntimeError(
                f"{self.path} is in the middle of a merge: finish or rerun that job"
            )
        if not (batches := self._deferred_batches()):
            return rows
        changes = self._changes.read(batches)
        _, unchanged = split_by_changed_key(rows, changes, self.spec.key)
        return unchanged.union(
            self.spec.partitioning.within(changes, period) if period else changes
        )

    def recover(self) -> None:
        """Commit the staged merge, if there is one. Only the table's writer may call this."""
        pending = json.loads(
            filesystem.read_text(self.spark, self._pending_note) or "null"
        )
        if not pending:
            return
        self._start_new_edition()
        staged = self._arrange(
            self._open([f"{self._staging}/{pending['staged']}"]), shuffle=False
        )
        self._writer(staged).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for partition in pending["emptied"]:
            self._write_empty(partition)
        filesystem.write_text(self.spark, self._pending_note, "")

    def create_if_absent(self) -> None:
        """Create the table from its initial rows if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def require_other_source(self, rows: DataFrame) -> None:
        """Raise if ``rows`` reads from this table, as an overwrite would delete its own input."""
        if filesystem.is_read_from(rows, self.path):
            raise ValueError(
                f"{self.path} cannot be replaced by its own rows: use another out_dir"
            )

    def replace(self, rows: DataFrame, *, shuffle: bool = True) -> int:
        """Overwrite the table with ``rows``, which must not read from it, and return the row count.

        Disable ``shuffle`` if each task already writes to only a few table partitions.
        """
        self.require_other_source(rows)

        def write(df: DataFrame) -> None:
            self._writer(df).save(self.path, mode="overwrite")

        count = write_with_count(self._arrange(rows, shuffle=shuffle), write)
        if self._levels and not count:
            # Readers need at least one file to infer the schema.
            self._write_empty("/".join(f"{name}=0" for name in self._levels))
        self._start_new_edition()
        filesystem.write_text(self.spark, self._pending_note, "")
        return count

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(self._open([]))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files without modifying existing files."""
        if not self.exists():
            self.replace(self.read().unionByName(self._conform(rows)))
            return
        self.recover()
        # With the default attempt ID, this write would also commit files left by a killed write.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(self._arrange(rows)).save(self.path, mode="append", **options)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not yet in the table. ``rows`` must be unique by key.

        Streaming adds small files with every batch, so fragmented partitions are compacted first.
        """
        if not self.exists():
            self.append(get_new_rows(self.read(), rows, self.spec.key))
            return
        self.recover()
        with cached(rows):
            if self._levels:
                self._join_small_files(self._partitions_of(rows))
            self.append(get_new_rows(self._read_around(rows), rows, self.spec.key))

    def upsert(self, changes: DataFrame, combine: CombineFn | None = None) -> None:
        """Upsert ``changes``, which must be unique by key, replacing matched rows in full.

        If ``combine`` is given, ``combine(existing, changes)`` produces the new rows instead. It
        receives at least the existing rows for the changed keys and must pass any others through.
        """
        if not self._levels:
            raise ValueError(
                f"Table {self.spec.name} needs a partitioning to be merged into"
            )
        changes = changes if combine else self._conform(changes)
        with cached(changes):
            if not self.exists():
                merge = combine or partial(upsert, keys=self.spec.key)
                self.replace(merge(self.read(), changes))
                return
            self.recover()
            if not self.spec.defers_merges:
                self._merge_into_files(
                    changes, self._partitions_touched_by(changes), combine
                )
            elif not changes.isEmpty():
                updated = (
                    combine(self._rows_changed_by(changes), changes)
                    if combine
                    else changes
                )
                self._changes.add(self._conform(updated))
                self._bound_change_folders()

    def upsert_differences(
        self, changes: DataFrame, combine: CombineFn | None = None
    ) -> None:
        """Like :meth:`upsert`, but skip no-op updates.

        This costs an extra read, but pays off when a batch repeats a lot of existing data, because
        only partitions with actual changes are rewritten.
        """
        if not self.exists():
            self.upsert(changes, combine)
            return
        self.recover()
        with cached(changes):
            old = self._rows_changed_by(changes)
            self.upsert(
                self._conform(combine(old, changes) if combine else changes).subtract(
                    old
                )
            )

    def compact(self) -> int:
        """Merge the change log into the base files and return the number of batches compacted.

        Only partitions with superseded rows are rewritten; the rest are appended to. A retry treats
        rows written by an interrupted attempt as superseded, so it creates no duplicates.
        """
        self.recover()
        if batches := self._deferred_batches():
            with cached(self._changes.read(batches), eager=True) as changes:
                superseded, _ = split_by_changed_key(
                    self._files_around(changes), changes, self.spec.key
                )
                stale_partitions = self._partitions_of(superseded)
                self._merge_into_files(
                    changes, stale_partitions, keep=self._lies_in(stale_partitions)
                )
                inserts = changes.filter(~self._lies_in(stale_partitions))
                if append_partitions := self._partitions_of(inserts):
                    self._join_small_files(append_partitions)
                    self.append(inserts)
            self._changes.mark_compacted(batches)
        return len(batches)

    def replace_partition(self, day: date, rows: DataFrame) -> None:
        """Overwrite the partition containing ``day`` with ``rows``, which may be empty."""
        self.create_if_absent()
        self.recover()
        day_df = self.spark.sql(f"SELECT ? AS `{self.spec.partitioning.column}`", [day])
        rebalanced = self._arrange(rows, shuffle=False).hint("rebalance")
        self._rewrite(rebalanced, self._partitions_of(day_df))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.create_if_absent()
        self.recover()
        if partitions := self._partitions_of(rows):
            self._rewrite(self._arrange(rows), partitions)

    def _deferred_batches(self) -> list[int]:
        return self._changes.batches() if self.spec.defers_merges else []

    def _bound_change_folders(self) -> None:
        """At the batch limit, consolidate the change log, or compact it into the table if large."""
        if len(batches := self._deferred_batches()) < MOST_CHANGE_FOLDERS:
            return
        change_log_bytes = estimated_bytes(self._changes.versions(batches))
        if change_log_bytes >= LARGEST_DEFERRED_SHARE * estimated_bytes(
            self._open([self.path])
        ):
            self.compact()
        else:
            self._changes.add(self._changes.read(batches))
            self._changes.mark_compacted(batches)

    def _merge_into_files(
        self,
        changes: DataFrame,
        partitions: list[str],
        combine: CombineFn | None = None,
        keep: Column | str = "true",
    ) -> None:
        """Merge ``changes`` into ``partitions``, dropping changed rows not matching ``keep``."""
        if not partitions:
            return
        key = list(self.spec.key)
        existing = self._read(partitions)
        if is_small(changes.select(key)) and not is_small(existing):
            # The keys are broadcast, so unchanged rows are rewritten without a shuffle.
            matched, unchanged = split_by_changed_key(existing, changes, key)
            updated = self._arrange(
                (combine(matched, changes) if combine else changes).filter(keep)
            )
            self._rewrite(
                self._arrange(unchanged, shuffle=False).union(updated), partitions
            )
        else:
            merged = (
                combine(existing, changes)
                if combine
                else upsert(existing, changes, key)
            )
            self._rewrite(self._arrange(merged.filter(keep)), partitions)

    def _key_fixes_partition(self) -> bool:
        """Return whether the key includes the partition column, so rows never change partition."""
        return bool(self._levels) and self.spec.partitioning.column in self.spec.key

    def _read_around(self, rows: DataFrame) -> DataFrame:
        """Read all partitions that may contain the keys in ``rows``, pruning others if possible."""
        if self._key_fixes_partition():
            return self.current(self._read(self._partitions_of(rows)))
        return self.read()

    def _files_around(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`_read_around`, but read the base files without applying the change log."""
        if self._key_fixes_partition():
            return self._read(self._partitions_of(rows))
        return self._open([self.path])

    def _rows_changed_by(self, changes: DataFrame) -> DataFrame:
        return split_by_changed_key(self._read_around(changes), changes, self.spec.key)[
            0
        ]

    def _partitions_touched_by(self, changes: DataFrame) -> list[str]:
        if self._key_fixes_partition():
            return self._partitions_of(changes)
        superseded, _ = split_by_changed_key(
            self._open([self.path]), changes, self.spec.key
        )
        return self._partitions_of(
            superseded.unionByName(changes, allowMissingColumns=True)
        )

    def _join_small_files(self, partitions: list[str]) -> None:
        existing = self._read(partitions)
        file_count = len(existing.inputFiles())
        is_fragmented = file_count - len(partitions) >= MOST_SMALL_FILES
        if is_fragmented and estimated_bytes(existing) < file_count * SMALL_FILE_BYTES:
            self._rewrite(self._arrange(existing), partitions)

    def _rewrite(self, df: DataFrame, partitions: list[str]) -> None:
        staging_dir = filesystem.TempFolder(self.spark, self._staging, "merge")
        self._writer(df).save(staging_dir.path)
        empty_partitions = set(partitions) - set(
            self._present(staging_dir.path, partitions)
        )
        pending = {"staged": staging_dir.name, "emptied": sorted(empty_partitions)}
        filesystem.write_text(self.spark, self._pending_note, json.dumps(pending))
        self.recover()
        staging_dir.remove()

    def _start_new_edition(self) -> None:
        filesystem.write_text(
            self.spark, f"{self.path}/_edition", secrets.token_hex(16)
        )

    def _write_empty(self, partition: str) -> None:
        self._open([]).write.save(
            f"{self.path}/{partition}", self.spec.file_format, "overwrite"
        )

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the relative partition paths of ``rows``. Date partitioning bounds the count."""
        partition_cols = [value.alias(name) for name, value in self._levels.items()]
        values = rows.select(*partition_cols).distinct().collect()
        return sorted(
            "/".join(f"{name}={row[name]}" for name in self._levels) for row in values
        )

    def _lies_in(self, partitions: list[str]) -> Column:
        segments = (
            concat(lit(f"{name}="), value) for name, value in self._levels.items()
        )
        return concat_ws("/", *segments).isin(partitions)

    def _present(self, root: str, partitions: Iterable[str]) -> list[str]:
        return [
            name
            for name in partitions
            if filesystem.exists(self.spark, f"{root}/{name}")
        ]

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        """Read the base files of ``partitions`` without listing files in other partitions."""
        return self._open(
            [f"{self.path}/{name}" for name in self._present(self.path, partitions)]
        )

    def _open(self, paths: list[str]) -> DataFrame:
        """Load ``paths``, appending any partition columns discovered below them."""
        if not paths:
            return empty_table(self.spark, self.spec.columns)
        return self.spark.read.load(
            paths, self.spec.file_format, self.spec.ddl, **self._options
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.spec.optional:
            rows = fill_defaults(rows, dict.fromkeys(self.spec.optional, lit(None)))
        return conform(rows, self.spec.columns)

    def _arrange(self, rows: DataFrame, *, shuffle: bool = True) -> DataFrame:
        """Add partition columns. ``shuffle`` evens out file sizes, splitting skewed partitions."""
        rows = self._conform(rows)
        if not self._levels:
            return rows
        rows = rows.withColumns(self._levels)
        return rows.hint("rebalance", *self._levels) if shuffle else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.spec.file_format).partitionBy(*self._levels)
        options = {**self._options, **self.spec.write_options}
        return writer.options(**options, partitionOverwriteMode="static")
