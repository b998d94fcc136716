"""A streaming source for files arriving in a directory."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    timestamp_millis,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.dates import to_utc_ntz
from tallymill.operators.joins import star_join
from tallymill.session import get_shuffle_partitions
from tallymill.sources import filesystem
from tallymill.sources.csv_records import (
    extract_lines_from_contents,
    extract_lines_from_scan,
    assemble_records,
    scan_lines,
)
from tallymill.sources.folders import (
    CSV_GLOB,
    escape_glob,
    recursive_lookup_options,
    relative_file_path,
)
from tallymill.sources.scratch import Snapshot, own_scratch_space
from tallymill.streaming.runner import file_stream_reader, run_batches

# Spark's file source holds a batch's paths on the driver, so the file count must be capped. Each
# batch also requires a merge into the stored tables, so a backlog should fit in few batches.
FILES_PER_BATCH = 500_000
BYTES_PER_TASK = 64 * 1024**2
# Up to this size, reading a whole file is faster than setting up a scan for it.
SMALL_FILE_BYTES = 1024**2

# Matches file names that Hadoop can open and does not treat as compressed.
_PLAIN_FILE_NAME_REGEX = r"(?i)\A[^:]*\.(csv|txt)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass
class FolderStream:
    """Streams the files under ``folder`` that match ``pattern``, processing each file once.

    Files must be complete when they appear, and new content needs a new file name. Names starting
    with a dot or an underscore are ignored, so they can be used for in-progress writes.

    A file's ``object_key`` is its relative path, ``landed_at`` is its modification time in UTC and
    ``arrival_id`` is a hash of both. To use values from the storage system's own notifications,
    pass them in ``notices`` with one row per ``file``.
    """

    spark: SparkSession
    folder: str
    pattern: str = CSV_GLOB
    files_per_batch: int = FILES_PER_BATCH
    notices: DataFrame | None = None
    # The small files in the current micro-batch, and their lines.
    _listed: DataFrame | None = field(default=None, init=False, repr=False)
    _lines: DataFrame | None = field(default=None, init=False, repr=False)

    def run(
        self,
        checkpoint: str,
        write_batch: Callable[[DataFrame, int], None],
        every: str | None = None,
    ) -> None:
        """Pass each micro-batch of new files to ``write_batch``, resuming from ``checkpoint``.

        A batch has one row per ``file``, with its notification fields, ``size`` and ``is_readable``
        flag. Small files are read once by the stream itself and flagged ``is_read``; the rest are
        opened only by :meth:`records_of`. Temporary files are deleted when the batch ends.
        """

        def process_batch(contents: DataFrame, batch_id: int) -> None:
            with own_scratch_space(self.spark):
                # Spark's per-file open cost is megabytes, so tiny files produce underfilled tasks.
                lines = extract_lines_from_contents(
                    contents.coalesce(get_shuffle_partitions(self.spark))
                )
                snapshot = Snapshot(lines, "lines").rows
                self._lines = snapshot.dropna(subset="text")
                self._listed = Snapshot(
                    snapshot.select("file", "size").distinct(), "sizes"
                ).rows
                files = self._with_notices(
                    self._files_of(self._listed, checkpoint, batch_id)
                )
                write_batch(Snapshot(files, "landed").rows, batch_id)

        reader = file_stream_reader(
            self.spark, _BINARY_FILE_SCHEMA, self.files_per_batch
        )
        reader = reader.options(
            **recursive_lookup_options(self.pattern), ignoreMissingFiles=True
        )
        uri, size = "_metadata.file_path", col("length")
        small_files = (
            reader.load(escape_glob(self.folder), "binaryFile")
            .filter(
                (size <= SMALL_FILE_BYTES)
                & col("_metadata.file_name").rlike(_PLAIN_FILE_NAME_REGEX)
            )
            .select(
                self.name_of(uri), col(uri).alias("path"), size.alias("size"), "content"
            )
        )
        run_batches(small_files, checkpoint, process_batch, every)

    def records_of(self, files: DataFrame) -> DataFrame:
        """Read the CSV records of ``files``, which must belong to the current micro-batch."""
        readable = files.filter("is_readable AND size > 0")
        # Usually few files are excluded, so an anti join against them avoids shuffling the lines.
        excluded = self._listed.select("file").join(readable, "file", "anti")
        lines = star_join(
            self._lines, {"file": Snapshot(excluded, "other-files").rows}, "anti"
        )
        lines = lines.drop("file", "size")
        if sizes := dict(
            readable.filter("NOT is_read").select("file", "size").collect()
        ):
            scan = scan_lines(
                self.spark, [escape_glob(f"{self.folder}/{name}") for name in sizes]
            )
            num_tasks = max(
                ceil(sum(sizes.values()) / BYTES_PER_TASK),
                get_shuffle_partitions(self.spark),
            )
            lines = lines.unionByName(extract_lines_from_scan(scan.coalesce(num_tasks)))
        return assemble_records(lines)

    def name_of(self, uri: str) -> Column:
        """Convert a URI column to a ``file`` column of paths relative to ``folder``."""
        return relative_file_path(self.spark, self.folder, uri).alias("file")

    def _files_of(self, listed: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
        """List the batch's files from the checkpoint, since empty and large files yield no rows."""

        def get_log_offset(batch: int) -> int:
            offsets = filesystem.read_text(self.spark, f"{checkpoint}/offsets/{batch}")
            return (
                json.loads(offsets.splitlines()[-1])["logOffset"] if batch >= 0 else -1
            )

        log_offsets = range(
            get_log_offset(batch_id - 1) + 1, get_log_offset(batch_id) + 1
        )
        logs = [
            f"{escape_glob(checkpoint)}/sources/0/{{{n},{n}.compact}}"
            for n in log_offsets
        ]
        source_log = self.spark.read.json(
            logs, "path string, timestamp bigint, batchId bigint"
        )
        files = Snapshot(
            source_log.filter(col("batchId") >= log_offsets.start)
            .select(
                self.name_of("path"), timestamp_millis("timestamp").alias("modified")
            )
            .distinct()
            .join(listed, "file", "left"),
            "taken",
        ).rows
        unread_files = [
            name for (name,) in files.filter(isnull("size")).select("file").collect()
        ]
        files = files.withColumn("is_read", isnotnull("size"))
        if sizes := filesystem.get_file_sizes(
            self.spark, str(self.folder), unread_files
        ):
            sizes_df = self.spark.createDataFrame(
                list(sizes.items()), "file string, found bigint"
            )
            files = files.join(sizes_df, "file", "left")
            files = files.withColumn("size", coalesce("size", "found")).drop("found")
        # Hadoop parses the text before a colon as a URI scheme, so it cannot open such files.
        is_readable = isnotnull("size") & ~col("file").contains(":")
        return files.withColumns(
            {"size": zeroifnull("size"), "is_readable": is_readable}
        )

    def _with_notices(self, files: DataFrame) -> DataFrame:
        arrival_cols = {
            "arrival_id": xxhash64("file", "modified"),
            "object_key": col("file"),
            "landed_at": to_utc_ntz("modified"),
        }
        if self.notices is not None:
            notifications = self.notices.select("file", *arrival_cols).join(
                files, "file", "semi"
            )
            files = files.join(notifications, "file", "left")
            arrival_cols = {
                name: coalesce(name, default) for name, default in arrival_cols.items()
            }
        return files.withColumns(arrival_cols).drop("modified")
