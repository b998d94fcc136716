"""CSV ingestion from a drop folder: per-file manifests, bar upserts and file-level lineage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tallymill.actions import cached, run_concurrently
from tallymill.functions.paths import manifest_key
from tallymill.jobs import job
from tallymill.operators.conform import empty_table
from tallymill.operators.joins import star_join
from tallymill.operators.ranking import earliest_per_key, latest_per_key
from tallymill.plans.files.profiles import with_profiles
from tallymill.plans.prices.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    STORED_BARS,
    bar_csv_columns,
)
from tallymill.sources import landed
from tallymill.sources.folders import CSV_GLOB
from tallymill.sources.inputs import DAILY_BARS, LANDED_FILES, read_table
from tallymill.sources.landed import RECORD_ORDER
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace
from tallymill.streaming.arrivals import LOAD_LOG, MANIFESTS, keep_last_landed
from tallymill.streaming.folder_stream import FILES_PER_BATCH, FolderStream

# Ingestion outcome per file. Join on ``arrival_id`` to trace a stored bar to its source file.
WATCHED_FILES = TableSpec(
    "watched_files",
    {
        **LANDED_FILES.without("csv_text"),
        "file": "string",
        "size": "bigint",
        "record_count": "bigint",
        "outcome": "string",
        "reject_reason": "string",
        "bad_record": "string",
    },
    key=("arrival_id", "landed_at"),
    partitioning=by_month("landed_at"),
)


@job
def watch_drop_folder(
    spark: SparkSession,
    drop_folder: str,
    *,
    out_dir: str | None = None,
    history_dir: str | None = None,
    pattern: str = CSV_GLOB,
    prefix: str = "bars/",
    symbol_pattern: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Profile each new CSV file in ``drop_folder`` and upsert bars from those under ``prefix``.

    Combines ``stream_file_manifest`` and ``stream_bar_upsert`` and writes to the same tables, but
    reads files of any size directly. A bar file loads in full or not at all, and a failed or empty
    file does not block others. A restart picks up new files without reprocessing earlier ones.

    ``tables/watched_files`` records each file's outcome and, on failure, its first error.
    Returns each file's ``outcome`` (profiled, loaded or failed) and ``record_count``. Stored bars
    from that file count as ``replaced_bars`` if they were in the history, else as ``new_bars``.
    """
    history = read_table(spark, history_dir, DAILY_BARS) if history_dir else None
    stream = FolderStream(spark, drop_folder, pattern, files_per_batch)
    ingest = FolderIngest(
        Workspace(spark, out_dir), stream, history, prefix, symbol_pattern
    )
    ingest.run(every)
    return ingest.trace()


class FolderIngest:
    """Ingests a folder's files into a workspace whose bar table is seeded from ``history``."""

    def __init__(
        self,
        workspace: Workspace,
        stream: FolderStream,
        history: DataFrame | None = None,
        prefix: str = "bars/",
        symbol_pattern: str | None = None,
    ) -> None:
        if history is None:
            history = empty_table(workspace.spark, DAILY_BARS.columns)
        self._workspace = workspace
        self._stream = stream
        self._history = history
        self._is_bar_file = col("object_key").startswith(prefix)
        self._layout = bar_csv_columns(symbol_pattern)
        self._bars = workspace.table(STORED_BARS, starts_as=self._history)
        self._manifests = workspace.table(MANIFESTS, area="processed")
        self._load_log, self._outcomes = map(workspace.table, (LOAD_LOG, WATCHED_FILES))

    def run(self, every: str | None = None) -> None:
        """Process the files that have arrived since the last run."""
        self._stream.run(
            self._workspace.path("checkpoints", "drop_folder"), self._take, every
        )
        self._bars.create_if_absent()

    def trace(self) -> DataFrame:
        """Return each file's outcome and the number of stored bars sourced from it."""
        history_keys = self._history.select(*BAR_KEY, lit(True).alias("was_known"))
        bar_counts = (
            self._bars.read()
            .filter(isnotnull("arrival_id"))
            .join(history_keys, list(BAR_KEY), "left")
            .groupBy("arrival_id")
            .agg(
                count_if(isnull("was_known")).alias("new_bars"),
                count("was_known").alias("replaced_bars"),
            )
        )
        files = self._outcomes.read().select(
            "arrival_id", "object_key", "outcome", "record_count"
        )
        return files.join(bar_counts, "arrival_id", "left").fillna(0)

    def _take(self, files: DataFrame, _: int) -> None:
        """Write a micro-batch idempotently, logging files only after their bars are written."""
        with cached(self._stream.records_of(files)) as records:
            profiles = with_profiles(files, records, self._stream.name_of("path"))
            profiles = Snapshot(profiles, "profiles").rows
            errors = self._upsert_bars(profiles.filter(self._is_bar_file), records)

        reason = when(col("is_readable"), col("reject_reason")).otherwise("unreadable")
        outcome = when(reason.isNotNull(), "failed").when(self._is_bar_file, "loaded")
        audit = profiles.join(errors, "arrival_id", "left").withColumns(
            {
                "outcome": outcome.otherwise("profiled"),
                "reject_reason": reason,
                "original_file": col("object_key"),
                "processed_time": col("landed_at"),
                "status": when(col("is_readable"), "success").otherwise("failed"),
                "manifest_key": manifest_key(col("object_key"), col("landed_at")),
            }
        )
        load_counts = {"row_count": col("record_count"), "column_count": size("header")}
        loaded = audit.filter("outcome = 'loaded'").withColumns(load_counts)
        run_concurrently(
            self._workspace.spark,
            partial(self._manifests.insert_new, audit),
            partial(self._load_log.insert_new, loaded),
            partial(self._outcomes.insert_new, audit.select(*WATCHED_FILES.columns)),
        )

    def _upsert_bars(self, profiles: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert bars from the valid files and return the first error in each invalid file."""
        files = landed.locate_columns(profiles, self._layout)
        valid_header_files = files.filter(landed.header_reject_reason().isNull())
        data_records = star_join(
            records.filter("record != ''"), {"path": valid_header_files}
        ).filter("position > header_position")
        numbered = data_records.withColumnRenamed("position", "record_no")
        with cached(landed.cast_records(numbered, self._layout)) as parsed:
            header_errors = files.select(
                "arrival_id", landed.header_reject_reason(), lit(None)
            )
            errors = Snapshot(
                earliest_per_key(
                    landed.rejected_records(parsed), ["arrival_id"], ["record_no"]
                )
                .select(
                    "arrival_id", "reject_reason", col("record").alias("bad_record")
                )
                .union(header_errors)
                .dropna(subset="reject_reason"),
                "faults",
            ).rows
            bars = parsed.select(*BAR_KEY, *OHLCV_COLUMNS, *RECORD_ORDER)
            valid_bars = star_join(
                bars, {"arrival_id": errors.select("arrival_id")}, "anti"
            )
            # A file never spans micro-batches, so the record position does not need to be stored.
            latest = latest_per_key(valid_bars, BAR_KEY, RECORD_ORDER)
            self._bars.upsert(
                latest.withColumn("record_no", expr("int(NULL)")), keep_last_landed
            )
        return errors
