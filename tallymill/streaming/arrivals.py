"""Streaming jobs for incoming CSV files: manifests, audit logging and bar upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tallymill.actions import cached
from tallymill.jobs import job
from tallymill.operators.joins import star_join
from tallymill.operators.merge import upsert_columns
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.files.profiles import build_manifests
from tallymill.plans.prices.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    STORED_BARS,
    bar_csv_columns,
)
from tallymill.plans.prices.extracts import monthly_bars
from tallymill.sources import landed
from tallymill.sources.inputs import DAILY_BARS, LANDED_FILES
from tallymill.sources.landed import RECORD_ORDER
from tallymill.sources.schema import TableSpec, by_day, by_month
from tallymill.sources.workspace import Workspace
from tallymill.streaming.runner import TableStream

# Duplicate notifications have the same timestamp. Including it in the key limits the deduplication
# lookup to the partition containing that date.
AUDIT_LOG = TableSpec(
    "bar_file_audit",
    {
        "arrival_id": "bigint",
        "original_file": "string",
        "processed_time": "timestamp_ntz",
        "row_count": "bigint",
        "column_count": "int",
        "status": "string",
    },
    key=("arrival_id", "processed_time"),
    partitioning=by_month("processed_time"),
)
LOAD_LOG = replace(AUDIT_LOG, name="bar_load_log")
MANIFESTS = TableSpec(
    "manifests",
    {**AUDIT_LOG.columns, "manifest_key": "string"},
    AUDIT_LOG.key,
    partitioning=by_day("processed_time"),
    file_format="json",
)

_STREAMED_COLUMNS = (*BAR_KEY, *OHLCV_COLUMNS, *RECORD_ORDER)


def build_file_audit(parsed: DataFrame) -> DataFrame:
    """Build one audit row per file, marked successful if its header and all records are valid."""
    status = when(count("reject_reason") == 0, "success").otherwise("failed")
    return parsed.groupBy(
        "arrival_id",
        col("object_key").alias("original_file"),
        col("landed_at").alias("processed_time"),
        "column_count",
    ).agg(
        count("record_no").alias("row_count"),
        status.alias("status"),
        F.min(when(isnotnull("reject_reason"), col("record_no"))).alias(
            "first_bad_record"
        ),
    )


def keep_last_landed(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the OHLCV columns, unless the stored bar came from a record that arrived later."""
    return upsert_columns(stored, changes, BAR_KEY, OHLCV_COLUMNS, version=RECORD_ORDER)


@job
def stream_file_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Profile each incoming CSV file and write a JSON manifest, partitioned by arrival date.

    A manifest records the file's path, arrival time, row count and column count. Each arrival gets
    exactly one, even if its notification is redelivered. Returns all manifests.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table(MANIFESTS, area="processed")

    def write_batch(notifications: DataFrame, _: int) -> None:
        table.insert_new(build_manifests(notifications))

    arrivals = TableStream(spark, data_dir, LANDED_FILES, files_per_batch)
    arrivals.run(arrivals.rows, workspace, "file_manifest", write_batch, every)
    return table.read()


@job
def stream_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prefix: str = "bars/",
    symbol_pattern: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log the row count, column count and validation status of each incoming bar file.

    The ``status`` is success if the header has the symbol, date, price and volume columns and every
    record is well-formed, and failed otherwise. Each arrival is logged once. Returns the full log.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table(AUDIT_LOG)

    def write_batch(notifications: DataFrame, _: int) -> None:
        table.insert_new(
            build_file_audit(
                landed.parse_records(notifications, bar_csv_columns(symbol_pattern))
            )
        )

    arrivals = TableStream(spark, data_dir, LANDED_FILES, files_per_batch)
    bar_files = landed.under_prefix(arrivals.rows, prefix)
    arrivals.run(bar_files, workspace, "audit_log", write_batch, every)
    return table.read()


@job
def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prefix: str = "bars/",
    symbol_pattern: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert OHLCV values from incoming bar files, loading each file in full or not at all.

    Existing change rates are preserved. A file is logged only after its bars are written, so the
    load log lists only completed loads. Failed files are quarantined with their first bad record.

    The record with the latest arrival takes precedence, regardless of processing order. The target
    is ``tables/daily_bars``, which the batch price jobs also maintain. Returns the full table.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.continued_table(STORED_BARS, data_dir)
    load_log = workspace.table(LOAD_LOG)

    def write_batch(notifications: DataFrame, batch_id: int) -> None:
        parsed = landed.parse_records(
            notifications, bar_csv_columns(symbol_pattern)
        ).drop("record")
        with cached(parsed), cached(build_file_audit(parsed)) as audit:
            failed = audit.filter("status = 'failed'")
            workspace.set_aside(f"streamed_bar_files/batch={batch_id}", failed)
            records = landed.filter_valid_records(parsed).select(*_STREAMED_COLUMNS)
            valid_bars = star_join(
                records, {"arrival_id": failed.select("arrival_id")}, "anti"
            )
            table.upsert(
                latest_per_key(valid_bars, BAR_KEY, RECORD_ORDER), keep_last_landed
            )
            load_log.insert_new(audit.filter("status = 'success'"))

    arrivals = TableStream(spark, data_dir, LANDED_FILES, files_per_batch)
    bar_files = landed.under_prefix(arrivals.rows, prefix)
    arrivals.run(bar_files, workspace, "bar_upsert", write_batch, every)
    table.create_if_absent()
    return table.read().select(*DAILY_BARS.columns)


@job
def stream_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the available bar files into the bar table, then aggregate it into monthly bars.

    Runs ``stream_bar_upsert`` followed by ``monthly_bars`` on the stored tables. Both can also run
    independently. Returns one row per symbol and month.
    """
    workspace = Workspace(spark, out_dir)
    stream_bar_upsert(
        spark, data_dir, out_dir=workspace.root, files_per_batch=files_per_batch
    )
    return monthly_bars(spark, workspace.path("tables"))
