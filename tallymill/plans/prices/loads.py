"""ETL and upsert jobs for price bars and their indicators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.actions import cached, run_concurrently
from tallymill.jobs import job
from tallymill.operators.checks import duplicate_keys
from tallymill.operators.merge import split_by_key_validity, upsert_columns
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.statistics import count_by
from tallymill.plans.prices.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CHANGE_RATE_CSV_COLUMN,
    OHLCV_COLUMNS,
    STORED_BARS,
    UPDATE_ORDER,
    bar_csv_columns,
    with_indicators,
)
from tallymill.plans.prices.validation import build_reports
from tallymill.sources import landed
from tallymill.sources.csv_files import write_csv
from tallymill.sources.inputs import BAR_UPDATES, DAILY_BARS, LANDED_FILES, read_table
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace


@job
def check_unique_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, trade date) keys in the bar updates.

    Returns each duplicate key with its ``row_count``, including redeliveries. Rows with an
    incomplete key are ignored. A plain insert would fail on any key listed here.
    """
    return duplicate_keys(read_table(spark, data_dir, BAR_UPDATES), BAR_KEY)


@job
def price_bar_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each bar into the stored table.

    New bars are inserted, and existing bars have all six value columns overwritten, even with
    nulls. Updates without a symbol or date are quarantined and counted. If the table does not
    exist, it is seeded from the input bars. Returns the full table.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.continued_table(STORED_BARS, data_dir)
    return load_bars(table, get_latest_updates(workspace, data_dir, BAR_KEY))


@job
def bar_column_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    key: Sequence[str] = BAR_KEY,
    columns: Sequence[str] = OHLCV_COLUMNS,
) -> DataFrame:
    """Upsert selected columns from the bar updates, leaving other columns unchanged.

    Useful for feeds that omit some columns: by default the change rate is preserved on existing
    bars and is null on new ones. Within ``columns``, nulls do overwrite stored values. Raises
    ``ValueError`` before writing anything if ``key`` is not unique in the stored table. Returns the
    full table.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.continued_table(replace(STORED_BARS, key=tuple(key)), data_dir)
    if not set(key) >= set(BAR_KEY):
        if duplicate := count_by(table.read(), key, "bars").filter("bars > 1").first():
            raise ValueError(
                f"The key does not identify a stored bar: {duplicate.asDict()}"
            )
    table.upsert_differences(
        get_latest_updates(workspace, data_dir, key),
        lambda target, updates: upsert_columns(target, updates, key, columns),
    )
    return table.read().select(*DAILY_BARS.columns)


@job
def price_etl_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prefix: str = "bars/",
    symbol_pattern: str | None = None,
) -> DataFrame:
    """Run the price ETL pipeline on landed bar files: extract, transform, create the table, load.

    The job fails before writing anything if ``landed_files`` is missing. The quality score is
    reported but does not block the load, and the table stores the raw bars. Each stage overwrites
    its own output, so an interrupted run is safe to retry. For files without a Symbol column, the
    first capture group of ``symbol_pattern`` extracts the symbol from the path.

    Invalid files and records are quarantined, and the latest valid record per bar is kept. Incoming
    bars are exported with their indicators and validation reports. Returns the full bar table.
    """
    workspace = Workspace(spark, out_dir)
    landed_files = landed.under_prefix(
        read_table(spark, data_dir, LANDED_FILES), prefix
    )
    table = workspace.continued_table(STORED_BARS, data_dir)

    incoming = extract_bar_files(workspace, landed_files, symbol_pattern)
    transform_bars(workspace, incoming)
    return load_bars(table, incoming)


def extract_bar_files(
    workspace: Workspace, notices: DataFrame, symbol_pattern: str | None = None
) -> DataFrame:
    """Stage the latest valid record per bar, and quarantine invalid files and records."""

    def stage_latest_records(records: DataFrame) -> DataFrame:
        versions = records.select(*DAILY_BARS.columns, *landed.RECORD_ORDER)
        latest = latest_per_key(versions, BAR_KEY, landed.RECORD_ORDER)
        return workspace.save(
            latest.select(*DAILY_BARS.columns), "staging", "incoming_bars"
        )

    csv_columns = [*bar_csv_columns(symbol_pattern), CHANGE_RATE_CSV_COLUMN]
    with cached(landed.parse_records(notices, csv_columns), eager=True) as parsed:
        incoming, bad_file_count, bad_record_count = run_concurrently(
            workspace.spark,
            lambda: stage_latest_records(landed.filter_valid_records(parsed)),
            lambda: workspace.set_aside("bar_files", landed.rejected_files(parsed)),
            lambda: workspace.set_aside("bar_records", landed.rejected_records(parsed)),
        )
    workspace.report(
        "bar_files", rejected_files=bad_file_count, rejected_records=bad_record_count
    )
    return incoming


def transform_bars(workspace: Workspace, incoming: DataFrame) -> None:
    """Export the incoming bars with their indicators, and save their validation reports."""
    with cached(with_indicators(incoming)) as bars:
        run_concurrently(
            workspace.spark,
            lambda: write_csv(
                bars, workspace.path("exports", "incoming_indicators"), bom=True
            ),
            lambda: workspace.save(
                build_reports(bars), "reports", "incoming_validation"
            ),
        )


def load_bars(table: StoredTable, bars: DataFrame) -> DataFrame:
    """Upsert bars, overwriting all value columns, and return the full table.

    Existing bars keep the lineage columns that identify the last streamed record to update them.
    """
    merge_fn = partial(upsert_columns, keys=BAR_KEY, columns=BAR_VALUE_COLUMNS)
    table.upsert_differences(bars, merge_fn if table.exists() else None)
    return table.read().select(*DAILY_BARS.columns)


def get_latest_updates(
    workspace: Workspace, data_dir: str, key: Sequence[str]
) -> DataFrame:
    """Return the latest update per key, and quarantine updates with a missing key."""
    valid_df, invalid_df = split_by_key_validity(
        read_table(workspace.spark, data_dir, BAR_UPDATES), key
    )
    workspace.report(
        "bar_updates", without_key=workspace.set_aside("bar_updates", invalid_df)
    )
    return latest_per_key(valid_df, key, UPDATE_ORDER)
