"""Streaming aggregations of sales and activity.

These jobs accept arbitrarily late events, so they set no watermark. Their state is one small row
per group (day and category, or hour and action) and does not grow with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, window

from tallymill.jobs import job
from tallymill.plans.sales.daily import DAILY_REPORTS, summarize_days
from tallymill.sources.inputs import SHOP_SALES, USER_LOGS
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.workspace import Workspace
from tallymill.streaming.runner import TableStream

STATE_PARTITIONS = 32

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {"hour_start": "timestamp_ntz", "action_name": "string", "event_count": "bigint"},
    key=("hour_start", "action_name"),
    partitioning=by_month("hour_start"),
)


@job
def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily category report as sales lines arrive, however late.

    Each batch upserts only the days and categories that it changed. Returns the full report table,
    which matches ``daily_category_report`` for every day.
    """
    sales_stream = TableStream(spark, data_dir, SHOP_SALES, files_per_batch)
    report_df = summarize_days(sales_stream.rows)
    return _upsert_streaming_totals(
        sales_stream, report_df, Workspace(spark, out_dir), DAILY_REPORTS, every
    )


@job
def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the hourly event count per action from the activity log.

    Late events are counted by event time. Events with a null timestamp are dropped, and null
    actions form their own group. Returns the full table of counts.
    """
    event_stream = TableStream(spark, data_dir, USER_LOGS, files_per_batch)
    counts_df = (
        event_stream.rows.filter(isnotnull("created_at"))
        .select(
            window("created_at", "1 hour")["start"].alias("hour_start"), "action_name"
        )
        .groupBy("hour_start", "action_name")
        .agg(count("*").alias("event_count"))
    )
    return _upsert_streaming_totals(
        event_stream, counts_df, Workspace(spark, out_dir), HOURLY_ACTIVITY, every
    )


def _upsert_streaming_totals(
    source: TableStream,
    totals_df: DataFrame,
    workspace: Workspace,
    spec: TableSpec,
    every: str | None,
) -> DataFrame:
    """Upsert each batch's updated totals. Totals are cumulative, so replays are idempotent."""
    table = workspace.table(spec)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)

    source.run(totals_df, workspace, spec.name, write_batch, every, STATE_PARTITIONS)
    return table.read()
