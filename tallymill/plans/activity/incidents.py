"""Incident tracing on a copy of the activity log clustered for lookups by time and by user."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, timestamp_diff, when

from tallymill.functions.dates import to_wall_clock
from tallymill.jobs import job
from tallymill.operators.clustering import sort_by_z_order
from tallymill.operators.sizes import is_small
from tallymill.sources.inputs import USER_LOGS, read_table
from tallymill.sources.schema import TableSpec
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace

# Spark does not push TIMESTAMP_NTZ filters down to Parquet, so the copy adds a date column.
CLUSTERED_LOG = TableSpec(
    USER_LOGS.name,
    {**USER_LOGS.columns, "created_on": "date"},
    USER_LOGS.key,
    write_options={
        "parquet.bloom.filter.enabled#user_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.page.row.count.limit": "2000",
    },
)
CLUSTERED_AREA = "clustered"
# Data skipping works on row groups and pages, so target this many row groups even for a small log,
# subject to the minimum and maximum number of rows per group.
ROW_GROUPS = 256
SMALLEST_ROW_GROUP = 4_000
LARGEST_ROW_GROUP = 2_000_000

# Maximum number of user ids to push down as an IN filter, where statistics and Bloom filters apply.
MOST_NAMED_USERS = 1_000

_PERIOD_START = datetime(2025, 11, 11)
_PERIOD_END = datetime(2025, 11, 12)


@job
def activity_incident_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start: datetime = _PERIOD_START,
    end: datetime = _PERIOD_END,
) -> DataFrame:
    """Write the clustered copy of the log, then trace the users who were active in a period.

    Runs ``cluster_activity_log`` followed by ``trace_incident``, each of which can also run
    independently. Returns one row per user active in the period.
    """
    workspace = Workspace(spark, out_dir)
    cluster_activity_log(spark, data_dir, out_dir=workspace.root)
    return trace_incident(spark, workspace.root, start=start, end=end)


@job
def cluster_activity_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the log optimized for data skipping by date or by user.

    Rows are Z-ordered by time and user, and each row group has a Bloom filter on ``user_id``.
    A rerun overwrites the copy. To use it, pass ``<out_dir>/clustered`` to the lookup jobs as
    ``data_dir``. Returns the written rows.
    """
    logs = read_table(spark, data_dir, USER_LOGS)
    epoch_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), "created_at"
    )
    clustered = sort_by_z_order(logs, [epoch_seconds, col("user_id")], tie="log_id")
    rows_per_group = min(
        max(logs.count() // ROW_GROUPS, SMALLEST_ROW_GROUP), LARGEST_ROW_GROUP
    )
    options = {
        **CLUSTERED_LOG.write_options,
        "parquet.block.row.count.limit": str(rows_per_group),
    }
    spec = replace(CLUSTERED_LOG, write_options=options)
    target_table = Workspace(spark, out_dir).table(spec, area=CLUSTERED_AREA)
    target_table.replace(
        clustered.withColumn("created_on", col("created_at").cast("date"))
    )
    return target_table.read().drop("created_on")


@job
def trace_incident(
    spark: SparkSession,
    out_dir: str,
    *,
    start: datetime = _PERIOD_START,
    end: datetime = _PERIOD_END,
) -> DataFrame:
    """Query the clustered log for users active in a period and their events before and after it.

    The period is ``[start, end)``. Returns each active user's period and total event counts, last
    event before the period (with unbounded lookback), and first event after it. Events are ordered
    by timestamp, then id. Events with a null timestamp count only towards the total.
    """
    logs = Workspace(spark, out_dir).stored(CLUSTERED_LOG, area=CLUSTERED_AREA)
    if logs is None:
        raise FileNotFoundError(
            f"{out_dir} has no clustered log: run cluster_activity_log first"
        )
    period_counts = events_between(logs, start, end).groupBy("user_id").count()
    users = Snapshot(
        period_counts.withColumnRenamed("count", "period_events"), "active-users"
    )

    event_time = col("created_at")
    event = struct("created_at", "log_id", "action_name")
    adjacent_events = {
        "previous": F.max(when(event_time < to_wall_clock(start), event)),
        "next": F.min(when(event_time >= to_wall_clock(end), event)),
    }
    fields_by_suffix = {"log_id": "log_id", "action": "action_name", "at": "created_at"}
    event_cols = (
        adjacent_event[field].alias(f"{prefix}_{suffix}")
        for prefix, adjacent_event in adjacent_events.items()
        for suffix, field in fields_by_suffix.items()
    )
    by_user = _prefilter_by_users(logs, users).groupBy("user_id")
    return users.rows.join(
        by_user.agg(count("*").alias("total_events"), *event_cols), "user_id"
    )


def events_between(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter the clustered log to ``[start, end)``, using the date column for data skipping."""
    event_time = col("created_at")
    last_day = (end - timedelta.resolution).date()
    pruned = logs.filter(col("created_on").between(start.date(), last_day))
    return pruned.filter(
        (event_time >= to_wall_clock(start)) & (event_time < to_wall_clock(end))
    )


def _prefilter_by_users(logs: DataFrame, users: Snapshot) -> DataFrame:
    """Return a superset of the given users' events without shuffling the log."""
    if users.count <= MOST_NAMED_USERS:
        return logs.filter(
            col("user_id").isin([row.user_id for row in users.rows.collect()])
        )
    return logs.join(users.rows, "user_id", "semi") if is_small(users.rows) else logs
