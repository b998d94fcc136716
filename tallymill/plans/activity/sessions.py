"""Sessionization of the activity log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_diff,
)

from tallymill.jobs import job
from tallymill.sources.inputs import USER_LOGS, read_table


@job
def activity_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: float = 30
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap_minutes``.

    Events are ordered by timestamp, then id, and those with a null timestamp are excluded. Returns
    one row per session with its per-user session number, first and last timestamp and action, and
    event and purchase counts.
    """
    gap_micros = timedelta(minutes=gap_minutes) // timedelta(microseconds=1)
    ts_micros = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '0001-01-01'"), "created_at"
    )
    event = struct("moment", "log_id", "created_at", "action_name")

    # Events in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
    # bounds each user's window partition by the time span rather than the event count, which
    # avoids skew from very active users.
    buckets = (
        read_table(spark, data_dir, USER_LOGS)
        .filter(isnotnull("created_at"))
        .withColumn("moment", ts_micros)
        .groupBy("user_id", expr(f"moment div {max(gap_micros, 1)}").alias("slot"))
        .agg(
            F.min(event).alias("entry"),
            F.max(event).alias("exit"),
            count("*").alias("events"),
            count_if(col("action_name") == "purchase").alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = col("entry.moment") - lag("exit.moment").over(user_window)
    first_event = F.min("entry")
    last_event = F.max("exit")
    return (
        buckets.withColumn("starts", coalesce(idle_micros > gap_micros, lit(True)))
        .withColumn("session_no", count_if("starts").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            first_event["created_at"].alias("started_at"),
            last_event["created_at"].alias("ended_at"),
            first_event["action_name"].alias("first_action"),
            last_event["action_name"].alias("last_action"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchase_count"),
        )
    )
