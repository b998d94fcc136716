"""Weekly cohort retention and purchase activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    isnotnull,
    trunc,
)

from tallymill.functions.numbers import percent_of
from tallymill.jobs import job
from tallymill.sources.inputs import USER_LOGS, read_table


@job
def activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by the week of their first event and compute weekly retention.

    Weeks start on Monday, and events with a null timestamp are excluded. Returns one row per cohort
    and zero-based ``week_no`` with any activity, containing the active and purchasing user counts
    and the percentage of the cohort that was active.
    """
    # Aggregating to one row per user and week bounds both windows, even for very active users.
    user_weeks = (
        read_table(spark, data_dir, USER_LOGS)
        .filter(isnotnull("created_at"))
        .groupBy("user_id", trunc(col("created_at").cast("date"), "week").alias("week"))
        .agg(bool_or(col("action_name") == "purchase").alias("bought"))
    )
    week_no = (date_diff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
        .withColumn("cohort_users", cohort_size)
        .select(
            "cohort_week", "week_no", "cohort_users", "active_users", "buying_users"
        )
        .withColumn("retention_pct", percent_of("active_users", "cohort_users"))
    )
