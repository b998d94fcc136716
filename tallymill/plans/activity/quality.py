"""Data quality checks for the activity log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.jobs import job
from tallymill.operators.checks import unaccepted_values
from tallymill.sources.inputs import USER_LOGS, read_table

# The actions that the shop records.
ACTIONS = (
    "login",
    "logout",
    "view",
    "click",
    "purchase",
    "search",
    "download",
    "upload",
)


@job
def check_accepted_actions(
    spark: SparkSession, data_dir: str, *, accepted: Sequence[str] = ACTIONS
) -> DataFrame:
    """Count rows for each action that does not exactly match an accepted value.

    Matching is case- and whitespace-sensitive, because reports would treat such variants as
    distinct actions. Null actions pass. The result is empty if there are no violations.
    """
    return unaccepted_values(
        read_table(spark, data_dir, USER_LOGS), "action_name", accepted
    )


@job
def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events logged under multiple ids, returning the lowest id and the number of extra rows.

    Rows are duplicates if user, action and timestamp match, treating nulls as equal. Duplicates
    inflate every count derived from the log.
    """
    return (
        read_table(spark, data_dir, USER_LOGS)
        .groupBy("user_id", "action_name", "created_at")
        .agg(F.min("log_id").alias("first_log_id"), (count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
