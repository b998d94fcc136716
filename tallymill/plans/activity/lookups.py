"""Activity lookups by user, and a storage layout optimized for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc_nulls_last

from tallymill.jobs import job
from tallymill.operators.numbering import with_row_number
from tallymill.operators.ranking import top_k, top_k_per_key
from tallymill.operators.statistics import count_by
from tallymill.sources.inputs import USER_LOGS, read_table
from tallymill.sources.workspace import Workspace


@job
def user_point_lookup(
    spark: SparkSession, data_dir: str, *, user_id: int = 5000
) -> DataFrame:
    """Fetch all events for one user.

    Rows are returned unchanged, and the result is empty for an unknown user. On the copy written
    by ``user_log_lookup_layout``, this reads only a few Parquet pages.
    """
    return read_table(spark, data_dir, USER_LOGS).filter(col("user_id") == user_id)


@job
def user_range_counts(
    spark: SparkSession, data_dir: str, *, first_user: int = 1000, last_user: int = 2000
) -> DataFrame:
    """Count events per user in an inclusive id range.

    All rows are counted regardless of action or timestamp. Users without events are omitted.
    """
    logs = read_table(spark, data_dir, USER_LOGS)
    in_range = logs.filter(col("user_id").between(first_user, last_user))
    return count_by(in_range, ["user_id"], "event_count")


@job
def recent_user_events(
    spark: SparkSession, data_dir: str, *, user_id: int = 1234, count: int = 10
) -> DataFrame:
    """Fetch one user's latest events, ranked newest first.

    Null timestamps sort last, and ties are broken by ascending id.
    """
    return top_k(
        user_point_lookup(spark, data_dir, user_id=user_id), _newest_first(), count
    )


@job
def recent_events_all_users(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Fetch every user's latest events, each with that user's total event count.

    The total is a separate aggregate, so both sides are reduced before the shuffle. A window would
    move all of a very active user's events into one task.
    """
    logs = read_table(spark, data_dir, USER_LOGS)
    latest = top_k_per_key(logs, ["user_id"], _newest_first(), count)
    totals = count_by(logs, ["user_id"], "event_count")
    return latest.join(totals, "user_id").select(*latest.columns, "event_count")


@job
def sorted_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to every event, newest first.

    ``place`` starts at 1 and has no gaps, so it can be used for pagination. Null timestamps sort
    last, and ties are broken by ascending id.
    """
    return with_row_number(
        read_table(spark, data_dir, USER_LOGS), _newest_first(), "place"
    )


@job
def user_log_lookup_layout(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the log sorted by user, which acts as an index for lookups.

    Each file, row group and page covers a narrow range of users, so Parquet statistics enable data
    skipping. Also range-partitioning by time and id splits a very active user across several
    files. To use the copy, pass ``<out_dir>/tables`` to the lookup jobs as ``data_dir``.
    """
    order_by = ("user_id", "created_at", "log_id")
    logs = read_table(spark, data_dir, USER_LOGS)
    target_table = Workspace(spark, out_dir).table(USER_LOGS)
    target_table.replace(
        logs.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    return target_table.read()


def _newest_first() -> list[Column]:
    return [desc_nulls_last("created_at"), asc("log_id")]
