"""Streaming upserts of new and corrected viewings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tallymill.actions import cached
from tallymill.jobs import job
from tallymill.operators.merge import split_by_changed_key, split_by_key_validity
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.warehouse.facts import VERSION_ORDER
from tallymill.plans.warehouse.star import STORED_VIEWINGS
from tallymill.sources.inputs import VIEW_LOGS, VIEW_UPDATES
from tallymill.sources.workspace import Workspace
from tallymill.streaming.runner import TableStream


@job
def stream_view_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each viewing. Late rows load but never overwrite newer ones.

    The target is the star schema's fact table, ``tables/view_logs``, seeded with the input's
    viewings. Versions are ordered by load time and then by arrival, and updates without a view id
    are quarantined. Each batch writes only the rows that it changes. Returns the full table.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.continued_table(STORED_VIEWINGS, data_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, missing_key_df = split_by_key_validity(batch_df, VIEW_LOGS.key)
        workspace.set_aside(f"streamed_viewings/batch={batch_id}", missing_key_df)
        with cached(
            latest_per_key(valid_df, VIEW_LOGS.key, VERSION_ORDER)
        ) as changes_df:
            table.upsert(drop_stale_changes(table.read(), changes_df))

    update_stream = TableStream(spark, data_dir, VIEW_UPDATES, files_per_batch)
    update_stream.run(update_stream.rows, workspace, "view_merge", write_batch, every)
    return table.read().select(*VIEW_LOGS.columns)


def drop_stale_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Drop changes that are older than the stored version of the same viewing.

    Only rows loaded no earlier than the earliest change can supersede one. That filter is pushed
    down to the scan, which skips older data and reads only ids and versions from the rest.
    """
    loaded_at = col("created_at")
    version = struct(*VERSION_ORDER)
    # Inside a struct, null sorts as the lowest value.
    (min_loaded_at,) = changes_df.agg(
        F.min(version)["created_at"].cast("string")
    ).first()
    if min_loaded_at:
        stored_df = stored_df.filter(
            loaded_at >= lit(min_loaded_at).cast("timestamp_ntz")
        )
    versions_df = stored_df.select("view_id", version.alias("rival"))
    matched_versions_df, _ = split_by_changed_key(
        versions_df, changes_df, VIEW_LOGS.key
    )
    joined_df = changes_df.join(matched_versions_df, "view_id", "left")
    return joined_df.filter(isnull("rival") | (version >= col("rival")))
