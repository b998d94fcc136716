"""Load new and updated viewings into the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from tallymill.actions import cached
from tallymill.functions.dates import to_wall_clock
from tallymill.jobs import job
from tallymill.operators.conform import fill_defaults, union_all
from tallymill.operators.joins import flag_parent_matches
from tallymill.operators.merge import (
    filter_after_watermark,
    get_high_watermark,
    split_by_key_validity,
)
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.warehouse.models import FACT_VIEWLOG, get_model_table
from tallymill.plans.warehouse.star import (
    STORED_VIEWINGS,
    VIEWING_OUTCOMES,
    get_calendar_period,
)
from tallymill.sources.catalog import BucketedTable
from tallymill.sources.inputs import (
    MOVIES,
    VIEW_LOGS,
    VIEW_UPDATES,
    VIEWERS,
    read_table,
    read_tables,
)
from tallymill.sources.ledger import INSERTED, insert_with_ledger
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workspace import Workspace

REQUIRED_COLUMNS = ("view_id", "movie_id", "user_id", "view_date")
VERSION_ORDER = ("created_at", "update_id")
REJECT_REASONS = (
    "missing_value",
    "unknown_movie",
    "unknown_user",
    "unknown_date",
    "duplicate_id",
)


def validate_viewings(
    viewings: DataFrame, movies: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Add a ``reject_reason`` to viewings that fail a not-null or foreign key check."""
    in_calendar = col("view_date").between(*get_calendar_period(viewings.sparkSession))
    reason = (
        when(greatest(*map(isnull, REQUIRED_COLUMNS)), "missing_value")
        .when(~col("has_movie_id"), "unknown_movie")
        .when(~col("has_user_id"), "unknown_user")
        .when(~in_calendar, "unknown_date")
    )
    flagged = flag_parent_matches(viewings, {"movie_id": movies, "user_id": viewers})
    return flagged.select(*viewings.columns, reason.alias("reject_reason"))


@job
def load_view_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    load_time: datetime = datetime(2026, 1, 2),
) -> DataFrame:
    """Append incoming viewings that meet the table's constraints, and return each row's outcome.

    A valid viewing has all required values, a known movie, viewer and date, and a unique id. A
    missing view count defaults to 1 and a missing ``created_at`` to ``load_time``.

    ``outcome`` is either inserted or the first violated constraint; rejected rows are quarantined.
    Existing viewings are never updated, and reruns insert no duplicates.
    """
    workspace = Workspace(spark, out_dir)
    updates = read_table(spark, data_dir, VIEW_UPDATES)
    movies, viewers = (
        workspace.read_current(spec, data_dir) for spec in (MOVIES, VIEWERS)
    )
    table = workspace.continued_table(STORED_VIEWINGS, data_dir)
    ledger = workspace.table(VIEWING_OUTCOMES)

    defaults = {"view_count": lit(1), "created_at": to_wall_clock(load_time)}
    reject_reason = coalesce("reject_reason", lit("duplicate_id"))
    with cached(updates.drop("run_no").distinct()) as deduplicated:
        validated = validate_viewings(
            fill_defaults(deduplicated, defaults), movies, viewers
        )
        counts = insert_with_ledger(
            table, ledger, validated, reject_reason, REJECT_REASONS
        )

    outcomes = ledger.read()
    workspace.set_aside("view_updates", outcomes.filter(col("outcome") != INSERTED))
    workspace.report("load_view_facts", **counts)
    return outcomes


@job
def incremental_view_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    defer: bool = False,
) -> DataFrame:
    """Incrementally load the fact model, using its latest load time as the high watermark.

    Rows at or before the watermark are never loaded; use ``stream_view_merge`` to include them.

    The model is initialized from all stored viewings. Each run upserts the latest row per view id
    and quarantines rows with a null id. A run writes only its own increment.

    The table is compacted once after the last run, so external readers of its files see the merged
    rows. Set ``defer`` to leave compaction to a later job, which suits frequent small loads.
    Returns the full model.
    """
    view_logs, updates = read_tables(spark, data_dir, VIEW_LOGS, VIEW_UPDATES)
    fact_table = merge_update_runs(Workspace(spark, out_dir), view_logs, updates)
    if not defer:
        fact_table.compact()
    return fact_table.read()


def merge_update_runs(
    workspace: Workspace, view_logs: DataFrame, updates: DataFrame
) -> StoredTable:
    """Merge each run's newer rows into the fact model, creating it from ``view_logs`` if needed."""
    table = get_model_table(workspace, FACT_VIEWLOG, starts_as=view_logs)
    table.create_if_absent()
    apply_update_runs(workspace, table, updates, "incremental_view_facts")
    return table


def apply_update_runs(
    workspace: Workspace,
    table: StoredTable | BucketedTable,
    updates: DataFrame,
    job_name: str,
) -> None:
    """Upsert each run's rows after the table's high watermark, and report under ``job_name``."""
    pending, null_key_rows = split_by_key_validity(updates, VIEW_LOGS.key)
    null_key_count = workspace.set_aside(job_name, null_key_rows)
    applied_runs = []
    watermark = get_high_watermark(table.read(), "created_at")
    # Apply runs sequentially, as each watermark depends on the previous run. Runs with no new rows
    # are skipped.
    while True:
        new_rows = filter_after_watermark(pending, "created_at", watermark)
        (run_no,) = new_rows.agg(F.min("run_no")).first()
        if run_no is None:
            break
        batch = new_rows.filter(col("run_no") == run_no)
        table.upsert(latest_per_key(batch, VIEW_LOGS.key, VERSION_ORDER))
        # The batch holds the table's latest rows, so use its watermark to avoid a table rescan.
        pending = pending.filter(col("run_no") > run_no)
        watermark = get_high_watermark(batch, "created_at")
        applied_runs.append(run_no)
    workspace.report(job_name, runs=applied_runs, without_id=null_key_count)


@job
def view_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and incoming viewings without deduplicating, tagging each row with its origin.

    ``origin`` is ``stored`` or ``update``. All versions and duplicate deliveries are kept, so the
    result shows every candidate row for a merge.
    """
    sources = zip(
        ("stored", "update"), read_tables(spark, data_dir, VIEW_LOGS, VIEW_UPDATES)
    )
    return union_all(
        df.select(lit(origin).alias("origin"), *VIEW_LOGS.columns)
        for origin, df in sources
    )
