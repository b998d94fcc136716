"""Raw ingestion of landed records as strings into per-feed tables, with schema evolution."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from hashlib import sha256
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    get,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    substring_index,
    transform,
    translate,
    unix_date,
    when,
    zeroifnull,
)

from tallymill.actions import run_concurrently
from tallymill.functions.csv_text import split_fields
from tallymill.jobs import job
from tallymill.operators.conform import empty_table, union_all
from tallymill.operators.joins import filter_by_ids, star_join
from tallymill.operators.merge import get_new_rows
from tallymill.sources.evolving_table import EvolvingTable, get_original_column_names
from tallymill.sources.inputs import LANDED_FILES, read_table
from tallymill.sources.landed import ARRIVAL_ORDER, RECORDS_PER_CHUNK, split_into_chunks
from tallymill.sources.schema import Partitioning, TableSpec
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace

COLUMN_DEFAULTS = {"note": ""}

# Maps each arrival to the run that loads it. ``column_names`` is null for a file without records.
FEED_ARRIVALS = TableSpec(
    "feed_arrivals",
    {
        **LANDED_FILES.pick(*ARRIVAL_ORDER),
        "feed": "string",
        "column_names": "array<string>",
        "run_no": "int",
    },
    key=("arrival_id",),
    partitioning=Partitioning("run_no", {"run": "{0}"}),
)


@job
def feed_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    defaults: Mapping[str, str] = COLUMN_DEFAULTS,
    days_per_run: int = 7,
) -> DataFrame:
    """Append the records of newly landed CSV files, as strings, to one table per feed.

    A file's feed is the first segment of its path. Column names come from the header, with A-Z
    lowercased; for duplicate names, the first occurrence is used. New columns are added without
    rewriting existing files. Empty and missing fields are null, whereas a column absent from a
    file is read as its value in ``defaults``.

    A backlog is loaded in runs covering ``days_per_run`` days of arrivals. Each arrival is loaded
    exactly once, even if a run is interrupted. Returns one row per feed and column, with the first
    arrival that contained the column and its row, null and distinct value counts.
    """
    feeds = Feeds(Workspace(spark, out_dir))
    feeds.load(read_table(spark, data_dir, LANDED_FILES), days_per_run)
    return feeds.describe(defaults)


class Feeds:
    """Manages the tables under a workspace's ``feeds`` directory.

    Each run records its arrivals in a write-ahead log before appending their records. The next load
    resumes an interrupted run from that log, without scanning the tables or appending duplicates.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._arrivals = workspace.table(FEED_ARRIVALS)

    def table(self, feed: str) -> EvolvingTable:
        """Return a feed's table, hashing the feed name if it is not a safe directory name."""
        if not re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,99}", feed):
            feed = f"feed~{sha256(feed.encode()).hexdigest()[:32]}"
        return EvolvingTable(self._workspace.spark, self._workspace.path("feeds", feed))

    def load(self, notices: DataFrame, days_per_run: int) -> None:
        """Resume the last run if it is incomplete, then load arrivals not yet assigned to a run."""
        arrival_log = self._arrivals.read()
        (last_run,) = arrival_log.agg(zeroifnull(F.max("run_no"))).first()
        period = floor(unix_date(col("landed_at").cast("date")) / days_per_run)
        landed = notices.select("arrival_id", period.alias("period")).distinct()
        backlog = Snapshot(get_new_rows(arrival_log, landed, ["arrival_id"]), "backlog")

        # Safe to collect: the number of periods is bounded by the date range.
        periods = sorted(
            row.period for row in backlog.rows.select("period").distinct().collect()
        )
        run_no = (
            array_position(lit(periods).cast("array<bigint>"), col("period")) + last_run
        )
        pending = backlog.rows.select("arrival_id", run_no.alias("run_no"))
        if self._lacking(last_run):
            pending = pending.union(
                arrival_log.filter(col("run_no") == last_run).select(pending.columns)
            )

        chunks = _chunks_of(notices, pending)
        self._store_run(last_run, chunks.rows)
        for new_run in range(last_run + 1, last_run + 1 + len(periods)):
            self._arrivals.append(
                chunks.rows.filter(f"run_no = {new_run} AND chunk_no = 0")
            )
            self._store_run(new_run, chunks.rows)
        chunks.discard()
        self._workspace.report(
            "feed_schema_evolution", runs=len(periods), arrivals=backlog.count
        )

    def describe(self, defaults: Mapping[str, str]) -> DataFrame:
        """Profile the feed tables with ``defaults`` applied, returning a row per feed column."""
        first_seen = (
            self._arrivals.read()
            .withColumn("column_name", explode("column_names"))
            .groupBy("feed", "column_name")
            .agg(min_by("arrival_id", struct(*ARRIVAL_ORDER)).alias("first_arrival_id"))
        )

        def unpivot(feed: str) -> DataFrame:
            df = self.table(feed).read(defaults)
            pairs = [
                (lit(name), col(stored_name))
                for stored_name, name in get_original_column_names(df).items()
            ]
            stacked = stack(lit(len(pairs)), *chain.from_iterable(pairs))
            return df.select(
                lit(feed).alias("feed"), stacked.alias("column_name", "value")
            )

        spark = self._workspace.spark
        frequency = col("count")
        value = col("value")
        tasks = (
            partial(unpivot, feed)
            for (feed,) in first_seen.select("feed").distinct().collect()
        )
        empty_df = empty_table(
            spark, dict.fromkeys(("feed", "column_name", "value"), "string")
        )
        column_stats = (
            union_all([empty_df, *run_concurrently(spark, *tasks)])
            .groupBy("feed", "column_name", value)
            .count()
            .groupBy("feed", "column_name")
            .agg(
                F.sum(frequency).alias("row_count"),
                F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
                count(value).alias("distinct_values"),
            )
        )
        return first_seen.join(column_stats, ["feed", "column_name"])

    def _lacking(self, run_no: int) -> dict[str, list[str]]:
        """Map each feed whose table is missing the given logged run to its columns in that run."""
        schemas = (
            self._arrivals.read()
            .filter((col("run_no") == run_no) & isnotnull("column_names"))
            .select("feed", explode_outer("column_names").alias("name"))
            .groupBy("feed")
            .agg(sort_array(collect_set("name")))
            .collect()
        )
        return {
            feed: names
            for feed, names in schemas
            if not self.table(feed).has_run(run_no)
        }

    def _store_run(self, run_no: int, chunks: DataFrame) -> None:
        def append_to_feed(feed: str, names: list[str]) -> None:
            target_cols = lit(names).cast("array<string>")
            field_indices = transform(
                target_cols, lambda name: array_position("header", name) - 1
            )
            records = (
                chunks.filter((col("run_no") == run_no) & (col("feed") == feed))
                .withColumn("places", field_indices.cast("array<int>"))
                .select("*", posexplode("records").alias("n", "record"))
                .withColumn("fields", split_fields(col("record")))
                .withColumnRenamed("arrival_id", "_arrival_id")
                .withColumn(
                    "_record_no", col("chunk_no") * RECORDS_PER_CHUNK + col("n") + 1
                )
            )
            fields = (get("fields", col("places")[i]) for i in range(len(names)))
            values = {
                name: nullif(field, lit("")) for name, field in zip(names, fields)
            }
            self.table(feed).append(run_no, records, values, col("column_names"))

        tasks = (
            partial(append_to_feed, *schema) for schema in self._lacking(run_no).items()
        )
        run_concurrently(self._workspace.spark, *tasks)


def _chunks_of(notices: DataFrame, pending: DataFrame) -> Snapshot:
    """Materialize pending arrivals as chunks, sorted so each write skips other runs and feeds."""
    pending_notices = filter_by_ids(notices, pending.select("arrival_id"))
    header = transform(
        "header", lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    column_names = when(size("records") > 0, array_remove(array_distinct("header"), ""))
    return Snapshot(
        star_join(split_into_chunks(pending_notices), {"arrival_id": pending})
        .withColumns({"feed": substring_index("object_key", "/", 1), "header": header})
        .withColumn("column_names", column_names)
        .sortWithinPartitions("run_no", "feed"),
        "feed-chunks",
    )
