"""Compaction of merge-on-read delta files into each table's base files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import job
from tallymill.plans.prices.refresh import BAR_INDICATORS
from tallymill.plans.warehouse.models import FACT_VIEWLOG, get_model_table
from tallymill.plans.warehouse.star import STORED_VIEWINGS
from tallymill.sources.workspace import Workspace
from tallymill.streaming.indicators import LATEST_INDICATORS


@job
def compact_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compact the deferred merges of the fact and indicator tables into their base files.

    Run this periodically, while no other job is writing to these tables. It keeps reads fast and
    makes the changes visible to programs that read the Parquet files directly. Table contents are
    unchanged, and an interrupted run is safe to retry. Returns each existing table with the number
    of batches compacted.
    """
    workspace = Workspace(spark, out_dir)
    tables = [
        workspace.table(spec)
        for spec in (STORED_VIEWINGS, BAR_INDICATORS, LATEST_INDICATORS)
    ]
    tables.append(get_model_table(workspace, FACT_VIEWLOG))
    batch_counts = [
        (table.spec.name, table.compact()) for table in tables if table.exists()
    ]
    return spark.createDataFrame(batch_counts, "table_name string, batches int")
