"""Recurring warehouse jobs that refresh the stored models and reconcile the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tallymill.jobs import job
from tallymill.operators.conform import conform, fill_defaults, union_all
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.warehouse.facts import VERSION_ORDER, merge_update_runs
from tallymill.plans.warehouse.models import store_models, write_exports
from tallymill.plans.warehouse.quality import run_data_tests
from tallymill.plans.warehouse.star import read_star_schema
from tallymill.sources.inputs import VIEW_LOGS, VIEW_UPDATES, read_table, read_tables
from tallymill.sources.workspace import Workspace

MISMATCH_TYPES = ("missing", "stale")

_EXPORT_SUMMARY_COLUMNS = {
    "model": "string",
    "record_count": "bigint",
    "rating_sum": "decimal(20,1)",
    "view_count_sum": "bigint",
    "latest_created_at": "timestamp_ntz",
}


@job
def warehouse_refresh_run(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh, test and export the stored models.

    Models are built as in ``warehouse_models``, then update runs are merged into the fact table as
    in ``incremental_view_facts``. Test results are written to ``reports/data_tests``, and failures
    do not block the export. An interrupted run is safe to retry.

    Returns each model's record count (read back from its export) and ``test_failures``, plus the
    fact table's totals and latest load time.
    """
    workspace = Workspace(spark, out_dir)
    star_tables = read_star_schema(spark, data_dir)
    updates = read_table(spark, data_dir, VIEW_UPDATES)
    models = store_models(workspace, star_tables)
    fact_table = merge_update_runs(workspace, star_tables[VIEW_LOGS.name], updates)
    fact_table.compact()
    models[fact_table.spec.name] = fact_table.read()

    test_results = workspace.save(run_data_tests(models), "reports", "data_tests")
    failures_by_model = test_results.groupBy("model").agg(
        F.sum("failures").alias("test_failures")
    )

    def summarize_export(name: str, export_df: DataFrame) -> DataFrame:
        agg_exprs = [lit(name).alias("model"), count("*").alias("record_count")]
        if name == fact_table.spec.name:
            agg_exprs += [
                F.sum("rating").alias("rating_sum"),
                F.sum("view_count").alias("view_count_sum"),
                F.max("created_at").alias("latest_created_at"),
            ]
        null_defaults = dict.fromkeys(_EXPORT_SUMMARY_COLUMNS, lit(None))
        return conform(
            fill_defaults(export_df.agg(*agg_exprs), null_defaults),
            _EXPORT_SUMMARY_COLUMNS,
        )

    exports = write_exports(workspace, models)
    summaries = union_all(map(summarize_export, exports, exports.values()))
    return summaries.join(failures_by_model, "model", "left").fillna(
        {"test_failures": 0}
    )


@job
def view_fact_reconciliation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find and backfill late-arriving view logs and corrections missed by incremental runs.

    Pending update runs are applied first. The fact model is then compared with the latest source
    version of each view log record. A record is ``missing`` if it is not in the model, and
    ``stale`` if its values differ, with the differing columns listed in ``changed_columns``.

    Mismatches are written to ``reports/fact_findings`` and counted before the model is repaired.
    Other rows are unchanged. Returns the mismatches; a rerun finds none.
    """
    workspace = Workspace(spark, out_dir)
    view_logs, updates = read_tables(spark, data_dir, VIEW_LOGS, VIEW_UPDATES)
    fact_table = merge_update_runs(workspace, view_logs, updates)

    versions = view_logs.unionByName(updates, allowMissingColumns=True).dropna(
        subset="view_id"
    )
    source_df = latest_per_key(versions.drop("run_no"), VIEW_LOGS.key, VERSION_ORDER)
    mismatches = workspace.save(
        find_mismatches(fact_table.read(), source_df), "reports", "fact_findings"
    )
    counts = mismatches.agg(
        *(count_if(col("finding") == kind).alias(kind) for kind in MISMATCH_TYPES)
    )
    workspace.report("view_fact_reconciliation", **counts.first().asDict())

    fact_table.upsert(mismatches.select("view_id", "source.*"))
    fact_table.compact()
    return mismatches.drop("source")


def find_mismatches(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row per missing or stale view log record, with its source values as a struct."""
    value_columns = sorted(VIEW_LOGS.without("view_id"))

    def is_changed(column: str) -> Column:
        return ~col("stored")[column].eqNullSafe(col("source")[column])

    is_stored = isnotnull("stored")
    changed_columns = concat_ws(
        ",", *(when(is_changed(column), column) for column in value_columns)
    )
    return (
        source_df.select("view_id", struct(*value_columns).alias("source"))
        .join(
            stored_df.select("view_id", struct(*value_columns).alias("stored")),
            "view_id",
            "left",
        )
        .filter(~col("stored").eqNullSafe(col("source")))
        .select(
            "view_id",
            when(is_stored, "stale").otherwise("missing").alias("finding"),
            when(is_stored, changed_columns).alias("changed_columns"),
            col("stored.created_at").alias("stored_created_at"),
            col("source.created_at").alias("source_created_at"),
            "source",
        )
    )
