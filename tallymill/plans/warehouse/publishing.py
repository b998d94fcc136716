"""Jobs that publish the warehouse to the Spark catalog for SQL-only consumers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.actions import run_concurrently
from tallymill.jobs import job
from tallymill.plans.warehouse.facts import apply_update_runs
from tallymill.plans.warehouse.models import (
    COPIED_MODELS,
    FACT_VIEWLOG,
    MODELS,
    MOVIE_WITH_GENRE,
    build_mart_from_models,
)
from tallymill.plans.warehouse.quality import run_data_tests
from tallymill.plans.warehouse.star import read_star_schema
from tallymill.sources.catalog import BucketedTable, Catalog
from tallymill.sources.inputs import (
    VIEW_LOGS,
    VIEW_UPDATES,
    read_table_or_empty,
    read_table,
)
from tallymill.sources.workspace import Workspace

# Pre-aggregate view logs per movie before joining to movies, so popular titles don't skew the join.
MONTHLY_VIEWING_SQL = """
SELECT
    month_start,
    region,
    rating_category,
    sum(view_rows) AS view_rows,
    CAST(sum(rating_sum) AS DECIMAL(20, 1)) AS rating_sum,
    sum(view_count_sum) AS view_count_sum
FROM (
    SELECT
        trunc(view_date, 'MONTH') AS month_start,
        region,
        movie_id,
        count(*) AS view_rows,
        sum(rating) AS rating_sum,
        sum(view_count) AS view_count_sum
    FROM {database}.fact_viewlog
    LEFT JOIN {database}.dim_user USING (user_id)
    GROUP BY ALL
)
LEFT JOIN {database}.movie_with_genre USING (movie_id)
GROUP BY ALL
"""


@job
def warehouse_catalog_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the models and the monthly_viewing view to the catalog, and merge new view logs.

    Sessions sharing the catalog can query them as ``<database>.<name>``; other sessions must run
    ``catalog/definitions.sql`` first. The dimensions and mart are rebuilt, and the fact table is
    updated as in ``publish_view_facts``. Data tests run on the published tables, with results
    written to ``reports/data_tests``. An interrupted run is safe to retry.

    The view is not materialized. It aggregates all view logs by month, viewer region (null for
    unknown viewers) and movie rating category (null for unknown movies). Returns the view as read
    from a new session.
    """
    workspace = Workspace(spark, out_dir)
    catalog = Catalog(spark, workspace.path("catalog"), database)
    star_tables = read_star_schema(spark, data_dir)

    dimension_sources = [
        (spec, star_tables[source.name])
        for spec, source in COPIED_MODELS
        if source is not VIEW_LOGS
    ]
    tasks = (partial(catalog.replace_table, *item) for item in dimension_sources)
    fact_table, *_ = run_concurrently(
        spark, partial(_fact_table, catalog, data_dir, buckets), *tasks
    )
    dimensions = {spec.name: catalog.read(spec.name) for spec, _ in dimension_sources}
    catalog.replace_table(MOVIE_WITH_GENRE, build_mart_from_models(dimensions))
    catalog.define_view("monthly_viewing", MONTHLY_VIEWING_SQL)
    catalog.write_definitions([*MODELS, "monthly_viewing"])

    apply_update_runs(
        workspace,
        fact_table,
        read_table(spark, data_dir, VIEW_UPDATES),
        "published_facts",
    )
    test_results = run_data_tests({name: catalog.read(name) for name in MODELS})
    failed_count = (
        workspace.save(test_results, "reports", "data_tests")
        .filter("NOT passed")
        .count()
    )
    workspace.report(
        "warehouse_catalog_run", database=catalog.database, failed_tests=failed_count
    )
    return spark.newSession().table(catalog.name_of("monthly_viewing"))


@job
def publish_view_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert new and corrected view logs into the catalog's fact_viewlog table only.

    The table is initialized from all stored view logs, and update runs are applied as in
    ``incremental_view_facts``. After each run its files contain exactly the merged rows. It is
    partitioned by month and bucketed by view ID, so a run rewrites only the affected partitions
    and shuffles only the incoming rows. Returns the full table.
    """
    workspace = Workspace(spark, out_dir)
    fact_table = _fact_table(
        Catalog(spark, workspace.path("catalog"), database), data_dir, buckets
    )
    apply_update_runs(
        workspace,
        fact_table,
        read_table(spark, data_dir, VIEW_UPDATES),
        "published_facts",
    )
    return fact_table.read()


def _fact_table(catalog: Catalog, data_dir: str, buckets: int | None) -> BucketedTable:
    table = BucketedTable(catalog, FACT_VIEWLOG)
    if not table.exists():
        table.create(read_table_or_empty(catalog.spark, data_dir, VIEW_LOGS), buckets)
    table.recover()
    return table
