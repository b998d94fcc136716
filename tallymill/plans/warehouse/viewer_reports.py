"""Reports on viewer demographics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tallymill.jobs import job
from tallymill.operators.ranking import top_k
from tallymill.operators.statistics import count_by
from tallymill.sources.inputs import VIEWERS, get_input_spec, read_table

VIEWERS_BY_AGE_AND_REGION_SQL = """
    SELECT age_group, region, count(*) AS user_count
    FROM viewers
    WHERE array_contains(:age_groups, age_group)
    GROUP BY age_group, region
"""
AGE_30_PLUS_PARAMS = {"age_groups": ["30s", "40s", "50s", "60+"]}


@job
def viewer_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = VIEWERS_BY_AGE_AND_REGION_SQL,
    parameters: Mapping[str, Any] = AGE_30_PLUS_PARAMS,
    tables: Sequence[str] = (VIEWERS.name,),
) -> DataFrame:
    """Run a SQL query against the input ``tables``; by default, count viewers aged 30 and over.

    ``parameters`` are bound to the query's ``:name`` markers, never interpolated as SQL text.
    """
    for name in tables:
        read_table(spark, data_dir, get_input_spec(name)).createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters))


@job
def viewers_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers per age group, including null, without normalizing the values."""
    return count_by(read_table(spark, data_dir, VIEWERS), ["age_group"], "user_count")


@job
def top_regions(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """List the regions with the most viewers, treating null as its own region.

    Region names are not normalized. Ties are broken by name, with nulls last.
    """
    counts_by_region = count_by(
        read_table(spark, data_dir, VIEWERS), ["region"], "user_count"
    )
    return top_k(
        counts_by_region, [desc("user_count"), asc_nulls_last("region")], count
    )
