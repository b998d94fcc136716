"""Field profiling of API responses without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.jobs import job
from tallymill.sources.inputs import API_RESPONSES, read_table
from tallymill.sources.json_paths import with_value_counts
from tallymill.sources.responses import HTTP_OK


@job
def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each endpoint's JSON paths and types, with counts and first/last seen timestamps.

    The loaders read only their declared keys, so schema drift such as a new field or a type change
    can go unnoticed. This job inspects every value, at any depth, in successful responses whose
    body is a JSON object. Paths have the form ``$.results[].id``. Explicit nulls and empty arrays
    count as values, and only the last occurrence of a duplicate key is counted.
    """
    responses = read_table(spark, data_dir, API_RESPONSES).filter(
        col("http_status") == HTTP_OK
    )
    return (
        with_value_counts(responses.select("endpoint", "fetched_at", "body"), "body")
        .groupBy("endpoint", "json_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
