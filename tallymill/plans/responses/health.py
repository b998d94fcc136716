"""Health metrics showing how many saved API responses can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, isnull, when

from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.plans.football.feeds import FIXTURES, LEAGUES, STANDINGS
from tallymill.plans.warehouse.catalogue import GENRE_LISTS, MOVIE_DETAILS, MOVIE_PAGES
from tallymill.sources.inputs import API_RESPONSES, read_table
from tallymill.sources.responses import HTTP_OK, with_document

FEEDS = (MOVIE_PAGES, MOVIE_DETAILS, GENRE_LISTS, LEAGUES, FIXTURES, STANDINGS)


@job
def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and their list entries by endpoint and state.

    The loaders silently skip bad responses, so use this job to detect outages. ``state`` is
    "failed" for an unsuccessful request, "malformed" if the body is not a single JSON object,
    "empty" if that object has no list entries, and "usable" otherwise.
    """
    fields = {feed.list_key: feed.field for feed in FEEDS}
    sizes = {
        feed.endpoint: array_size(col("document")[feed.list_key]) for feed in FEEDS
    }
    entry_count = coalesce(
        *(when(col("endpoint") == name, n) for name, n in sizes.items())
    )
    state = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(isnull("document"), "malformed")
        .when(col("entries") > 0, "usable")
        .otherwise("empty")
    )
    return (
        with_document(
            read_table(spark, data_dir, API_RESPONSES), ", ".join(fields.values())
        )
        .withColumn("entries", entry_count)
        .groupBy("endpoint", state.alias("state"))
        .agg(
            count("*").alias("response_count"),
            sum_or_zero("entries").alias("entry_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
