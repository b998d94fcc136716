"""Daily sales pivoted by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode, sort_array, when

from tallymill.jobs import job
from tallymill.operators.numbering import with_row_number
from tallymill.plans.sales.lines import daily_totals, read_sales_lines
from tallymill.sources.csv_files import quote_csv_field, write_csv_fields
from tallymill.sources.scratch import Snapshot
from tallymill.sources.workspace import Workspace

MAIN_CATEGORIES = ("audio", "beauty", "kitchen", "outdoor", "pets", "toys")


@job
def sales_pivot(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot daily totals into one column per listed category, plus ``unlisted`` for all others.

    A cell is null if it has no sales lines, and 0 if all its line totals are null.
    """
    category = col("category")
    total = col("total_sales")
    pivot_columns = [
        F.sum(when(category == name, total)).alias(name) for name in categories
    ]
    unlisted = F.sum(when(~category.isin(*categories), total)).alias("unlisted")
    return (
        daily_totals(read_sales_lines(spark, data_dir))
        .groupBy("sale_date")
        .agg(*pivot_columns, unlisted)
    )


@job
def sales_pivot_filled(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot daily totals by the listed categories, filling nulls with 0.

    Spreadsheets and charts can then sum or plot the columns without handling missing values.
    """
    return sales_pivot(spark, data_dir, categories=categories).fillna(0)


@job
def sales_pivot_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the zero-filled pivot of all categories as CSV, and return it in long format.

    Header fields and cells stay in long format until they are streamed to the files, so there is no
    limit on the number of categories.

    The CSV has one line per day and one column per category, in code point order. The result has
    one row per cell, with the category's 1-based ``column_no``.
    """
    totals = Snapshot(
        daily_totals(read_sales_lines(spark, data_dir)), "daily-totals"
    ).rows
    categories = with_row_number(
        totals.select("category").distinct(), ["category"], "column_no"
    )
    # The array stays small: at most one element per calendar day.
    days = totals.agg(sort_array(collect_set("sale_date")).alias("days"))
    exploded_days = posexplode("days").alias("line_no", "sale_date")
    cells = (
        categories.withColumn("days", days.scalar())
        .select(exploded_days, "category", col("column_no").cast("int"))
        .join(totals, ["sale_date", "category"], "left")
        .fillna({"total_sales": 0})
    )

    date_header = spark.range(1, numPartitions=1).selectExpr(
        "0 AS column_no", "'date' AS field"
    )
    category_headers = categories.select(
        "column_no", quote_csv_field(col("category")).alias("field")
    )
    dates = days.select(exploded_days).selectExpr(
        "line_no", "0 AS column_no", "string(sale_date) field"
    )
    amounts = cells.selectExpr("line_no", "column_no", "string(total_sales) field")
    path = Workspace(spark, out_dir).path("exports", "sales_pivot")
    write_csv_fields(
        date_header.unionByName(category_headers),
        dates.unionByName(amounts),
        dates.count(),
        path,
    )
    return cells.drop("line_no")
