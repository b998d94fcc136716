"""Daily sales report by category, for a single day or as a backfill with late-arriving data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, try_divide

from tallymill.actions import cached, run_concurrently
from tallymill.functions.dates import to_wall_clock
from tallymill.functions.numbers import sum_or_zero
from tallymill.jobs import job
from tallymill.operators.conform import require_columns
from tallymill.plans.sales.lines import (
    LINE_COLUMNS,
    line_total,
    negative_counts,
    read_sales_lines,
    filter_reportable_lines,
    warn_about_negatives,
)
from tallymill.sources.csv_files import write_csv
from tallymill.sources.schema import TableSpec, by_month
from tallymill.sources.workspace import Workspace

# How long to wait for late-arriving lines before reporting a day.
REPORT_LAG = timedelta(days=10)
DEFAULT_RUN_DATE = date(2025, 11, 21)
DEFAULT_REPORT_DATE = DEFAULT_RUN_DATE - REPORT_LAG

DAILY_REPORTS = TableSpec(
    "daily_reports",
    {
        "report_date": "date",
        "category": "string",
        "total_sales": "bigint",
        "total_quantity": "bigint",
        "avg_price": "decimal(12,2)",
        "product_count": "bigint",
    },
    key=("report_date", "category"),
    partitioning=by_month("report_date"),
)


def summarize_days(lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming sales lines into one report row per day and category.

    ``avg_price`` is not weighted by quantity, and ``product_count`` counts lines, not products.
    """
    return _aggregate_by_day_and_category(filter_reportable_lines(lines))


@job
def sales_for_date(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Extract the sales lines for one day.

    Returns date, category, product, quantity and price. The date filter is pushed down to the scan,
    so most of a date-partitioned table is skipped.
    """
    return read_sales_lines(spark, data_dir, (day, day)).select(*LINE_COLUMNS)


@job
def daily_category_report(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Aggregate one day's sales by category without writing any output.

    Returns each category's total sales, units sold, unweighted mean unit price and count of lines
    with a non-null product. Negative and duplicate lines are included.
    """
    return summarize_days(sales_for_date(spark, data_dir, day=day))


@job
def daily_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the report for ten days before the run date to the report table and to CSV.

    Both outputs are overwritten by key, so an interrupted job is safe to rerun.

    The input is validated first: a missing column fails the job, while negative amounts only log a
    warning. Other days in the table are unchanged. Returns the day's stored rows, one per category.
    """
    day = run_date - REPORT_LAG
    return write_daily_report(
        Workspace(spark, out_dir), read_sales_lines(spark, data_dir, (day, day)), day
    )


def write_daily_report(workspace: Workspace, lines: DataFrame, day: date) -> DataFrame:
    """Upsert, export and return one day's report. ``lines`` can also come from a database."""
    lines = require_columns(lines, LINE_COLUMNS).filter(col("sale_date") == day)
    table = workspace.table(DAILY_REPORTS)
    export_path = f"{_export_root(workspace)}/report_date={day}"
    # Count negatives in the same pass as the report, including lines with a null category.
    with cached(
        _aggregate_by_day_and_category(lines, *negative_counts()).hint("rebalance")
    ) as totals:
        warn_about_negatives(totals)
        report = totals.filter(isnotnull("category")).select(*DAILY_REPORTS.columns)
        run_concurrently(
            workspace.spark,
            lambda: table.upsert(report),
            lambda: write_csv(report.drop("report_date"), export_path),
        )
    return table.read((day, day))


def write_daily_reports(workspace: Workspace, lines: DataFrame) -> None:
    """Upsert and export the report for every day in ``lines``, leaving other days unchanged."""
    spark = workspace.spark
    with cached(summarize_days(lines)) as report:
        partitioned = report.repartition(
            spark.sparkContext.defaultParallelism, "report_date"
        )
        run_concurrently(
            spark,
            lambda: workspace.table(DAILY_REPORTS).upsert(report),
            lambda: write_csv(
                partitioned, _export_root(workspace), folders=["report_date"]
            ),
        )


def filter_days_changed_since(lines: DataFrame, watermark: datetime) -> DataFrame:
    """Return all lines for days with any ``created_at`` at or after ``watermark``, or null."""
    late_lines = lines.filter(
        (col("created_at") >= to_wall_clock(watermark)) | isnull("created_at")
    )
    # Safe to broadcast: there is at most one row per calendar day.
    return lines.join(
        broadcast(late_lines.select("sale_date").distinct()), "sale_date", "semi"
    )


@job
def daily_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    loaded_until: datetime = datetime(2025, 11, 12),
) -> DataFrame:
    """Backfill all reports as of ``loaded_until``, then recompute days with late-arriving lines.

    Without this, old reports would understate sales. A line with a null load time counts as late.
    Every reported day is also exported as CSV. Returns the full report table.

    Only the first run in a workspace does a full backfill. Later runs recompute days with new lines
    since the previous run's watermark, so the job can be scheduled with the current time.
    """
    lines = require_columns(read_sales_lines(spark, data_dir), ["created_at"])
    workspace = Workspace(spark, out_dir)
    if not workspace.last_report("daily_sales_backfill"):
        write_daily_reports(
            workspace, lines.filter(col("created_at") < to_wall_clock(loaded_until))
        )
        workspace.report("daily_sales_backfill", loaded_until=loaded_until)
    last_watermark = datetime.fromisoformat(
        workspace.last_report("daily_sales_backfill")["loaded_until"]
    )
    write_daily_reports(
        workspace, filter_days_changed_since(lines, min(last_watermark, loaded_until))
    )
    workspace.report("daily_sales_backfill", loaded_until=loaded_until)
    return workspace.table(DAILY_REPORTS).read()


def _aggregate_by_day_and_category(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Use decimal division: a floating-point mean can round the wrong way at half a cent.
    mean_price = try_divide(F.sum("price").cast("decimal(20,0)"), count("price"))
    return lines.groupBy(col("sale_date").alias("report_date"), "category").agg(
        sum_or_zero(line_total()).alias("total_sales"),
        sum_or_zero("quantity").alias("total_quantity"),
        mean_price.cast(DAILY_REPORTS.columns["avg_price"]).alias("avg_price"),
        count("product").alias("product_count"),
        *extra_aggs,
    )


def _export_root(workspace: Workspace) -> str:
    return workspace.path("exports", DAILY_REPORTS.name)
