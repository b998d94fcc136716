"""List landed files, partition them by date and strip byte-order marks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, octet_length, to_date

from tallymill.functions.csv_text import has_bom, strip_bom
from tallymill.functions.numbers import kilobytes
from tallymill.functions.paths import file_name, landing_key
from tallymill.jobs import job
from tallymill.operators.ranking import latest_per_key
from tallymill.sources.inputs import LANDED_FILES, read_table
from tallymill.sources.landed import ARRIVAL_ORDER, get_latest_files
from tallymill.sources.objects import write_objects
from tallymill.sources.workspace import Workspace


@job
def file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prefix: str = "bars/",
) -> DataFrame:
    """List landed files with size and modification time, and report the count under ``prefix``.

    Only the latest arrival per object key is listed. Sizes are in UTF-8 bytes and in KB, and
    ``under_prefix`` is a literal string prefix match.
    """
    landed_files = read_table(spark, data_dir, LANDED_FILES)
    under_prefix = col("object_key").startswith(prefix)

    object_keys = landed_files.select("object_key").distinct()
    file_count, matching_count = object_keys.agg(
        count("*"), count_if(under_prefix)
    ).first()
    Workspace(spark, out_dir).report(
        "file_inventory",
        files=file_count,
        prefix=prefix,
        files_under_prefix=matching_count,
    )

    sizes = landed_files.select(
        "object_key",
        *ARRIVAL_ORDER,
        octet_length("csv_text").cast("bigint").alias("size_bytes"),
    )
    return latest_per_key(sizes, ["object_key"], ARRIVAL_ORDER).select(
        "object_key",
        file_name("object_key").alias("file_name"),
        "size_bytes",
        kilobytes(col("size_bytes")).alias("size_kb"),
        col("landed_at").alias("modified_at"),
        under_prefix.alias("under_prefix"),
    )


@job
def dated_folder_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write landed files, unchanged, to folders partitioned by landing date.

    If ``days`` is set, only files that landed on those days are written. Other folders are
    untouched.

    A file that lands on 8 December 2025 goes under ``files/raw/2025/12/08_월``. If a path lands
    twice on the same day, the latest arrival is kept. Returns each file's key, arrival and size.
    For keys that are not valid file system paths, see ``stored_path`` in
    ``reports/filed_arrivals``.
    """
    workspace = Workspace(spark, out_dir)
    landed_files = read_table(spark, data_dir, LANDED_FILES)
    if days is not None:
        landed_files = landed_files.filter(to_date("landed_at").isin(*days))
    keyed_files = landed_files.select(
        landing_key(col("object_key"), col("landed_at")).alias("landing_key"),
        *ARRIVAL_ORDER,
        "csv_text",
    )
    latest_files = get_latest_files(keyed_files, "landing_key").drop("landed_at")
    write_results = write_objects(
        latest_files, workspace.path("files"), "landing_key", "csv_text"
    )
    report = write_results.drop("stored_first_line").withColumnRenamed(
        "stored_bytes", "size_bytes"
    )
    return workspace.save(report, "reports", "filed_arrivals").drop("stored_path")


@job
def csv_strip_bom(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Copy each file's latest version without its byte-order mark (BOM), and return its first line.

    A BOM makes many CSV readers misname the first column. Sizes and first lines are read back
    from the written copies, and the report counts the copies that still start with a BOM.
    """
    workspace = Workspace(spark, out_dir)
    text = col("csv_text")
    files = get_latest_files(read_table(spark, data_dir, LANDED_FILES)).select(
        "object_key",
        has_bom(text).alias("had_bom"),
        strip_bom(text).alias("clean_text"),
    )
    write_results = write_objects(
        files, workspace.path("files", "clean"), "object_key", "clean_text"
    )
    renames = {"stored_bytes": "clean_bytes", "stored_first_line": "first_line"}
    cleaned = workspace.save(
        write_results.withColumnsRenamed(renames), "reports", "cleaned_files"
    )
    metrics = cleaned.agg(
        count("*").alias("files"),
        count_if("had_bom").alias("marks_removed"),
        count_if(has_bom(col("first_line"))).alias("marks_left"),
    )
    workspace.report("csv_strip_bom", **metrics.first().asDict())
    return cleaned.drop("stored_path")
