"""Profile landed CSV files: row counts, column counts and inferred column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    explode_outer,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from tallymill.functions.csv_text import split_fields, split_records
from tallymill.functions.parsing import INTEGER, NUMBER, parse_strict
from tallymill.functions.paths import manifest_key
from tallymill.jobs import job
from tallymill.sources.csv_records import profile_records, read_records, scan_lines
from tallymill.sources.folders import (
    CSV_GLOB,
    escape_glob,
    recursive_lookup_options,
    relative_file_path,
)
from tallymill.sources.inputs import LANDED_FILES, read_table
from tallymill.sources.landed import split_into_chunks


def build_manifests(landed_files: DataFrame) -> DataFrame:
    """Build one manifest per distinct file arrival. Malformed CSV text never causes a failure.

    Empty lines count as records. Counts are computed before deduplication, so only the manifests
    are shuffled, not the file contents.
    """
    header = get("records", 0)
    row_count = greatest(size("records") - 1, lit(0))
    column_count = when(header != "", size(split_fields(header))).otherwise(0)
    return (
        landed_files.withColumn("records", split_records(col("csv_text")))
        .select(
            "arrival_id",
            col("object_key").alias("original_file"),
            col("landed_at").alias("processed_time"),
            row_count.cast("bigint").alias("row_count"),
            column_count.alias("column_count"),
            lit("success").alias("status"),
            manifest_key(col("object_key"), col("landed_at")).alias("manifest_key"),
        )
        .distinct()
    )


@job
def csv_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for every landed file, without writing manifests.

    Arrivals are deduplicated. The row count excludes the header and includes empty lines. A line
    break inside a quoted field does not start a new record.
    """
    return build_manifests(read_table(spark, data_dir, LANDED_FILES)).drop(
        "manifest_key"
    )


@job
def profile_csv_folder(
    spark: SparkSession, drop_folder: str, *, pattern: str = CSV_GLOB
) -> DataFrame:
    """Return row and column counts for every CSV file under a folder, regardless of file size.

    The counts match ``csv_file_profile``, but files are never fully loaded into memory and large
    files are split across tasks. Each ``file`` is identified by its relative path. Its ``header``
    and ``record_count`` both ignore empty lines.
    """
    lines = scan_lines(
        spark, escape_glob(drop_folder), **recursive_lookup_options(pattern)
    )
    # Empty files produce no rows, so use inputFiles() to include them.
    input_files = spark.createDataFrame(zip(lines.inputFiles()), "path string")
    file_path = relative_file_path(spark, drop_folder, "path")
    files = with_profiles(
        input_files.select(file_path.alias("file")), read_records(lines), file_path
    )
    return files.select("file", "row_count", "column_count", "header", "record_count")


def with_profiles(files: DataFrame, records: DataFrame, join_key: Column) -> DataFrame:
    """Left-join record profiles, matching ``file`` to ``join_key``. Missing counts become 0."""
    return (
        files.join(
            profile_records(records).withColumn("file", join_key), "file", "left"
        )
        .fillna(0, ["row_count", "column_count", "record_count"])
        .withColumn("header", coalesce("header", array()))
    )


@job
def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the nulls of each column in every landed file.

    Useful for defining a schema for files that have none. A column is inferred as empty, integer,
    number or date if all of its values match that type, and as text otherwise. All records are
    scanned, and empty or absent fields count as null.
    """
    records = (
        split_into_chunks(read_table(spark, data_dir, LANDED_FILES))
        .select("arrival_id", "header", explode_outer("records").alias("record"))
        .select("arrival_id", "header", split_fields(col("record")).alias("fields"))
    )
    cells = records.select(
        "arrival_id", "fields", posexplode("header").alias("position", "column_name")
    ).withColumn("text", nullif(get("fields", "position"), lit("")))

    text, value_count = col("text"), count("text")
    inferred_type = (
        when(value_count == 0, "empty")
        .when(every(text.rlike(INTEGER)), "integer")
        .when(every(text.rlike(NUMBER)), "number")
        .when(count(parse_strict(text, "date")) == value_count, "date")
        .otherwise("text")
    )
    column_no = (col("position") + 1).alias("column_no")
    return cells.groupBy("arrival_id", column_no, "column_name").agg(
        inferred_type.alias("inferred_type"),
        value_count.alias("value_count"),
        (count("fields") - value_count).alias("null_count"),
    )
