"""Read API responses saved as JSON files, one response body per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from tallymill.functions.csv_text import strip_bom
from tallymill.functions.dates import to_utc_ntz
from tallymill.sources.folders import (
    escape_glob,
    recursive_lookup_options,
    relative_file_path,
)
from tallymill.sources.responses import (
    HTTP_OK,
    JSON_OPTIONS,
    Feed,
    is_json_object,
    with_document,
)
from tallymill.sources.scratch import Snapshot

JSON_GLOB = "*.[jJ][sS][oO][nN]"


def read_saved_responses(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Return one row per non-empty ``file``, with an ``is_usable`` flag and its ``entries``.

    ``response_id``, ``page_no`` and ``fetched_at`` are parsed from file name tokens such as
    ``id-17``, ``page-3`` and ``at-20251001T093000``. The ID defaults to a hash of the file's path,
    and the timestamp to its modification time.

    Spark's JSON source reads each file into a variant but stops after the first value, so a
    separate scan of the raw text detects files that are not a single well-formed object. The few
    valid files that a variant cannot represent are then parsed directly into a struct.
    """
    reader = spark.read.options(**recursive_lookup_options(JSON_GLOB))
    text_df = reader.text(escape_glob(folder), wholetext=True)
    variant_df = reader.options(**JSON_OPTIONS, singleVariantColumn="body").json(
        escape_glob(folder), multiLine=True
    )
    metadata_cols = _file_metadata_columns(spark, folder)
    bodies_df = text_df.select(*metadata_cols, strip_bom(col("value")).alias("body"))
    document = col("body").try_cast(f"struct<{feed.field}>").alias("document")
    parsed_df = Snapshot(
        variant_df.select(*metadata_cols, document), "saved-responses"
    ).rows
    malformed_df = Snapshot(
        bodies_df.filter(~is_json_object()).drop("body"), "malformed-responses"
    ).rows

    valid_df = parsed_df.join(malformed_df, "file", "anti")
    documents_df = valid_df.filter(isnotnull("document"))
    unparsed_files = Snapshot(
        valid_df.filter(isnull("document")).select("file"), "unheld-responses"
    )
    if unparsed_files.count:
        retry_df = bodies_df.join(unparsed_files.rows, "file").withColumn(
            "http_status", lit(HTTP_OK)
        )
        documents_df = documents_df.unionByName(
            with_document(retry_df, feed.field).drop("http_status")
        )
    output_cols = {"entries": col("document")[feed.list_key], "is_usable": lit(True)}
    return (
        documents_df.withColumns(output_cols)
        .drop("document")
        .unionByName(
            malformed_df.withColumn("is_usable", lit(False)), allowMissingColumns=True
        )
    )


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    def extract_token(label: str, pattern: str = "-?[0-9]+") -> Column:
        return regexp_extract("_metadata.file_name", f"(?:^|_){label}-({pattern})", 1)

    file_path = relative_file_path(spark, folder, "_metadata.file_path")
    raw_ts = extract_token("at", r"[0-9]{8}T[0-9]{6}(?:\.[0-9]{6})?")
    formatted_ts = regexp_replace(
        raw_ts, r"^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    return [
        file_path.alias("file"),
        coalesce(extract_token("id").try_cast("bigint"), xxhash64(file_path)).alias(
            "response_id"
        ),
        extract_token("page").try_cast("int").alias("page_no"),
        coalesce(formatted_ts.try_cast("timestamp_ntz"), modified_at).alias(
            "fetched_at"
        ),
    ]
