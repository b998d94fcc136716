"""Parse CSV files landed in the object store from their arrival notifications.

A notification is a row of ``landed_files`` containing the full file content. It may be delivered
more than once, and the same path may land again with new content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallymill.functions.csv_text import split_fields, split_records
from tallymill.functions.parsing import parse_strict
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.sizes import is_small
from tallymill.sources.scratch import Snapshot

ARRIVAL_ORDER = ("landed_at", "arrival_id")
RECORD_ORDER = (*ARRIVAL_ORDER, "record_no")
RECORDS_PER_CHUNK = 2_000

_NOTICE_COLUMNS = ("arrival_id", "object_key", "landed_at")


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition that maps an exact header to a target name and type.

    If ``path_pattern`` is set, a file may omit the column. The value is then extracted from the
    file path using the pattern's first capture group.
    """

    header: str
    name: str
    data_type: str
    required: bool = False
    path_pattern: str | None = None


def under_prefix(arrivals_df: DataFrame, prefix: str) -> DataFrame:
    """Return the notifications whose object key starts with ``prefix``."""
    return arrivals_df.filter(col("object_key").startswith(prefix))


def get_latest_files(arrivals_df: DataFrame, path_col: str = "object_key") -> DataFrame:
    """Return the latest arrival for each path in ``path_col``.

    Duplicate paths are identified from the metadata columns alone. If they are small enough to
    broadcast, only the content of their latest arrivals is shuffled to deduplicate redeliveries.
    """
    sort_key = struct(*ARRIVAL_ORDER)
    stats_df = arrivals_df.groupBy(col(path_col).alias("_path")).agg(
        F.max(sort_key).alias("_latest"), count("*").alias("_notices")
    )
    duplicates_df = Snapshot(
        stats_df.filter("_notices > 1").drop("_notices"), "repeated-paths"
    ).rows
    if not is_small(duplicates_df):
        return latest_per_key(arrivals_df, [path_col], ARRIVAL_ORDER)
    same_path = col(path_col).eqNullSafe(col("_path"))
    unique_df = arrivals_df.join(duplicates_df, same_path, "anti")
    latest_df = arrivals_df.join(
        duplicates_df, same_path & (sort_key == col("_latest")), "semi"
    )
    return unique_df.union(latest_per_key(latest_df, [path_col], ARRIVAL_ORDER))


def split_into_chunks(arrivals_df: DataFrame) -> DataFrame:
    """Split each distinct arrival into chunks of ``records``, each with the file's ``header``.

    Empty lines are skipped, and a file with no records still produces one chunk. Deduplication runs
    on chunks, so its shuffle also distributes very large files across the cluster.
    """
    lines = array_remove(split_records(col("csv_text")), "")
    last_chunk = floor(greatest(size("lines") - 2, lit(0)) / RECORDS_PER_CHUNK).cast(
        "int"
    )
    chunks = transform(
        sequence(lit(0), last_chunk),
        lambda chunk_no: F.slice(
            "lines", chunk_no * RECORDS_PER_CHUNK + 2, RECORDS_PER_CHUNK
        ),
    )
    header = coalesce(split_fields(get("lines", 0)), array())
    return (
        arrivals_df.select(*_NOTICE_COLUMNS, lines.alias("lines"))
        .select(*_NOTICE_COLUMNS, header.alias("header"), chunks.alias("chunks"))
        .select(
            *_NOTICE_COLUMNS,
            "header",
            posexplode_outer("chunks").alias("chunk_no", "records"),
        )
        .dropDuplicates(["arrival_id", "chunk_no"])
    )


def parse_records(arrivals_df: DataFrame, schema: Sequence[CsvColumn]) -> DataFrame:
    """Parse each distinct arrival against ``schema``, matching columns by exact header.

    Each row has the arrival metadata, the header's ``column_count``, a 1-based ``record_no`` and
    the typed columns. Invalid rows also have a ``reject_reason`` and the raw ``record``. Empty and
    missing fields become null, and extra fields are ignored. A file with no records produces one
    row with a null ``record_no``. ``has_layout`` is false if the header lacks a declared column.

    Cache or write the result before filtering it, or Spark repeats the parsing in the filter.
    """
    records_df = (
        locate_columns(split_into_chunks(arrivals_df), schema)
        .select("*", posexplode_outer("records").alias("n", "record"))
        .withColumn("record_no", col("chunk_no") * RECORDS_PER_CHUNK + col("n") + 1)
    )
    return cast_records(records_df, schema)


def locate_columns(files_df: DataFrame, schema: Sequence[CsvColumn]) -> DataFrame:
    """Replace ``header`` with its ``column_count`` and the positions of the ``schema`` columns.

    ``places`` holds the 0-based positions, and ``lacking`` lists the missing headers.
    """
    positions = array(
        *(array_position("header", c.header).cast("int") - 1 for c in schema)
    )
    missing = array_except(
        lit([c.header for c in schema if not c.path_pattern]), "header"
    )
    header_cols = {
        "column_count": size("header"),
        "places": positions,
        "lacking": missing,
    }
    return files_df.withColumns(header_cols).drop("header")


def header_reject_reason() -> Column:
    """Return the reject reason for headers that :func:`locate_columns` found missing, or null."""
    reason = concat(lit("header_lacks_"), array_join("lacking", "_"))
    return when(size("lacking") > 0, reason)


def cast_records(records_df: DataFrame, schema: Sequence[CsvColumn]) -> DataFrame:
    """Parse each raw ``record`` into typed columns and validate it.

    The input needs ``record_no``, the arrival metadata and the columns from :func:`locate_columns`.
    """
    raw_cols = {c.name: _field_text(c, col("places")[i]) for i, c in enumerate(schema)}
    typed_cols = {
        _value_column_name(c): parse_strict(col(c.name), c.data_type) for c in schema
    }
    has_valid_header = size("lacking") == 0
    reason = coalesce(header_reject_reason(), *map(_field_reject_reason, schema))
    return (
        records_df.withColumn("fields", split_fields(col("record")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("reject_reason", reason)
        .select(
            *_NOTICE_COLUMNS,
            "column_count",
            has_valid_header.alias("has_layout"),
            "record_no",
            when(isnotnull("reject_reason"), col("record")).alias("record"),
            *(col(_value_column_name(column)).alias(column.name) for column in schema),
            "reject_reason",
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_records` that passed validation."""
    return parsed_df.filter("record_no IS NOT NULL AND reject_reason IS NULL")


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid records from files with a valid header."""
    invalid_df = parsed_df.filter(
        "has_layout AND record_no IS NOT NULL AND reject_reason IS NOT NULL"
    )
    return invalid_df.select(*_NOTICE_COLUMNS, "record_no", "record", "reject_reason")


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row for each file whose header lacks a declared column."""
    first_rows_df = parsed_df.filter("NOT has_layout AND coalesce(record_no, 1) = 1")
    return first_rows_df.select(*_NOTICE_COLUMNS, "reject_reason")


def _field_text(column: CsvColumn, position: Column) -> Column:
    text = get("fields", position)
    if column.path_pattern:
        path_value = regexp_extract("object_key", column.path_pattern, 1)
        text = when(position < 0, path_value).otherwise(text)
    return nullif(text, lit(""))


def _value_column_name(column: CsvColumn) -> str:
    return f"_{column.name}_value"


def _field_reject_reason(column: CsvColumn) -> Column:
    reason = when(
        isnotnull(column.name) & isnull(_value_column_name(column)),
        f"bad_{column.name}",
    )
    if column.required:
        reason = reason.when(
            isnull(column.name) & isnotnull("record"), f"missing_{column.name}"
        )
    return reason
