"""Read raw records from CSV files of any size and with mixed schemas.

Spark's CSV reader requires a common header, drops empty lines, and reads each multiline file in a
single task. This module instead scans files as text lines, which splits them across tasks, and
identifies them by ``_metadata.file_path``. Most files have one record per line. Only files with
quoted line breaks are shuffled to reassemble their records. No task holds more than one record of a
scanned file at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    greatest,
    instr,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.csv_text import ends_inside_quotes, split_fields, strip_bom
from tallymill.operators.joins import star_join
from tallymill.sources.scratch import Snapshot

# Whether a text segment ends inside quotes, for each initial state: outside or inside quotes.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def scan_lines(
    spark: SparkSession, paths: str | list[str], **options: str | bool
) -> DataFrame:
    """Scan text lines for :func:`read_records`, preserving carriage returns, which may be data."""
    return spark.read.options(**options).text(paths, lineSep="\n")


def read_records(scan: DataFrame) -> DataFrame:
    """Return each ``record`` without its line ending, with its ``path`` and sortable ``position``.

    Empty lines are kept as empty records. A leading byte-order mark is dropped, and invalid UTF-8
    bytes are replaced. Positions are nondeterministic across evaluations unless cached.
    """
    return assemble_records(extract_lines_from_scan(scan))


def extract_lines_from_scan(scan: DataFrame) -> DataFrame:
    """Extract lines for :func:`assemble_records` from files scanned block by block."""
    path = col("_metadata.file_path")
    block = col("_metadata.file_block_start")
    value = make_valid_utf8("value").alias("value")
    return _explode_lines_with_position(
        scan.select(path.alias("path"), block.alias("block"), value)
    )


def extract_lines_from_contents(files: DataFrame) -> DataFrame:
    """Extract lines for :func:`assemble_records` from the full ``content`` of small files.

    ``path`` and other columns are preserved. An empty file yields one row with a null ``text``.
    """
    text = strip_bom(make_valid_utf8(col("content").cast("string")))
    trimmed = left(
        "content", length("content") - col("content").endswith("\n").cast("int")
    )
    lines = when(col("content") != "", split(trimmed, "\n"))
    return _explode_lines_with_position(
        files.withColumns({"content": text, "block": lit(0).cast("bigint")})
        .withColumn("value", explode_outer(lines))
        .drop("content")
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into CSV records, in the format returned by :func:`read_records`."""
    open_quote_lines = lines.filter(ends_inside_quotes(col("text")))
    multiline_files = Snapshot(
        open_quote_lines.select("path").distinct(), "wrapping-files"
    )
    records = lines.select("path", "position", "text")
    if multiline_files.count:
        merged = _merge_multiline_records(
            star_join(lines, {"path": multiline_files.rows}, "semi")
        )
        records = star_join(
            records, {"path": multiline_files.rows}, "anti"
        ).unionByName(merged)
    return records.select(
        "path", "position", rtrim("text", lit("\r\n")).alias("record")
    )


def profile_records(records: DataFrame) -> DataFrame:
    """Compute the header and counts for each ``path`` using map-side aggregation.

    ``row_count`` (records after the first) and ``column_count`` (fields in the first record) treat
    empty lines as records. ``header``, ``header_position`` and ``record_count`` (records after the
    header) ignore empty lines.
    """
    positioned = struct("position", "record")
    is_non_empty = col("record") != ""
    first = F.min(positioned)["record"]
    header = F.min(when(is_non_empty, positioned))
    return records.groupBy("path").agg(
        (F.count("*") - 1).alias("row_count"),
        when(first != "", size(split_fields(first))).otherwise(0).alias("column_count"),
        coalesce(split_fields(header["record"]), array()).alias("header"),
        header["position"].alias("header_position"),
        greatest(count_if(is_non_empty) - 1, lit(0)).alias("record_count"),
    )


def _explode_lines_with_position(df: DataFrame) -> DataFrame:
    """Split each LF-delimited ``value`` on bare CRs into lines with ``text`` and ``position``."""
    terminated = concat("value", lit("\n"))
    has_bare_cr = instr("value", "\r").between(1, length("value") - 1)
    pieces = when(has_bare_cr, split(terminated, r"(?<=\r)(?!\n)")).otherwise(
        array(terminated)
    )
    position = struct("block", monotonically_increasing_id().alias("line"))
    lines = df.withColumn("text", explode(pieces)).drop("value")
    return lines.withColumn("position", position)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines that belong to the same CSV record.

    A file block may start inside or outside quotes, so its records are counted for both states.
    One summary row per block then resolves the block's actual initial state and record offset.
    """
    text = col("text")
    end_states = map(ends_inside_quotes, (text, concat(lit('"'), text)))
    block_window = Window.partitionBy("path", "block").orderBy("position.line")
    line_states = _accumulate_quote_states(
        lines.withColumns(dict(zip(_QUOTE_STATE_COLUMNS, end_states))), block_window
    )
    record_counts = {
        f"closed_{state}": count_if(~col(state)) for state in _QUOTE_STATE_COLUMNS
    }
    prior_counts = {
        name: count.over(_before(block_window)) for name, count in record_counts.items()
    }
    indexed_lines = Snapshot(
        line_states.withColumns(prior_counts), "wrapped-lines"
    ).rows

    file_window = Window.partitionBy("path").orderBy("block")
    outside_count, inside_count = map(col, record_counts)
    resolved_count = when(col("starts_inside"), inside_count).otherwise(outside_count)
    blocks = (
        indexed_lines.groupBy("path", "block")
        .agg(
            *(
                max_by(state, "position.line").alias(state)
                for state in _QUOTE_STATE_COLUMNS
            ),
            *(count.alias(name) for name, count in record_counts.items()),
        )
        .transform(_accumulate_quote_states, file_window)
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "records_before",
            zeroifnull(F.sum(resolved_count).over(_before(file_window))),
        )
        .select("path", "block", "starts_inside", "records_before")
    )
    sorted_lines = sort_array(collect_list(struct("position", "text")))
    return (
        indexed_lines.join(blocks, ["path", "block"])
        .groupBy("path", (col("records_before") + resolved_count).alias("record_no"))
        .agg(
            F.min("position").alias("position"),
            array_join(sorted_lines["text"], "").alias("text"),
        )
        .drop("record_no")
    )


def _accumulate_quote_states(pieces: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Replace each text segment's ending quote states with the cumulative states over the window.

    A segment either resets the state to a fixed value, preserves it, or flips it. The cumulative
    state therefore depends only on the last reset and the number of flips since.
    """
    running_window = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside, inside = map(col, _QUOTE_STATE_COLUMNS)
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    end_states = (coalesce("settled", lit(start)) != flipped for start in (False, True))
    return (
        pieces.withColumn(
            "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumns(dict(zip(_QUOTE_STATE_COLUMNS, end_states)))
        .drop("flipped", "settled")
    )


def _before(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, -1)
