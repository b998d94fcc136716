"""Lossless reading and writing of standard-dialect UTF-8 CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, replace, sequence, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallymill.functions.csv_text import BYTE_ORDER_MARK
from tallymill.operators.conform import without_nan
from tallymill.session import get_shuffle_partitions
from tallymill.sources import filesystem

# By default Spark escapes with a backslash, trims whitespace and writes millisecond timestamps.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Empty fields always read as null. A Unicode noncharacter as nullValue preserves "" as a string.
_NULL_SENTINEL = "\U0000ffff"

# Quoted line breaks make a file unsplittable, so keep files small enough for one task to read.
RECORDS_PER_FILE = 2_000_000
# Up to this many fields, a second task and output file are not worth the overhead.
FIELDS_PER_TASK = 2_000_000


def write_csv(
    df: DataFrame, path: str, *, bom: bool = False, folders: Sequence[str] = ()
) -> None:
    """Overwrite the CSV export at ``path``, with a header in every part file.

    Null and NaN are written as empty fields, empty strings as ``""``, and booleans as ``t``/``f``.
    ``bom`` prefixes each file with a byte-order mark for spreadsheet compatibility. ``folders``
    lists the partition columns; if set, only partitions that receive rows are overwritten.
    """
    bool_exprs = {
        name: when(col(name), "t").when(~col(name), "f")
        for name in _boolean_columns(df.schema)
    }
    df = without_nan(df).withColumns(bool_exprs) if bool_exprs else without_nan(df)
    if bom:
        first_col = next(name for name in df.columns if name not in folders)
        df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    writer = df.write.options(
        **_DIALECT_OPTIONS, **_EXPORT_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    if folders:
        writer = writer.partitionBy(*folders).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.mode("overwrite").csv(path)


def quote_csv_field(text: Column) -> Column:
    """Quote and escape a CSV field if it is empty or contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)


def write_csv_fields(
    header: DataFrame, fields: DataFrame, num_lines: int, path: str
) -> None:
    """Overwrite a CSV export from preformatted fields, without materializing whole lines.

    Both DataFrames have one ``field`` per ``column_no``; ``fields`` has them for each ``line_no``
    below ``num_lines``. Both indexes are zero-based. Every part file starts with the header.
    ``path`` must be accessible to both Spark and Arrow.
    """
    spark = header.sparkSession
    num_cols = header.count()
    uri = filesystem.to_uri(spark, path).replace("s3a://", "s3://", 1)
    num_parts = max(
        min(
            ceil(num_lines * num_cols / FIELDS_PER_TASK),
            num_lines,
            get_shuffle_partitions(spark),
        ),
        1,
    )

    # Nested and self-contained so that executors do not need this package installed.
    def write_partition(batches):
        from uuid import uuid4

        from pyarrow import fs
        from pyspark import TaskContext

        arrow_fs, output_dir = fs.FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        temp_path = f"{output_dir}/.{file_name}.{uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path, compression=None) as sink:
            for batch in batches:
                sink.write(b"".join(batch["text"].to_numpy(zero_copy_only=False)))
        arrow_fs.move(temp_path, f"{output_dir}/{file_name}")
        yield from ()

    headers = header.withColumn("part", explode(sequence(lit(0), lit(num_parts - 1))))
    partition_id = col("line_no").cast("bigint") * num_parts / max(num_lines, 1)
    text = concat("field", when(col("column_no") == num_cols - 1, "\n").otherwise(","))
    sorted_fields = (
        fields.withColumn("part", partition_id.cast("int"))
        .unionByName(headers.withColumn("line_no", lit(-1)))
        .repartitionById(num_parts, "part")
        .sortWithinPartitions("line_no", "column_no")
        .select(text.cast("binary").alias("text"))
    )
    # Spark's writers append a separator to every row, so tasks write the files directly. The writer
    # receives no rows and only adds the _SUCCESS marker; partitioning avoids an empty part file.
    write_df = sorted_fields.mapInArrow(write_partition, "part int, text string")
    write_df.write.mode("overwrite").partitionBy("part").text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a header, with or without a byte-order mark.

    Without a schema, types are inferred in an extra pass, or default to string if ``infer_types``
    is false. Fails on a missing path, a header mismatch or a value that does not parse as its type.
    """
    reader = spark.read.options(
        **_DIALECT_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.options(**options).csv(path, schema=schema, inferSchema=infer_types)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`, restoring its original ``schema``."""
    bool_cols = _boolean_columns(schema)
    csv_fields = [
        StructField(f.name, StringType() if f.name in bool_cols else f.dataType)
        for f in schema
    ]
    df = read_csv(
        spark, path, StructType(csv_fields), **_EXPORT_OPTIONS, nullValue=_NULL_SENTINEL
    )
    return df.withColumns({name: col(name) == "t" for name in bool_cols})


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of a CSV export."""
    return spark.read.text(path).first()[0]


def _boolean_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, BooleanType)]
