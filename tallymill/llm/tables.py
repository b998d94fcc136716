"""Corpus table schemas. Each table is a Parquet file or directory ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallymill.operators.conform import empty_table
from tallymill.sources.inputs import has_table, read_table
from tallymill.sources.schema import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = TableSpec(
    "labels",
    {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    key=("doc_id",),
)
PAGES = TableSpec(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    key=("conv_id", "turn"),
)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, or return an empty DataFrame if it does not exist."""
    if has_table(spark, data_dir, LABELS):
        return read_table(spark, data_dir, LABELS)
    return empty_table(spark, LABELS.columns)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, using the CRC-32 of ``doc_id`` modulo ``n_folds``.

    The ID is hashed as a string. The result is false for a null ID.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
