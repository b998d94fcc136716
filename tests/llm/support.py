"""Synthetic test documents and reference implementations of logic shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallymill.expected import expected_sql
from tallymill.llm.tables import DOCUMENTS
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "ti", "tu", "na", "ni", "ma", "mu"),
    "or": ("or", "el", "os", "ebr", "old", "ev", "ost", "eg", "oph", "éd"),
    "жи": ("жи", "ло", "ду", "вэ", "ря", "пы", "сю", "го", "ще", "бы"),
}


def generate_text(seed: int, word_count: int = 60, lang: str = "ka") -> str:
    """Generate synthetic text with one ten-word sentence per line."""
    rng = Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(word_count)]
    lines = (" ".join(words[start : start + 10]) for start in range(0, word_count, 10))
    return "\n".join(f"{line.capitalize()}." for line in lines)


# Nulls in every column, blank texts, a very long text, and duplicate rows and ids.
EDGE_CASE_DOCUMENTS = [
    (1, None, "ka", "web", 0),
    (2, "", None, "web", None),
    (3, " \t\r\n\x0b\x0c", "ka", None, 6),
    (4, generate_text(4), "ka", None, 1),
    (4, generate_text(4), "ka", None, 1),
    (4, generate_text(5), "ka", "web", 1),
    (None, generate_text(6), "ka", "books", 1),
    (None, None, None, None, None),
    (7, generate_text(7, 120_000), "ka", "books", 1),
    (8, "É\u00a0ÿ 😀\x00 12", "or", "", 1),
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "Kept",
        "score",
        "size",
        "count",
        "identity",
        "is_copy",
        "origin",
        "share",
        "copy",
        "draw",
    ),
    *("salt", "hot_key", "block", "words", "node", "s", "with.dot"),
)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    num_cols = len(DOCUMENTS.columns)
    return spark.createDataFrame(
        [(*row, *[None] * num_cols)[:num_cols] for row in rows], DOCUMENTS.ddl
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a map type, which Spark cannot hash or compare."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    """Read a sample table into an Arrow table."""
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet")


def assert_document_query_matches_sql(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame]
) -> None:
    """Assert that a query over the sample documents matches the reference SQL of the same name."""
    connection = duckdb.connect()
    connection.register("documents", read_sample_table("documents"))
    expected = connection.sql(expected_sql(query.__name__))
    result_df = query(spark, sample_dir("sf0.01"))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z only."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
