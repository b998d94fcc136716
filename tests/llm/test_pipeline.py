"""End-to-end and per-stage edge case tests for the corpus pipeline, using a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.queries import default_tokenizer
from tallymill.llm.tables import DOCUMENTS, LABELS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import simulate_executor_loss, get_physical_plan

STAGES = dict(corpus_pipeline.STAGES)

# Source b has twice the weight of a and half its words, so a is sampled at 0.5x and b at 2x.
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 100, lang), lang, "aab"[n % 3])
    for n, lang in enumerate(["ka", "or"] * 15)
]
REJECTED_DOCUMENTS = [
    (100, "12 34 56 78 90 " * 5, "ka", "b"),
    (101, generate_text(101, 100).replace(" ", "### "), "ka", "b"),
    (102, "Kakaka " * 100, "ka", "b"),
    (103, CLEAN_DOCUMENTS[0][1], "ka", "b"),
    (104, CLEAN_DOCUMENTS[2][1] + " Kikiki.", "ka", "b"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, CLEAN_DOCUMENTS + REJECTED_DOCUMENTS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(0, 1, 0), (1, 1, 0), (101, 0, 0)]
    spark.createDataFrame(labels, LABELS.ddl).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_applies_all_stages_despite_repeated_executor_loss(
    spark, data_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    rows = corpus_pipeline.run(spark, data_dir).collect()
    copies = Counter((row.source, row.doc_id) for row in rows)
    copy_histogram = Counter((source, count) for (source, _), count in copies.items())
    assert copy_histogram == {("a", 1): 10, ("b", 2): 10}
    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in rows:
        assert (
            row.token_ids
            == reference_tokenizer.encode(CLEAN_DOCUMENTS[row.doc_id][1]).ids
        )
        assert row.round_trips and row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [4, 4, 4, 7, None]),
        ("quality_rules", [4, 4, 4, 7, None]),
        ("near_dedup", [1, 2, 3, 4, 4, 7, None, None]),
        ("mix_sources", [1, 2, 3, 4, 4, 4, None] * 3 + [7, None]),
        ("bpe_encoding", [1, 2, 3, 4, 4, 4, 7, None, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, data_dir, name, doc_ids):
    documents = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1])
    )
    result_df = STAGES[name](spark, documents, data_dir)
    assert name == "bpe_encoding" or result_df.dtypes == list(DOCUMENTS.columns.items())
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(doc_ids)


def test_language_filter_keeps_all_documents_without_language_labels(
    spark, tmp_path, caplog
):
    documents = make_documents_df(spark, [row[:2] for row in CLEAN_DOCUMENTS])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert STAGES["language_id"](spark, documents, str(tmp_path)).count() == len(
        CLEAN_DOCUMENTS
    )
    assert "none is dropped for its language" in caplog.text


def test_fails_fast_when_tokenizer_is_missing(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_handles_empty_corpus_without_labels(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
