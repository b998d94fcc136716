"""Test frequent term counts and source divergence against a pure-Python reference."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tallymill.llm import divergence, iceberg
from tallymill.llm.divergence import source_divergence
from tallymill.llm.queries import divergence_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_document_query_matches_sql,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Terms that are prefixes of each other, end at a level's prefix length, or truncate mid-character.
TERMS = [
    "a",
    "ab",
    "abc",
    "abcd",
    "abcdef",
    "ABCDEFG",
    "é",
    "Éé",
    "aéé",
    "😀",
    "😀😁",
    "x" * 24,
]
TERMS += ["x" * 25, "x" * 100, f"{'x' * 99}y", "a b"]


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def generate_random_documents(count):
    rng = Random(1)
    for doc_id in range(count):
        terms = rng.choices(TERMS, range(len(TERMS), 0, -1), k=rng.randrange(12))
        text = "".join(term + rng.choice(" \n\0-7_[`{\x7f@") for term in terms)
        yield doc_id, text, rng.choice(["ka", "ka", "or", None]), rng.choice(
            "aAbcdé😀～"
        )


def reference_divergence(documents, min_documents, top_terms=50):
    doc_freq = Counter()
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in documents:
        doc_freq.update((lang or "", term) for term in set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_smoothed_probs(lang, counts):
        frequent_terms = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= min_documents
        ]
        total = sum(counts[term] + 5 for term in frequent_terms)
        return {
            term: 1 + 10**9 * (counts[term] + 5) // total for term in frequent_terms
        }

    for lang, counts_by_source in term_counts.items():
        lang_probs = compute_smoothed_probs(
            lang, sum(counts_by_source.values(), Counter())
        )
        for source, counts in counts_by_source.items():
            probs = compute_smoothed_probs(lang, counts)
            terms = [
                (lang_probs[t] - probs[t], t)
                for t in probs
                if counts[t] and probs[t] > lang_probs[t]
            ]
            pairs = [
                (
                    -sum(
                        abs(probs[t] - q)
                        for t, q in compute_smoothed_probs(lang, other_counts).items()
                    ),
                    other_source.encode(),
                )
                for other_source, other_counts in counts_by_source.items()
                if other_source != source
            ]
            for part, items in {
                "pair": sorted(pairs),
                "term": sorted(terms)[:top_terms],
            }.items():
                for rank, (neg_score, item) in enumerate(items, start=1):
                    yield lang, source, part, item.decode(), -neg_score, rank


@pytest.fixture
def small_blocks(configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    monkeypatch.setattr(iceberg, "BLOCK_BYTES", 1_000)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("level", [0, 1, 4])
def test_counts_each_document_once_per_prefix(spark, level):
    documents = list(generate_random_documents(200))
    prefix_len = iceberg.FIRST_PREFIX_BYTES << level
    expected = Counter(
        (lang or "", prefix)
        for _, text, lang, _ in documents
        for prefix in {
            t[:prefix_len]
            for t in extract_terms(text)
            if not level or 2 * len(t) >= prefix_len
        }
    )
    result_df = iceberg.prefix_counts(
        iceberg.term_digest(make_documents_df(spark, documents)), level
    )
    assert {
        (row.lang, row.term): row.documents for row in result_df.collect()
    } == expected


def test_prunes_terms_with_infrequent_prefixes(spark, monkeypatch):
    rng = Random(2)
    original_prefix_counts = iceberg.prefix_counts
    row_counts = []

    def prefix_counts_spy(digest, level):
        row_counts.append(digest.count())
        return original_prefix_counts(digest, level)

    monkeypatch.setattr(iceberg, "prefix_counts", prefix_counts_spy)
    rare_terms = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=11)) for _ in range(1_000)
    )
    result = iceberg.frequent_term_counts(
        make_documents_from_texts(spark, [f"usually {term}" for term in rare_terms]), 30
    )
    assert collect_sorted_rows(result.rows, "term", "count") == [("usually", 1_000)]
    assert row_counts[0] > 1_000 and max(row_counts[1:]) < 30


@pytest.mark.usefixtures("as_if_large", "small_blocks")
def test_matches_reference_across_multiple_panels_and_slices(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PANEL_SOURCES", 3)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 4)
    documents = [
        *generate_random_documents(300),
        (1, "123", "ka", "mute"),
        (2, "a", "rare", "a"),
    ]
    documents += [(3, "b", "rare", "b"), (4, None, "rare", "c")]
    result_df = source_divergence(
        make_documents_df(spark, documents), min_documents=8, top_terms=3
    )
    assert_same_rows(
        collect_sorted_rows(result_df), reference_divergence(documents, 8, top_terms=3)
    )


def test_smoothed_probability_is_exact_beyond_64_bits(spark):
    counts_df = spark.sql(
        f"SELECT {10**13} AS count, {3 * 10**13} AS total, 3 AS n_terms"
    )
    assert (
        counts_df.select(divergence._smoothed_probability("count", "total", 5)).first()[
            0
        ]
        == 333_333_334
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = source_divergence(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)), 3
    )
    assert_same_rows(
        collect_sorted_rows(result_df), reference_divergence(EDGE_CASE_DOCUMENTS, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(make_documents_df(spark, [])).collect() == []


def test_divergence_report_matches_reference_sql(spark):
    assert_document_query_matches_sql(spark, divergence_report)
