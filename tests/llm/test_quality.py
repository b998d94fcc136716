"""Tests for quality counts and the line labeller.

Counts are checked against a pure-Python reference, and the labeller against brute-force
enumeration and held-out labels.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallymill.llm import common_lines
from tallymill.llm.line_crf import LineCrf
from tallymill.llm.quality import COUNTS, UNTRAINED, score_quality, train_line_labeller
from tallymill.llm.queries import quality_report
from tallymill.llm.tables import DOCUMENTS, LABELS
from tallymill.sources.inputs import read_tables
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_dir


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_chars = sum(map(len, words))
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_score(model, features, labels):
    transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
    return transition_score + features @ model.weights @ np.array(labels)


def test_counts_match_reference(spark):
    rng = Random(4)
    # Synthetic noise built from a few distinct fragments, so that lines and n-grams repeat within
    # and across texts.
    fragments = [
        "a",
        "a ",
        "a ",
        "A ",
        "b ",
        "é😀#|",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        f"{generate_text(1, 5)} {generate_text(1, 5)} {generate_text(2, suffix_length)}"
        for suffix_length in (39, 40)
    ]
    scored = collect_sorted_rows(
        score_quality(make_documents_from_texts(spark, texts), UNTRAINED),
        "doc_id",
        *COUNTS,
        "base_failed",
    )
    assert [row[1:] for row in scored] == list(map(counts_of, texts))
    assert [row[-1] for row in scored[-2:]] == [True, False]


def test_viterbi_finds_best_label_sequence_per_text():
    rng = np.random.default_rng(1)
    for _ in range(50):
        model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        text_features = [
            rng.normal(size=(length, 3)) for length in rng.integers(1, 7, size=4)
        ]
        best_labels = [
            max(
                product((0, 1), repeat=len(features)),
                key=lambda labels: compute_score(model, features, labels),
            )
            for features in text_features
        ]
        start_mask = np.concatenate(
            [np.arange(len(features)) == 0 for features in text_features]
        )
        assert (
            model.decode(np.vstack(text_features), start_mask).tolist()
            == np.concatenate(best_labels).tolist()
        )


def test_gradient_matches_finite_differences_of_log_likelihood():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.integers(2, size=(3, 5))

    def log_likelihood(params):
        model = LineCrf(params[:2], params[2:].reshape(2, 2))
        return sum(
            compute_score(model, line_features, line_labels)
            - np.logaddexp.reduce(
                [
                    compute_score(model, line_features, candidate)
                    for candidate in product((0, 1), repeat=5)
                ]
            )
            for line_features, line_labels in zip(features, labels)
        )

    params = rng.normal(size=6)
    numerical_gradient = [
        (log_likelihood(params + d) - log_likelihood(params - d)) / 2e-6
        for d in np.eye(6) * 1e-6
    ]
    analytic_gradient = LineCrf(params[:2], params[2:].reshape(2, 2)).gradient(
        features, labels
    )
    assert analytic_gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_labels_ambiguous_lines_from_context_and_filters_by_content_share(spark):
    # Synthetic page boilerplate.
    menu = "HOME | NEWS | SHOP >>\nSign in\n<< BACK | TOP | NEXT >>"
    texts = [
        f"{menu}\n\n{generate_text(1, 10)}\nSign up\n{generate_text(2, 10)}",
        "\n".join(
            [generate_text(1, 10), *(f"{n}% OFF *** BUY{n} ***" for n in range(9))]
        ),
    ]
    scored_df = score_quality(make_documents_from_texts(spark, texts), UNTRAINED)
    assert collect_sorted_rows(
        scored_df, "boilerplate_lines", "base_failed", "kept"
    ) == [
        ([0, 1, 2], False, True),
        (list(range(1, 10)), False, False),
    ]
    assert get_physical_plan(scored_df.filter("kept")).count("piece_by_piece") == 1


def test_training_overrides_prior(spark):
    # In this synthetic corpus, the high-quality documents are the uppercase ones.
    texts = [generate_text(n).upper() if n % 2 else generate_text(n) for n in range(80)]
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(60)], LABELS.ddl)
    documents = make_documents_from_texts(spark, texts)
    scored_df = score_quality(
        documents.filter("doc_id >= 60"), train_line_labeller(documents, labels)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (n, n % 2 == 1) for n in range(60, 80)
    ]


def test_drops_boilerplate_only_page_and_keeps_page_with_article(spark):
    # Synthetic page boilerplate that does not appear in the sample corpus.
    header = "Start\nLatest news\nOur team\nShop\nMy account"
    footer = "By staying here you agree that we use cookies.\n© 2031 Nobody Inc. Privacy Policy."
    labeller = train_line_labeller(
        *read_tables(spark, sample_dir("sf0.01"), DOCUMENTS, LABELS)
    )
    pages = make_documents_from_texts(
        spark, [f"{header}\n{footer}", f"{header}\n{generate_text(1, 80)}\n{footer}"]
    )
    assert collect_sorted_rows(
        score_quality(pages, labeller), "doc_id", "boilerplate_lines", "kept"
    ) == [
        (0, list(range(7)), False),
        (1, [*range(5), 13, 14], True),
    ]


@pytest.mark.parametrize("most_shared", [3, 1_000])
def test_flags_injected_boilerplate_in_held_out_documents_but_not_duplicates(
    spark, monkeypatch, most_shared
):
    monkeypatch.setattr(common_lines, "MOST_SHARED_LINES", most_shared)
    rng, texts, injected = Random(9), [], set()
    # Injected lines look like normal content, and those in the held-out half occur only there.
    for n in range(300):
        lines = generate_text(n, 90).split("\n")
        for line_index in rng.sample(range(len(lines)), 2):
            lines[line_index] = " " * (n % 3) + generate_text(
                1_000 + 2 * rng.randrange(6) + n % 2, 10
            )
            injected |= {(n, line_index)} if n % 2 else set()
        texts.append("\n".join(lines))
    texts += [generate_text(2_000, 200)] * 40 + [
        f"{generate_text(2_001, 200)} {generate_text(n, 3)}" for n in range(40)
    ]
    documents = make_documents_from_texts(spark, texts)
    labels = spark.createDataFrame([(n, 1, 0) for n in range(0, 300, 2)], LABELS.ddl)

    held_out_df = with_conflicting_columns(documents.filter("doc_id % 2 = 1"))
    scored_df = score_quality(held_out_df, train_line_labeller(documents, labels))
    flagged = set(
        collect_sorted_rows(
            scored_df.selectExpr("doc_id", "explode(boilerplate_lines)")
        )
    )
    assert len(flagged & injected) >= 0.98 * max(len(flagged), len(injected))
    assert all(doc_id < 300 for doc_id, _ in flagged)


def test_predicts_held_out_sample_labels(spark):
    documents, labels = read_tables(spark, sample_dir("sf0.01"), DOCUMENTS, LABELS)
    labeller = train_line_labeller(documents, labels.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        documents.join(labels.filter("doc_id % 2 = 1"), "doc_id"), labeller
    )
    rows = collect_sorted_rows(scored_df, "quality", "content_share")
    for quality in (0, 1):
        assert (
            np.mean(
                [(share >= 0.5) == quality for label, share in rows if label == quality]
            )
            > 0.95
        )


def test_report_includes_counts_for_every_sample_document(spark):
    report = collect_sorted_rows(
        quality_report(spark, sample_dir("sf0.001")),
        "doc_id",
        *COUNTS,
        "base_failed",
        "kept",
    )
    documents = read_sample_table("documents", "sf0.001").sort_by("doc_id").to_pylist()
    assert [row[:-1] for row in report] == [
        (d["doc_id"], *counts_of(d["text"])) for d in documents
    ]
    assert not any(failed and kept for *_, failed, kept in report)


def test_handles_edge_case_rows_and_labels(spark):
    documents = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    label_rows = [
        (None, 1, 0),
        (1, 0, 0),
        (2, None, None),
        (4, 1, 0),
        (4, 0, 0),
        (7, 1, 0),
        (7, 1, 0),
    ]
    labeller = train_line_labeller(
        documents, spark.createDataFrame(label_rows, LABELS.ddl), sample_size=50
    )
    scored = (
        score_quality(documents, labeller)
        .select(*COUNTS, "base_failed", "kept")
        .collect()
    )
    expected = [counts_of(row[1]) for row in EDGE_CASE_DOCUMENTS]
    assert list(map(tuple, scored)) == [
        (*counts, not counts[-1]) for counts in expected
    ]


def test_empty_tables(spark):
    labeller = train_line_labeller(
        make_documents_from_texts(spark, ["a"]), spark.createDataFrame([], LABELS.ddl)
    )
    assert (
        labeller is UNTRAINED
        and score_quality(make_documents_from_texts(spark, []), labeller).collect()
        == []
    )
