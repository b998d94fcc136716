"""Tests for near-duplicate grouping against a brute-force comparison of synthetic texts."""

from __future__ import annotations

from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import sort_array
from tallymill.llm import size_bands, tiles
from tallymill.llm.minhash import Similarity, table_keys
from tallymill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallymill.llm.queries import near_duplicate_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    read_sample_table,
    smallest_reachable,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def extract_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_duplicate_groups(texts, width):
    shingle_sets = [extract_shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = smallest_reachable(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(shingle_sets))
    ]


def make_word_sequence(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_near_threshold_matches_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 10_000)
    rng = Random(3)
    original = make_word_sequence(0, 60).split()

    def make_variant(num_changes):
        words = list(original)
        for position in rng.sample(range(0, 60, 4), num_changes):
            words[position] = f"changed{position}-{rng.randrange(2)}"
        return " ".join(words)

    variants = [make_variant(rng.randint(1, 7)) for _ in range(250)]
    chain = [
        make_word_sequence(1_000 + 4 * step, 1_050 + 4 * step) for step in range(40)
    ]
    shared_prefix_texts = [
        f"{make_word_sequence(2_000, 2_050)} {generate_text(n, rng.randint(4, 12))}"
        for n in range(60)
    ]
    texts = variants + chain + shared_prefix_texts + [chain[0]] * 250
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_from_texts(spark, texts), Similarity(shingle_words=2)
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 2)


@pytest.fixture
def seats(monkeypatch):
    """Record the number of tile assignments made for large buckets in each run."""
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 10_000)
    assign_tiles, counts = size_bands.tile_seats, []

    def assign_tiles_spy(*args):
        assignments = assign_tiles(*args)
        counts.append(assignments.count)
        return assignments

    monkeypatch.setattr(size_bands, "tile_seats", assign_tiles_spy)
    return counts


def test_texts_sharing_only_one_passage_are_pruned_before_tiling(spark, seats):
    texts = [f"{make_word_sequence(0, 60)} {generate_text(n, 20)}" for n in range(300)]
    assert (
        near_duplicate_groups(make_documents_from_texts(spark, texts))
        .filter("kept")
        .count()
        == 300
    )
    assert seats == [0]


def test_templated_texts_need_few_tile_assignments_across_all_pivots(spark, seats):
    rng = Random(5)
    texts = [
        " ".join(
            f"{make_word_sequence(7 * n, 7 * n + 7)} v{n}-{rng.randrange(20)}"
            for n in range(25)
        )
        for _ in range(1_000)
    ]
    texts[::100] = [f"{text} signed" for text in texts[1::100]]
    groups_df = near_duplicate_groups(
        make_documents_from_texts(spark, texts), Similarity(shingle_words=2)
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 2)
    assert 0 < seats[0] <= 3 * len(texts)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    at_threshold = [make_word_sequence(0, 13), make_word_sequence(1, 14)]
    below_threshold = [make_word_sequence(20, 32), make_word_sequence(21, 33)]
    texts = [
        *at_threshold,
        *below_threshold,
        "One two",
        " one\tTWO\n",
        "two one",
        "É",
        "é",
        "a a a a a a",
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(make_documents_from_texts(spark, texts))
    )
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]
    assert actual == brute_force_duplicate_groups(texts, 5)


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(4).upper()),
        (9, generate_text(7, 119_000)),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "kept") == [
        *[(n, n, True) for n in (1, 2, 3, 4, 4, 4, 7, 8)],
        (9, 7, False),
        (None, 4, False),
        *[(None, None, True)] * 2,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    extra_rows = [
        (None, generate_text(4)),
        (None, generate_text(6) + " more"),
        (0, generate_text(5)),
        (1, None),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS[:-2], *extra_rows])
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        4,
        None,
        None,
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_from_texts(spark, [])).collect() == []


def test_lsh_miss_rate_matches_predicted_probability(spark):
    similarity = Similarity(shingle_words=1, half_keys=6)
    texts = [
        make_word_sequence(
            100 * (n // 2) + 5 * (n % 2), 100 * (n // 2) + 45 + 5 * (n % 2)
        )
        for n in range(2_000)
    ]
    keys_col = table_keys(sort_array("halves"))
    sketches_df = make_documents_from_texts(spark, texts).withColumn(
        "halves", similarity.sketch("text")["half_keys"]
    )
    key_sets = [
        set(keys)
        for _, keys in collect_sorted_rows(sketches_df.select("doc_id", keys_col))
    ]
    assert {len(keys) for keys in key_sets} == {15}
    miss_rate = (
        sum(not left & right for left, right in zip(key_sets[::2], key_sets[1::2]))
        / 1_000
    )
    assert miss_rate == pytest.approx(similarity.chance_of_miss(0.8), abs=0.04)
    assert Similarity().chance_of_miss(0.8) < 1e-4


def test_rejects_invalid_settings():
    for settings in ({"threshold": 0}, {"half_keys": 1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            Similarity(**settings)
