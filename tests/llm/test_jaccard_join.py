"""Test the exact Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import size_bands
from tallymill.llm.bitmaps import Tile, signature
from tallymill.llm.jaccard_join import jaccard_join
from tallymill.llm.queries import jaccard_report
from tallymill.llm.words import mix64, shingle_sets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_document_query_matches_sql,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

JACCARD_THRESHOLD = Fraction(4, 5)


def brute_force_jaccard_join(documents, shingle_size=5, threshold=JACCARD_THRESHOLD):
    ids, sets = [row[0] for row in documents], []
    for words in (split_words(row[1], lower=True) for row in documents):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets.append({tuple(words[start : start + shingle_size]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    ]
    components = smallest_reachable(range(len(ids)), edges)
    for node, doc_id in enumerate(ids):
        member_ids = [
            ids[n]
            for n in components
            if components[n] == components[node] and ids[n] is not None
        ]
        yield doc_id, len(sets[node]), min(member_ids, default=None), sum(
            node in edge for edge in edges
        )


def generate_variants(seed, word_count, count, most_edits):
    """Yield near-duplicates of a synthetic text by replacing, deleting and inserting words."""
    rng = Random(seed)
    for _ in range(count):
        words = generate_text(seed, word_count).split()
        for _ in range(rng.randint(0, most_edits)):
            start = rng.randrange(len(words) + 1)
            new_words = [f"w{rng.randrange(3)}" for _ in range(rng.randrange(3))]
            words[start : start + rng.randrange(3)] = new_words
        yield " ".join(words)


def make_tile(sets, blocks):
    hashes = [np.sort(mix64(np.array(sorted(values), np.uint64))) for values in sets]
    columns = {
        "node": range(len(sets)),
        "block": blocks,
        "low": [min(blocks)] * len(sets),
        "high": [max(blocks)] * len(sets),
        "copies": range(1, len(sets) + 1),
        "size": list(map(len, sets)),
        "signature": list(map(signature, hashes)),
        "shingles": [values.view(np.int64) for values in hashes],
    }
    return Tile(pa.table(columns), JACCARD_THRESHOLD)


def compute_tile_assignments(spark, texts):
    sets = [
        shingles.view(np.int64).tolist()
        for shingles in shingle_sets(pa.array(texts), 5)
    ]
    rows = [(node, shingles, len(shingles)) for node, shingles in enumerate(sets)]
    shingles_df = spark.createDataFrame(
        rows, "node long, shingles array<long>, size long"
    )
    return size_bands.tile_seats(shingles_df, JACCARD_THRESHOLD)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 45), max_size=9), st.booleans()), min_size=1
    )
)
def test_tile_link_counts_and_components_match_brute_force(members):
    sets = [set(range(32)) ^ edits for edits, _ in members]
    blocks = [int(block) for _, block in members]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if len(set(blocks)) == len({blocks[i], blocks[j]})
        and len(sets[i] & sets[j]) >= JACCARD_THRESHOLD * len(sets[i] | sets[j])
    ]
    actual = make_tile(sets, blocks).links().to_pylist()
    assert {row["node"]: row["n_links"] for row in actual} == {
        node: sum(sum(pair) - node + 1 for pair in similar_pairs if node in pair)
        for node in sum(similar_pairs, ())
    }
    root_edges = [(row["node"], row["root"]) for row in actual]
    assert smallest_reachable(range(len(sets)), root_edges) == smallest_reachable(
        range(len(sets)), similar_pairs
    )


def test_signature_filter_prunes_partially_similar_sets():
    sets = [{*range(150), *range(1000 * n, 1000 * n + 50)} for n in range(1, 200)]
    assert not len(make_tile(sets, [0] * len(sets)).hopefuls())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "threshold"), [(5, JACCARD_THRESHOLD), (1, Fraction(1, 2))]
)
def test_clusters_spanning_blocks_and_bands_match_brute_force(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(size_bands, "BLOCK_WEIGHT", 25_000)
    base_words = generate_text(9, 150).split()
    texts = [
        *generate_variants(1, 120, 150, most_edits=4),
        *generate_variants(2, 6, 40, most_edits=2),
        *(" ".join(base_words[:length]) for length in range(1, 60)),
        *(" ".join(base_words[start : start + 49]) for start in range(0, 100, 5)),
        *(
            f"{generate_text(3, 80)} {generate_text(n, n % 25)}"
            for n in range(100, 150)
        ),
    ]
    joined_df = jaccard_join(
        make_documents_from_texts(spark, texts), width, float(threshold)
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        brute_force_jaccard_join(list(enumerate(texts)), width, threshold),
    )


def test_shared_boilerplate_produces_no_tile_assignments(spark):
    assert (
        compute_tile_assignments(
            spark,
            [f"{generate_text(0, 170)} {generate_text(n, 30)}" for n in range(1, 200)],
        ).count
        == 0
    )


def test_splits_large_near_duplicate_cluster_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(size_bands, "BLOCK_WEIGHT", 30 * (size_bands.SET_WEIGHT + 100))
    assignments_df = compute_tile_assignments(
        spark, [f"{generate_text(0, 100)} {n}" for n in range(300)]
    ).rows
    tile_sizes = [
        size for *_, size in assignments_df.groupBy("low", "high").count().collect()
    ]
    assert len(tile_sizes) == 55 and max(tile_sizes) < 100


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (9, f"{generate_text(7, 120_000).upper()} more"),
        (10, generate_text(6)),
    ]
    joined_df = jaccard_join(
        with_conflicting_columns(make_documents_df(spark, documents))
    )
    assert_same_rows(
        collect_sorted_rows(joined_df), brute_force_jaccard_join(documents)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_jaccard_report_matches_reference_sql(spark):
    assert_document_query_matches_sql(spark, jaccard_report)
