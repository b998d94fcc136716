"""Tests for source mixing on synthetic texts: hand-computed water-filling targets and sampling."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallymill.llm.mixing import Mixer
from tallymill.llm.queries import source_mix_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

SIZES = {"tiny": 20, "small": 200, "large": 1_780, "huge": 4_000}


@pytest.fixture(scope="module")
def documents(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 2)]
    return make_documents_df(
        spark, [(n, "two words", None, source) for n, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mixer(documents):
    return Mixer(documents)


@pytest.mark.parametrize(
    ("weights", "budget", "targets"),
    [
        # "small" starts below its cap and exceeds it only after receiving excess from "tiny".
        ({"tiny": 8, "small": 1, "large": 1, "huge": 2}, None, [60, 600, 1_780, 3_560]),
        ({"tiny": 1, "small": 1, "large": 1, "huge": 1}, 100, [25, 25, 25, 25]),
        ({"tiny": 1, "small": 1, "large": 0, "absent": 5}, None, [60, 600, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    mixer, weights, budget, targets
):
    allocations_df = mixer.takings(mixer.plan(weights, budget))
    totals = allocations_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("copies"), F.min("copies")
    )
    totals = totals.collect()
    assert_same_rows([row[:2] for row in totals], zip(SIZES, map(float, targets)))
    for _, target, sampled_words, max_copies, min_copies in totals:
        assert abs(sampled_words - target) <= 1 and max_copies <= min(min_copies + 1, 3)


@pytest.mark.usefixtures("as_if_large")
def test_mix_depends_on_seed_but_not_partitioning(documents, mixer):
    def count_copies(mixer):
        return Counter(
            row.doc_id for row in mixer.mix(mixer.plan({"small": 1}, 300)).collect()
        )

    baseline = count_copies(mixer)
    assert sorted(baseline.values()) == [1] * 50 + [2] * 50
    assert (
        count_copies(Mixer(documents.repartition(7)))
        == baseline
        != count_copies(Mixer(documents, seed=1))
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["src2", None, "é", "src10", "Z", ""]
    mixer = Mixer(
        make_documents_df(spark, [(1, "a", None, source) for source in sources])
    )
    expected = {"": 1, "Z": 2, "src10": 3, "src2": 1, "é": 2, None: 3}
    assert dict(mixer.weights_in_turn([1, 2, 3]).collect()) == expected


def test_sizes_and_upsamples_edge_case_rows_preserving_schema(spark):
    documents = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    mixer = Mixer(documents)
    plan = mixer.plan({None: 1, "books": 1})
    expected_sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        collect_sorted_rows(mixer.takings(plan), "doc_id", "size"), expected_sizes
    )
    mixed_df = mixer.mix(plan)
    assert mixed_df.dtypes == documents.dtypes
    copies = Counter(collect_sorted_rows(mixed_df, "source", "doc_id"))
    assert [copies[None, doc_id] for doc_id in (3, 4, None)] == [3, 6, 3]
    assert copies["books", 7] == 1 and not copies["web", 4]


@pytest.mark.parametrize("rows", [[], [(1, "", None, "web")]])
def test_table_without_words_produces_empty_mix(spark, rows):
    mixer = Mixer(make_documents_df(spark, rows))
    plan = mixer.plan(mixer.weights_in_turn([1, 2]))
    assert mixer.mix(plan).isEmpty()
    assert collect_sorted_rows(mixer.takings(plan), "target", "taken") == [
        (0, 0)
    ] * len(rows)


def test_sample_sources_are_within_half_a_document_of_target(spark):
    report = source_mix_report(spark, sample_dir("sf0.01")).toPandas()
    source_stats = report.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    total_words = sum(
        len(split_words(text))
        for text in read_sample_table("documents")["text"].to_pylist()
    )
    assert (
        source_stats.target.sum() == pytest.approx(total_words)
        and report["size"].sum() == total_words
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2 + 1
    ).all()
    assert (report.taken <= 3 * report["size"]).all()


def test_allocations_match_reference_water_filling_and_sampling(spark):
    rng = Random(8)
    weights = {"a": 3, "b": 1, "c": 2, "d": 5, None: 1}
    sources = rng.choices(list(weights), [3, 40, 9, 1, 20], k=500)
    sizes = [rng.randrange(1, 30) for _ in sources]
    documents = make_documents_df(
        spark, [(n, "w " * sizes[n], None, s) for n, s in enumerate(sources)]
    )
    totals = {
        source: sum(n for n, s in zip(sizes, sources) if s == source)
        for source in weights
    }

    capped = {}
    for _ in weights:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = Fraction(
            sum(sizes) - sum(capped.values()), sum(uncapped.values())
        )
        capped |= {
            s: 3 * totals[s]
            for s in uncapped
            if uncapped[s] * words_per_weight > 3 * totals[s]
        }
    targets = {
        source: capped.get(source, weight * words_per_weight)
        for source, weight in weights.items()
    }

    remaining = {s: round(targets[s]) % totals[s] for s in weights}
    expected = []
    doc_hashes = documents.select(
        "doc_id", xxhash64(lit(0), "doc_id", "text")
    ).collect()
    for n, _ in sorted(doc_hashes, key=lambda row: row[1] % 2**64):
        source = sources[n]
        copies = round(targets[source]) // totals[source] + (
            2 * remaining[source] > sizes[n]
        )
        remaining[source] -= sizes[n]
        expected.append(
            (n, sizes[n], totals[source], float(targets[source]), copies * sizes[n])
        )

    mixer = Mixer(documents)
    assert_same_rows(
        [row[:5] for row in mixer.takings(mixer.plan(weights)).collect()], expected
    )
    assert len(capped) >= 2
