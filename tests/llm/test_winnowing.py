"""Test winnowing against a brute-force reference and its detection guarantee, on synthetic text."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.llm.winnowing import (
    Winnowing,
    decode_fingerprint,
    likeness,
    rolling_hashes,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def collect_fingerprints(spark, texts, winnowing):
    rows = collect_sorted_rows(
        with_fingerprints(make_documents_from_texts(spark, texts), winnowing),
        "doc_id",
        "fingerprints",
    )
    return [
        [(fp.hash % 2**64, fp.position) for fp in fingerprints]
        for _, fingerprints in rows
    ]


def reference_winnow(text, k, window):
    kgrams = [text[n : n + k] for n in range(max(len(text) - k + 1, 1)) if text]
    hash_by_kgram = {
        kgram: int(
            rolling_hashes(np.array(list(map(ord, kgram)), np.uint32), len(kgram))[0]
        )
        for kgram in set(kgrams)
    }
    hashes = [hash_by_kgram[kgram] for kgram in kgrams]
    windows = (
        range(len(hashes))[n : n + window]
        for n in range(max(len(hashes) - window + 1, 1))
    )
    selected = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (3, 5), (16, 24)])
def test_selects_rightmost_minimum_per_window(spark, k, window):
    random = Random(k)
    texts_with_ties = [
        "".join(random.choices("aé😀\0", k=length)) for length in range(60)
    ]
    texts = [*texts_with_ties, "a" * 100, "ab" * 40_000, generate_text(1, 20_000)]
    expected = [reference_winnow(text, k, window) for text in texts]
    assert collect_fingerprints(spark, texts, Winnowing(k, window)) == expected


def test_locates_shared_passage_of_guaranteed_length(spark):
    winnowing, random = Winnowing(), Random(1)
    passages = [generate_text(n, lang="or")[: winnowing.guarantee] for n in range(100)]
    starts = [random.randrange(200) for _ in range(200)]
    texts = [
        generate_text(n)[:start] + passages[n // 2] + generate_text(-n)
        for n, start in enumerate(starts)
    ]
    passage_fingerprints = [
        {
            (value, pos - start)
            for value, pos in fingerprints
            if 0 <= pos - start < winnowing.window
        }
        for fingerprints, start in zip(
            collect_fingerprints(spark, texts, winnowing), starts
        )
    ]
    assert all(
        left & right
        for left, right in zip(passage_fingerprints[::2], passage_fingerprints[1::2])
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    winnowing = Winnowing()
    candidates = [
        text,
        text[: len(text) * 2 // 3] + generate_text(2, 300),
        generate_text(3, 900),
        None,
    ]
    candidates_df = make_documents_from_texts(spark, candidates).withColumn(
        "own", winnowing.fingerprints("text")
    )
    similarity = likeness(col("own"), winnowing.fingerprints(lit(text)))
    actual = collect_sorted_rows(
        candidates_df.select("doc_id", similarity, likeness(col("own"), col("own")))
    )
    assert [row[1] for row in actual] == pytest.approx([1, 0.5, 0, 0], abs=0.04)
    assert [row[2] for row in actual] == [1] * 4


def test_compare_returns_encoded_fingerprints_and_jaccard_similarity(spark):
    random = Random(2)
    texts = [
        None,
        "",
        *("".join(random.choices("abé😀", k=length)) for length in range(1, 80, 3)),
    ]
    pairs = [(n, text, texts[n // 2]) for n, text in enumerate(texts)]
    pairs_df = spark.createDataFrame(pairs, "n int, text string, other string")
    for n, comparison in pairs_df.select(
        "n", Winnowing(3, 4).compare("text", "other")
    ).collect():
        expected = [reference_winnow(text or "", 3, 4) for text in pairs[n][1:]]
        decoded = (
            decode_fingerprint(entry.fingerprint).tolist() for entry in comparison
        )
        assert [
            [(value % 2**64, pos) for value, pos in fingerprints]
            for fingerprints in decoded
        ] == expected
        left, right = (
            {value for value, _ in fingerprints} for fingerprints in expected
        )
        jaccard = len(left & right) / len(left | right) if left | right else 1
        assert [entry.likeness for entry in comparison] == [1, jaccard]


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    result_df = with_fingerprints(documents_df.withColumn("FINGERPRINTS", lit(1)))
    assert result_df.columns == [
        *documents_df.columns,
        "fingerprints",
    ] and "Exchange" not in get_physical_plan(result_df)
    sizes = [size for (size,) in result_df.select(F.size("fingerprints")).collect()]
    assert [size > 0 for size in sizes] == [bool(row[1]) for row in EDGE_CASE_DOCUMENTS]
    assert max(sizes) == pytest.approx(
        len(EDGE_CASE_DOCUMENTS[8][1]) * 2 / 25, rel=0.02
    )
    assert with_fingerprints(make_documents_from_texts(spark, [])).collect() == []


def test_rejects_invalid_kgram_length():
    with pytest.raises(ValueError):
        Winnowing(k=0)
