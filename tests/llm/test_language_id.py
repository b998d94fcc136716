"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
import regex

from tallymill.llm import language_id
from tallymill.llm.language_id import (
    calibrate_margin,
    identify_language,
    train_dictionaries,
)
from tallymill.llm.queries import language_report
from tallymill.llm.tables import DOCUMENTS
from tallymill.sources.inputs import read_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def examples(spark):
    return make_documents_df(
        spark,
        [
            (n, generate_text(n, 100, lang), lang)
            for lang in SYLLABLES
            for n in range(30)
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def get_language_predictions(spark, texts, dictionaries):
    predictions_df = identify_language(
        make_documents_from_texts(spark, texts), dictionaries
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "lang_pred", "score", "accepted"
        )
    ]


def test_identifies_held_out_sample_documents(spark):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_table("documents").to_pylist()
    }
    report = language_report(spark, sample_dir("sf0.01")).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in report)
    assert len(report) == len(true_langs) and all(0 <= row.score <= 1 for row in report)
    is_correct = [
        row.accepted and row.lang_pred == true_langs[row.doc_id]
        for row in report
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_rejects_unseen_language(spark):
    documents = read_table(spark, sample_dir("sf0.01"), DOCUMENTS)
    all_dictionaries = train_dictionaries(documents.filter("doc_id % 2 = 0"))
    for unseen_lang in all_dictionaries:
        known_dictionaries = {
            lang: content
            for lang, content in all_dictionaries.items()
            if lang != unseen_lang
        }
        margin = calibrate_margin(
            documents.filter(documents.lang != unseen_lang), known_dictionaries
        )
        predictions_df = identify_language(
            documents, known_dictionaries, margin
        ).selectExpr("*", "int(accepted) taken")
        acceptance_rates = dict(
            predictions_df.groupBy(predictions_df.lang == unseen_lang)
            .avg("taken")
            .collect()
        )
        assert acceptance_rates[True] < 0.1 and acceptance_rates[False] > 0.98, (
            unseen_lang,
            margin,
            acceptance_rates,
        )


def test_predictions_match_reference_compression(spark, dictionaries):
    def reference_prediction(text):
        letters = " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""]).encode()
        chunks = [
            letters[n : n + 512].ljust(512, b"\0") for n in range(0, len(letters), 512)
        ]
        (best_size, lang), (second_size, _), _ = sorted(
            (
                sum(len(language_id._compressor(content)(chunk)) for chunk in chunks),
                lang,
            )
            for lang, content in dictionaries.items()
        )
        return (
            lang,
            (second_size - best_size) / second_size,
            100 * (second_size - best_size) >= second_size,
        )

    texts = [
        f"{generate_text(n, n, 'ka')} 7! {generate_text(n, 90 - n, 'or')}"
        for n in range(90)
    ]
    assert get_language_predictions(spark, texts, dictionaries) == list(
        map(reference_prediction, texts)
    )


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    texts = [
        generate_text(99, 20, "жи").upper(),
        generate_text(99, 3_000, "or") + generate_text(99, 9_000, "ka"),
    ]
    assert [
        (lang, accepted)
        for lang, _, accepted in get_language_predictions(spark, texts, dictionaries)
    ] == [
        ("жи", True),
        ("ka", True),
    ]


def test_rejects_low_margin_predictions(spark, dictionaries):
    identical_dictionaries = {"one": dictionaries["ka"], "another": dictionaries["ka"]}
    assert get_language_predictions(
        spark, [generate_text(99)], identical_dictionaries
    ) == [("another", 0, False)]
    unknown_script = "".join(chr(0x4E00 + n * n % 5_000) for n in range(2_000))
    ((_, score, accepted),) = get_language_predictions(
        spark, [unknown_script], dictionaries
    )
    assert score < 0.01 and not accepted


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    texts = [None, "", " 12 + 3 😀", "\N{COMBINING ACUTE ACCENT}"]
    assert (
        get_language_predictions(spark, texts, dictionaries) == [("und", 0, False)] * 4
    )
    assert get_language_predictions(spark, ["x"], dictionaries)[0][0] in SYLLABLES


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    predictions = get_language_predictions(
        spark,
        [generate_text(99), generate_text(99, lang="жи")],
        {"ka": dictionaries["ka"]},
    )
    assert [(lang, accepted) for lang, _, accepted in predictions] == [
        ("ka", True),
        ("ka", False),
    ]
    assert train_dictionaries(make_documents_from_texts(spark, [])) == {}
    assert get_language_predictions(spark, [generate_text(99)], {}) == [
        ("und", 0, False)
    ]
    assert get_language_predictions(spark, [], dictionaries) == []


def test_training_respects_limits_and_is_independent_of_partitioning(examples):
    small_dictionaries = train_dictionaries(
        examples, sample_size=3, dictionary_bytes=500
    )
    assert set(small_dictionaries) == set(SYLLABLES) and all(
        450 < len(content) <= 500 for content in small_dictionaries.values()
    )
    assert (
        train_dictionaries(examples.repartition(5), sample_size=3, dictionary_bytes=500)
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(examples, most_languages=2)


def test_trains_and_predicts_on_edge_case_rows(spark):
    documents = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    predictions_df = identify_language(documents, train_dictionaries(documents))
    expected = ["und"] * 3 + ["ka"] * 4 + ["und", "ka"]
    assert [row.lang_pred for row in predictions_df.drop("text").collect()][
        :9
    ] == expected


def test_margin_is_exact_quantile_over_distinct_examples(spark, dictionaries):
    rows = [
        (n, generate_text(n, 10 + n % 20, lang), lang)
        for lang in SYLLABLES
        for n in range(500)
    ]
    # Add two dictionaries that partially cover every language so the runner-up's margin varies.
    for name, size in (("little", 300), ("more", 900)):
        dictionaries = dictionaries | {
            name: b"".join(dictionaries[lang][-size:] for lang in SYLLABLES)
        }
    compressors = list(map(language_id._compressor, dictionaries.values()))

    def get_compressed_sizes(text):
        letters = " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""]).encode()
        chunks = [
            letters[n : n + 512].ljust(512, b"\0") for n in range(0, len(letters), 512)
        ]
        return sorted(
            sum(len(compress(chunk)) for chunk in chunks) for compress in compressors
        )

    first, second, third = np.array(
        [get_compressed_sizes(text) for _, text, _ in rows]
    ).T[:3]
    expected = min(
        np.quantile(1 - second / third, 0.95), np.median(1 - first / second) / 4
    )
    assert expected > language_id.MIN_MARGIN
    examples = make_documents_df(
        spark, rows + rows[:1] * 400 + [(1, "12", "ka"), (2, generate_text(2), None)]
    )
    assert calibrate_margin(examples, dictionaries) == pytest.approx(
        expected, rel=1e-12
    )


def test_dictionaries_keep_words_with_highest_document_frequency(spark):
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{n:04}") for n in range(3_000)
    ]
    texts = [*words, *(f"{word} {word}" for word in words[::30]), *[words[1]] * 9]
    examples = make_documents_df(
        spark, [(n, text, "ka") for n, text in enumerate(texts)]
    )
    assert sorted(train_dictionaries(examples)["ka"].decode().split()) == words
    small_dictionaries = train_dictionaries(examples, dictionary_bytes=501)
    assert sorted(small_dictionaries["ka"].decode().split()) == words[::30]
