"""Tests for the trigram model and its compact integer encodings.

Scores are checked against a count-based reference model. The texts are synthetic.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import language_model, ngram_trie
from tallymill.llm.elias_fano import EliasFano, PackedInts
from tallymill.llm.language_model import LanguageModel
from tallymill.llm.ngram_trie import QUANTIZATION_STEP
from tallymill.llm.queries import likelihood_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents_from_texts,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

END_TOKEN = ""


class ReferenceModel:
    """Reference trigram model that computes unquantized probabilities from in-memory counts."""

    def __init__(self, texts, bigram_prior=1_000, trigram_prior=100):
        self.priors = bigram_prior, trigram_prior
        self.words = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.words.total() + len(self.words) + 1
        self.seen, self.contexts = Counter(), Counter()
        for text in texts:
            for history, token in self.events(text):
                for context in self.contexts_of(history):
                    self.seen[context, token] += 1
                    self.contexts[context] += 1

    def tokens(self, text):
        return [*split_words(text, lower=True), END_TOKEN]

    def events(self, text):
        tokens = [END_TOKEN, *self.tokens(text)]
        return [(tokens[max(n - 2, 0) : n], tokens[n]) for n in range(1, len(tokens))]

    def contexts_of(self, history):
        return [tuple(history[-n:]) for n in range(1, len(history) + 1)]

    def probability(self, history, token):
        prob = (self.words[token] + 1) / self.total
        for context, prior in zip(self.contexts_of(history), self.priors):
            smoothed_count = self.seen[context, token] + prior * prob
            prob = smoothed_count / (self.contexts[context] + prior)
        return prob

    def assert_scored(self, row, text):
        tokens = self.tokens(text)
        base_score = sum(
            log10((self.words[token] + 1) / self.total) for token in tokens
        )
        score = sum(log10(self.probability(*event)) for event in self.events(text))
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in self.words for t in tokens),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=QUANTIZATION_STEP * len(tokens))


def generate_markov_texts(seed, count):
    """Yield texts from a second-order Markov chain, with a few words that occur only once."""
    rng = Random(seed)
    for _ in range(count):
        word_ids = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(40)):
            follows_pattern = rng.random() < 0.9
            word_ids.append(
                sum(word_ids[-2:]) % 30 if follows_pattern else rng.randrange(2_000)
            )
        yield " ".join(f"W{word_id}" for word_id in word_ids)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values.sort()
    sequence = EliasFano(*EliasFano.encode(np.array(values)))
    assert sequence[np.arange(len(sequence))].tolist() == values
    targets = [*values, *extra_targets, *(value + 1 for value in values)]
    indices, is_equal = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_encoded_sequences_stay_within_size_bounds():
    assert (
        sum(map(len, EliasFano.encode(np.arange(8_000) * 64)))
        <= 8_000 * (2 + 6) // 8 + 40
    )
    signed = np.arange(-500, 500)
    buffer = PackedInts.encode(signed)
    assert len(buffer) <= 1_000 * 10 // 8 + 40
    assert PackedInts(buffer)[np.arange(1_000)].tolist() == signed.tolist()


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(list(generate_markov_texts(1, 300)), 5, 2)
    for history in (
        [END_TOKEN],
        [END_TOKEN, "w1"],
        ["w1", "w2"],
        ["new", "w3"],
        ["w3", "new"],
    ):
        probs = [
            reference.probability(history, token)
            for token in [*reference.words, "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_saved_sharded_model_matches_reference(spark, out):
    train_texts = list(generate_markov_texts(1, 1_000))
    held_out = list(generate_markov_texts(2, 100))
    LanguageModel.train(
        make_documents_from_texts(spark, train_texts),
        str(out),
        5,
        2,
        tokens_per_shard=500,
    )
    texts = [
        *held_out,
        *(" ".join(text.split()[::-1]) for text in held_out),
        *train_texts[:50],
        "",
    ]
    scored = (
        LanguageModel(spark, str(out))
        .score(make_documents_from_texts(spark, texts))
        .sort("doc_id")
        .collect()
    )
    reference = ReferenceModel(train_texts, 5, 2)
    for row, text in zip(scored, texts, strict=True):
        reference.assert_scored(row, text)

    forward_score, reversed_score = (
        sum(row.score for row in rows) for rows in (scored[:100], scored[100:200])
    )
    assert (
        reversed_score
        < sum(row.base_score for row in scored[:100])
        < 1.3 * forward_score
    )
    num_shards = json.loads((out / "model.json").read_text())["settings"]["shards"]
    assert len(list(out.glob("shards/*.arrow"))) == num_shards > 40
    assert not list(out.glob("drafts*"))


@pytest.mark.usefixtures("as_if_large")
def test_scores_are_independent_of_lexicon_size(spark, monkeypatch):
    train_texts = [
        *generate_markov_texts(1, 300),
        *["red green blue"] * 9,
        "said just once",
    ]
    phrases = ["red green blue", "blue green red", "said just once", "once just said"]
    texts = [*phrases, "red new blue", *train_texts[:30], *generate_markov_texts(2, 30)]
    reference = ReferenceModel(train_texts, 5, 2)
    scores = []
    for max_symbols in (1, 40, language_model.MOST_SYMBOLS):
        monkeypatch.setattr(language_model, "MOST_SYMBOLS", max_symbols)
        model = LanguageModel.train(
            make_documents_from_texts(spark, train_texts),
            None,
            5,
            2,
            tokens_per_shard=1_000,
        )
        scored = (
            model.score(make_documents_from_texts(spark, texts))
            .sort("doc_id")
            .collect()
        )
        assert (
            scored[0].score > scored[1].score + 5
            and scored[2].score > scored[3].score + 5
        )
        for row, text in zip(scored, texts, strict=True):
            reference.assert_scored(row, text)
        scores.append([row.score for row in scored])
        assert scores[-1] == pytest.approx(scores[0], abs=1e-9)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_bigram_splitting_and_indirect_routing_preserve_scores(
    spark, tmp_path, monkeypatch
):
    train_texts = [
        *generate_markov_texts(1, 100),
        *(f"w{n % 2_500} hot pair" for n in range(3_000)),
    ]
    texts = [
        *train_texts[90:130],
        *(f"new{n} hot pair" for n in range(20)),
        "",
        "pair hot hot",
    ]

    def train_and_score(name, tokens_per_shard):
        model_dir = str(tmp_path / name)
        model = LanguageModel.train(
            make_documents_from_texts(spark, train_texts),
            model_dir,
            5,
            2,
            tokens_per_shard,
        )
        return (
            model.score(make_documents_from_texts(spark, texts))
            .sort("doc_id")
            .collect()
        )

    few_shard_rows = train_and_score("few", 10**6)
    monkeypatch.setattr(language_model, "MOST_DIRECT_SHARDS", 4)
    many_shard_rows = train_and_score("many", 600)
    assert_same_rows(many_shard_rows, few_shard_rows)
    reference = ReferenceModel(train_texts, 5, 2)
    for row, text in zip(many_shard_rows, texts, strict=True):
        reference.assert_scored(row, text)
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("many/shards/*.arrow")]
    assert max(shard_sizes) < 3 * sum(shard_sizes) / len(shard_sizes)


def test_incremental_count_merge_keeps_rare_words_distinct(monkeypatch):
    monkeypatch.setattr("tallymill.llm.parcels._BUNDLE_BYTES", 1)
    empty = np.empty(0, np.int64)
    lexicon = ngram_trie.Lexicon(
        empty, empty, ngram_trie.Settings(0, 0, 5, 2, shards=1)
    )
    texts = list(generate_markov_texts(1, 60))

    def count_and_merge(text_batches):
        batches = (pa.record_batch({"text": text_batch}) for text_batch in text_batches)
        partial_counts = language_model._count_trigrams(batches, lexicon)
        return [
            array.tolist()
            for array in language_model._merge_counts(partial_counts, lexicon)
        ]

    reference = ReferenceModel(texts)
    ngram_counts = Counter(
        (*history, token) for text in texts for history, token in reference.events(text)
    )
    assert count_and_merge([text] for text in texts) == count_and_merge([texts])
    assert sorted(count_and_merge([texts])[1]) == sorted(ngram_counts.values())


@pytest.mark.parametrize("largest", [2**21 - 1, 2**21, 2**31])
def test_trigrams_with_large_symbol_ids_stay_distinct_and_sorted(largest):
    trigrams = np.random.default_rng(1).choice([0, 2, largest - 1, largest], (3, 500))
    distinct, inverse_indices = ngram_trie.distinct_trigrams(trigrams)
    assert list(zip(*distinct)) == sorted(set(zip(*trigrams)))
    assert (distinct[:, inverse_indices] == trigrams).all()


def test_rejects_incompatible_model_format(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"settings": {}}')
    with pytest.raises(ValueError, match="another format"):
        LanguageModel(spark, str(tmp_path))


def test_trains_on_and_scores_each_edge_case_row(spark):
    documents = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    scored = LanguageModel.train(documents).score(documents).collect()
    reference = ReferenceModel([row[1] for row in EDGE_CASE_DOCUMENTS])

    def unnormalized_base_score(text):
        return sum(
            log10(reference.words[token] + 1) for token in reference.tokens(text)
        )

    input_rows = sorted(
        EDGE_CASE_DOCUMENTS,
        key=lambda row: (
            row[0] or 0,
            len(split_words(row[1])),
            unnormalized_base_score(row[1]),
        ),
    )
    scored.sort(key=lambda row: (row.doc_id or 0, row.n_tokens, row.base_score))
    for row, (doc_id, text, *_) in zip(scored, input_rows, strict=True):
        assert row.doc_id == doc_id
        reference.assert_scored(row, text)


def test_empty_tables(spark, out):
    model = LanguageModel.train(make_documents_from_texts(spark, []))
    assert model.score(make_documents_from_texts(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(make_documents_from_texts(spark, ["a b"]))
    ) == [(0, 3, 0, 0, 0)]
    with pytest.raises(FileNotFoundError, match="no finished model"):
        LanguageModel(spark, str(out))


def test_report_excludes_held_out_documents_from_training(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table("documents", "sf0.001").to_pylist()
    }
    held_out = {doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    report = likelihood_report(spark, sample_dir("sf0.001")).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.words.total(),
        )
        reference.assert_scored(row, texts[row.doc_id])
