"""Test the backtracking BPE encoder against the tokenizers library. Edge cases are synthetic."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import product
from random import Random
from struct import pack

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.bpe import BytePairCodec, Vocabulary
from tallymill.llm.queries import default_tokenizer, token_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_dir

TEXT_FRAGMENTS = (
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\u00a0",
    "\u2028",
    "<|endoftext|>",
    "<|",
)
TEXT_FRAGMENTS += (
    "a",
    "the",
    "ing",
    "é",
    "한",
    "😀",
    "0",
    "00",
    "½",
    "-",
    "=",
    ".",
    "\0",
    "\u0301",
)
# A letter and a digit added in Unicode 17.
TEXT_FRAGMENTS += ("\ua7ce", "\U00011de0")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_tokenizer())


def assert_same_token_ids(vocabulary, reference_tokenizer, *texts):
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def packed(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return pack(f"<{len(ids)}I", *ids)


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25).map(
        "".join
    )
)
def test_encode_matches_reference_on_arbitrary_text(vocabulary, library, text):
    assert_same_token_ids(vocabulary, library, text)


def test_encode_matches_reference_when_backtracking_is_required(vocabulary, library):
    rng = Random(1)
    text = library.decode([rng.randrange(50_257) for _ in range(50_000)])
    letters = "".join(filter(str.isalpha, text))
    assert_same_token_ids(vocabulary, library, text, "", text.replace(" ", ""), letters)


def test_pretokenization_matches_reference_for_all_assigned_characters(
    vocabulary, library
):
    # A contraction stays intact only after a letter, a digit or whitespace.
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    chunks = (
        assigned_chars[start : start + 50]
        for start in range(0, len(assigned_chars), 50)
    )
    assert_same_token_ids(
        vocabulary, library, *("'s".join([*chunk, "1"]) for chunk in chunks)
    )


@pytest.mark.parametrize("unit", ["a", "-", " ", "\n", "0", "ab", "é", "a \n "])
def test_encode_matches_reference_on_long_repeated_sequences(vocabulary, library, unit):
    assert_same_token_ids(vocabulary, library, unit * 100_001)


def test_encode_never_emits_tokens_unreachable_by_merges(tmp_path):
    with open(default_tokenizer(), encoding="utf-8") as tokenizer_file:
        config = json.load(tokenizer_file) | {"added_tokens": []}
    config["model"]["vocab"] = {
        token: n for n, token in enumerate("abc bc ab aa aab a b c".split())
    }
    config["model"]["merges"] = ["b c", "a b", "a a", "ab c", "a ab"]
    (tmp_path / "small.json").write_text(json.dumps(config))
    small_vocab = Vocabulary(str(tmp_path / "small.json"))
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    assert_same_token_ids(
        small_vocab, reference_tokenizer, *map("".join, product("abc", repeat=7))
    )
    with pytest.raises(ValueError, match="lacks a byte"):
        small_vocab.encode(pa.array(["d"]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_report_matches_reference_hashes_and_encodes_once(spark, library):
    report_df = token_report(spark, sample_dir("sf0.001"))
    expected = []
    for row in read_sample_table("documents", "sf0.001").to_pylist():
        id_bytes, text_bytes = packed(library, row["text"]), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(id_bytes) // 4,
                *(sha256(x).hexdigest() for x in (id_bytes, text_bytes)),
            )
        )
    assert get_physical_plan(report_df).count(
        "convert_pieces"
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
    assert collect_sorted_rows(report_df) == sorted(expected)


def test_round_trips_edge_case_documents(spark):
    codec = BytePairCodec(spark, default_tokenizer())
    for rows in (EDGE_CASE_DOCUMENTS, []):
        documents_df = with_conflicting_columns(make_documents_df(spark, rows))
        decoded = documents_df.select(codec.decode(codec.encode("text"))).collect()
        assert [text for (text,) in decoded] == [row[1] or "" for row in rows]


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark, library):
    rng = Random(2)
    id_sequences = [
        [rng.randrange(400) for _ in range(8)] + [50_256] for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        zip([*id_sequences, [64, None, -1, 50_257, 10**6, 65], None]), "ids array<int>"
    )
    decoded = ids_df.select(
        BytePairCodec(spark, default_tokenizer()).decode("ids")
    ).collect()
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert [text for (text,) in decoded] == [*expected, "ab", ""]
