"""Tests for the prefix trie against an in-memory reference, using synthetic conversations."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tallymill.llm import id_digests
from tallymill.llm.prefix_trie import build_prefix_trie
from tallymill.llm.tables import CONVERSATIONS
from tallymill.operators import groups
from tests.llm.support import generate_text, with_conflicting_columns, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def hash_ids(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(rows, extra_conv_ids=()):
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn or 0,
            role or "",
            sha256((text or "").encode()).digest(),
        )

    chats = {conv_id: () for conv_id in extra_conv_ids}
    for conv_id, _, role, text in sorted(
        (row for row in rows if row[0] is not None), key=sort_key
    ):
        chats[conv_id] = (*chats.get(conv_id, ()), (role or "", text or ""))
    members = defaultdict(list)
    for conv_id, chat in chats.items():
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(conv_id)
    word_counts = {
        node: len(split_words(node[-1][1])) if node else 0 for node in members
    }
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        yield (
            min(conv_ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum((len(members[other]) - 1) * word_counts[other] for other in subtree),
            word_counts[node],
            hash_ids(conv_id for conv_id in conv_ids if chats[conv_id] == node),
        )


def collect_trie_nodes(spark, rows, extra_conv_ids=()):
    conversations = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS.ddl)
    )
    conv_ids_df = (
        spark.createDataFrame(zip(extra_conv_ids), "conv_id long")
        if extra_conv_ids
        else None
    )
    return collect_sorted_rows(
        build_prefix_trie(conversations, conv_ids_df).with_end_digests()
    )


def test_trie_matches_hand_computed_nodes(spark):
    prompt = ("user", "one two three")
    response = ("assistant", "four five")
    rows = [
        (7, 0, *prompt),
        (7, 1, *response),
        (10, 5, *prompt),
        (10, 6, *response),
        (3, 0, *prompt),
    ]
    rows += [(4, 0, *prompt), (4, 1, "user", "four five")]
    assert collect_trie_nodes(spark, rows) == [
        (3, 0, None, 4, 1, 2, 11, 0, hash_ids([])),
        (3, 1, 3, 4, 2, 2, 11, 3, hash_ids([3])),
        (4, 2, 3, 1, 0, 1, 0, 2, hash_ids([4])),
        (7, 2, 3, 2, 0, 1, 2, 2, sha256(b"7,10").hexdigest()),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_branching_at_every_depth_skew_and_oversized_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "SMALLEST_LIMIT", 20)
    monkeypatch.setattr(groups, "PIECES_PER_PARTITION", 1_000)
    rng, chats = Random(3), [[("user", "a b")] * 32]
    for _ in range(90):
        prefix = rng.choice(chats)[: rng.randrange(33)]
        turns = [("user", "a b"), ("user", "c"), ("assistant", "c")]
        chats.append((prefix + rng.choices(turns, k=rng.randrange(1, 9)))[:32])
    chats += [chats[5]] * 250
    ids = rng.sample(range(-500, 500), len(chats))
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, chat in zip(ids, chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert_same_rows(collect_trie_nodes(spark, rows), reference_trie(rows))


def test_handles_edge_case_rows_and_conversations_without_turns(spark):
    rows = [
        *(
            (1, 0, None, None),
            (2, 0, "", ""),
            (3, 0, "a", "b"),
            (4, 0, "ab", ""),
            (5, 0, "", "ab"),
        ),
        *(
            (6, None, "user", "first"),
            (6, -1, "user", "second"),
            (7, 0, "user", "first"),
        ),
        *(
            (8, 0, "user", "x"),
            (8, 0, "user", "x"),
            (8, 0, "user", "y"),
            (8, 0, "tool", "z"),
        ),
        *(
            (2**63 - 1, 0, "user", generate_text(1, 90_000)),
            (-(2**63), 0, "user", generate_text(1, 90_000)),
        ),
        *((9, 0, "user", f"{generate_text(1, 90_000)}!"), (None, 0, "user", "first")),
    ]
    assert_same_rows(
        collect_trie_nodes(spark, rows, [0, 1, 11, 11]),
        reference_trie(rows, [0, 1, 11]),
    )


def test_empty_table_produces_no_nodes(spark):
    assert collect_trie_nodes(spark, []) == []


def test_digest_across_runs_and_batches_matches_full_list_digest(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(id_digests, "RUN_BITS", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids_df = spark.range(-700, 1_500).selectExpr("id", "pmod(id, 3) = 0 AS key")
    assert collect_sorted_rows(
        id_digests.id_list_digests(ids_df, ["key"], "id", "digest")
    ) == [
        (key, hash_ids(n for n in range(-700, 1_500) if (n % 3 == 0) == key))
        for key in (False, True)
    ]
