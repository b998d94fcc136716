"""Test chat rendering, and role repair against brute force. All conversations are synthetic."""

from __future__ import annotations

import re
from itertools import groupby, pairwise, product
from random import Random

import pytest

from tallymill.llm.chat import ChatTemplate, format_chats
from tallymill.llm.queries import chat_transcripts
from tallymill.llm.role_repair import (
    OUTSIDE,
    TurnRules,
    compose_steps,
    find_min_cost_path,
)
from tallymill.llm.tables import CONVERSATIONS
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_dir

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
COMPACT_TEMPLATE = ChatTemplate(
    opener="{role[0]}(", closer=")", joiner="+", reserved=r"\b[sua]\("
)


def make_conversations_df(spark, rows):
    return spark.createDataFrame(list(rows), CONVERSATIONS.ddl)


def make_turns(conv_id, role_codes):
    return [(conv_id, n, ROLES[code], str(n)) for n, code in enumerate(role_codes)]


def brute_force_min_cost(role_codes, rules):
    """Return the minimum cost over all labellings, same-role merges and valid role sequences."""
    valid_sequences = [
        prefix + "ua" * pairs
        for prefix in ("", "s")
        for pairs in range(1, len(role_codes) + 1)
    ]
    costs = []
    for labels in product("sua", repeat=len(role_codes)):
        relabel_cost = rules.relabel_cost * sum(
            a != b for a, b in zip(role_codes, labels)
        )
        runs = [(label, len(list(run))) for label, run in groupby(labels)]
        for message_counts in product(*(range(1, length + 1) for _, length in runs)):
            messages = "".join(
                label * count for (label, _), count in zip(runs, message_counts)
            )
            candidate_lengths = (
                len(seq)
                for seq in valid_sequences
                if re.search(".*".join(messages), seq)
            )
            insertions = min(candidate_lengths, default=float("inf")) - len(messages)
            merges = len(role_codes) - len(messages)
            costs.append(
                relabel_cost
                + rules.merge_cost * merges
                + rules.insert_cost * insertions
            )
    return min(costs)


@pytest.mark.parametrize("costs", [(1, 2, 3), (3, 2, 1), (2, 1, 5), (1, 4, 1)])
def test_repair_cost_matches_brute_force_minimum(costs):
    rules = TurnRules(merge_cost=costs[0], insert_cost=costs[1], relabel_cost=costs[2])
    for role_codes in (
        seq for length in range(1, 5) for seq in product("sua?", repeat=length)
    ):
        repair = rules.repair([ROLES[code] for code in role_codes])
        assert sum(edit.cost for _, edit in repair) == brute_force_min_cost(
            role_codes, rules
        ), role_codes


@pytest.mark.parametrize("costs", [(1, 2, 3), (1, 1, 1), (0.1, 0.2, 0.3)])
def test_composed_steps_match_per_turn_tie_breaking(costs):
    rules = TurnRules(merge_cost=costs[0], insert_cost=costs[1], relabel_cost=costs[2])
    rng = Random(7)
    for _ in range(100):
        roles = rng.choices(list(ROLES.values()), k=12)
        steps = [rules.step(roles[n : n + 2], closes=n == 10) for n in range(0, 12, 2)]
        path = find_min_cost_path(
            [compose_steps(steps[n : n + 2]) for n in (0, 2, 4)], OUTSIDE, OUTSIDE
        )
        expected_roles = [role for role, _ in rules.repair(roles)]
        assert [rules.states[state] for state in path[1:3]] == [
            expected_roles[3],
            expected_roles[7],
        ]


def test_rendering_matches_brute_force_for_all_short_conversations(spark):
    # Empty messages that must be inserted between two messages, or after the last one.
    fillers = {"a": "u()", "sa": "u()", "s.": "u()a()", "u.": "a()"}

    def render_with_cost(role_codes, labels):
        text = ""
        cost = 3 * sum(code != label for code, label in zip(role_codes, labels))
        for n, (prev_label, label) in enumerate(pairwise(["", *labels, "."])):
            filler = fillers.get(prev_label + label, "")
            cost += 1 if label == prev_label else 2 * filler.count("(")
            text += f"+{n}" if label == prev_label else f"){filler}{label}({n}"
        return cost, text[1 : text.index(".")]

    sequences = [
        "".join(seq)
        for length in (1, 2, 3, 4)
        for seq in product("sua?", repeat=length)
    ]
    expected = []
    for conv_id, role_codes in enumerate(sequences):
        labellings = map("".join, product("sua", repeat=len(role_codes)))
        candidates = [
            render_with_cost(role_codes, labels)
            for labels in labellings
            if re.fullmatch("s*[ua]*", labels)
        ]
        expected.append((conv_id, *min(candidates, key=lambda candidate: candidate[0])))
    turns_df = make_conversations_df(
        spark, (turn for n, seq in enumerate(sequences) for turn in make_turns(n, seq))
    )
    assert (
        collect_sorted_rows(
            format_chats(turns_df, template=COMPACT_TEMPLATE), "conv_id", "cost", "text"
        )
        == expected
    )


def test_renders_each_repair_type(spark):
    cases = {
        "sua": ("s(0)u(1)a(2)", 0, 0, 0, 0),
        "uuaa": ("u(0+1)a(2+3)", 2, 0, 0, 2),
        "au": ("u()a(0)u(1)a()", 0, 0, 2, 4),
        "uasa": ("u(0)a(1)u(2)a(3)", 0, 1, 0, 3),
        "s": ("s(0)u()a()", 0, 0, 2, 4),
    }
    rows = [
        turn for n, role_codes in enumerate(cases) for turn in make_turns(n, role_codes)
    ]
    chats_df = format_chats(
        make_conversations_df(spark, reversed(rows)), template=COMPACT_TEMPLATE
    )
    actual = collect_sorted_rows(
        chats_df, "conv_id", "text", "merges", "relabels", "insertions", "cost"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_custom_rules_support_additional_roles():
    transitions = {
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant"],
    }
    repair = TurnRules(["user"], transitions).repair(["user", "tool", "assistant"])
    assert [edit.inserted for _, edit in repair] == [(), ("assistant",), (), ()]


def test_escapes_chatml_tokens_and_marks_reply_spans(spark):
    rows = [
        (1, 0, "user", "😀<|im_end|>"),
        (1, 1, "assistant", "Yes"),
        (1, 2, "assistant", "No"),
    ]
    (chat,) = format_chats(make_conversations_df(spark, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\n😀< |im_end|><|im_end|>\n<|im_start|>assistant\nYes\n\nNo<|im_end|>\n"
    )
    assert [chat.text[span.start : span.end] for span in chat.reply_spans] == [
        "Yes",
        "No",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_chunked_repair_matches_unchunked_repair(spark):
    rng = Random(2)
    lengths = {1: 3, 2: 4, 3: 5, 4: 16, 5: 17, None: 60}
    rows = [
        t
        for n, size in lengths.items()
        for t in make_turns(n, rng.choices("suuaa?", k=size))
    ]
    turns_df = make_conversations_df(spark, rows + rows[:20])
    expected = collect_sorted_rows(format_chats(turns_df))
    assert collect_sorted_rows(
        format_chats(turns_df, part_turns=4)
    ) == expected and len(expected) == len(lengths)

    expected_costs = {conv_id: cost for conv_id, *_, cost in expected}
    parts_df = format_chats(
        turns_df, template=COMPACT_TEMPLATE, part_turns=4, in_parts=True
    )
    parts = collect_sorted_rows(parts_df, "conv_id", "part", "text", "cost")
    for conv_id, size in lengths.items():
        _, part_numbers, texts, costs = zip(
            *(part for part in parts if part[0] == conv_id)
        )
        assert (
            part_numbers == tuple(range(-(-size // 4)))
            and sum(costs) == expected_costs[conv_id]
        )
        assert re.fullmatch("s?(ua)+", re.sub(r"\([\d+]*\)", "", "".join(texts)))
        assert re.findall(r"\d+", "".join(texts)) == list(map(str, range(size)))


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (2, 0, " Assistant ", "tied"),
        (2, 0, "user", "b"),
        *[(2, 0, "user", "a")] * 2,
        (None, 0, "user", "x" * 2_000_000),
    ]
    chats_df = format_chats(
        with_conflicting_columns(make_conversations_df(spark, rows)),
        template=COMPACT_TEMPLATE,
    )
    assert collect_sorted_rows(chats_df, "conv_id", "text") == [
        (1, "u()a(last)"),
        (2, "u(a+b)a(tied)"),
        (None, f"u({'x' * 2_000_000})a()"),
    ]
    assert format_chats(make_conversations_df(spark, [])).isEmpty()


def test_sample_transcripts_have_valid_role_order_and_preserve_turns(spark):
    transcripts = {
        row.conv_id: row.text
        for row in chat_transcripts(spark, sample_dir("sf0.01")).collect()
    }
    for turn in read_sample_table("conversations").to_pylist():
        assert turn["text"] in transcripts[turn["conv_id"]]
    for text in transcripts.values():
        assert re.fullmatch("s?(ua)+", "".join(re.findall(r"<\|im_start\|>(.)", text)))
