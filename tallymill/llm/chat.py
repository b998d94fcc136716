"""Chat formatting: apply the minimum-cost role repair to each conversation, then render it.

Each conversation is normally shuffled once and repaired in a single pass. Long conversations are
split into parts, which exchange only small cost matrices to find the globally optimal repair.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallymill.llm.frames import checkpoint, skew_safe_join, with_group_aggregates
from tallymill.llm.role_repair import (
    OUTSIDE,
    Edit,
    TurnRules,
    compose_steps,
    find_min_cost_path,
)
from tallymill.llm.tasks import as_text, prepare_workers
from tallymill.operators.numbering import with_row_number

_STEP = "array<array<array<double>>>"
_COUNTS = ("n_turns", "merges", "relabels", "insertions")
_RENDERED = pa.struct(
    {
        "text": pa.string(),
        "reply_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        **dict.fromkeys(_COUNTS, pa.int64()),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message template, defaulting to ChatML. ``joiner`` separates merged turns."""

    opener: str = "<|im_start|>{role}\n"
    closer: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: str = r"<\|im_(?:start|end)\|>"

    def defuse(self, text: str) -> str:
        """Escape reserved tokens by inserting a space, to prevent message injection."""
        return re.sub(
            self.reserved, lambda match: f"{match[0][0]} {match[0][1:]}", text
        )


def format_chats(
    conversations: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_000,
    in_parts: bool = False,
) -> DataFrame:
    """Return one row per ``conv_id`` with its rendered ``text``.

    Each row also has ``reply_spans`` (the text written by the closing role, as end-exclusive code
    point offsets), ``n_turns``, and the repair's ``merges``, ``relabels``, ``insertions`` and
    ``cost``. Turns are never dropped, reordered or truncated. Ties between equal-cost repairs are
    broken at the first differing turn, in favour of the role listed earlier in ``rules``.

    ``part_turns`` caps the number of turns repaired at once and does not affect the result. For
    conversations too large for a single value, set ``in_parts`` to get one row per ``part``;
    concatenating their texts in order gives the full conversation.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Roles are trimmed and lowercased,
    and null or unknown roles are relabelled. Null text is treated as empty. Null turn numbers sort
    last, and ties are ordered by role order in ``rules``, then by text. Rows are deduplicated.
    Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("A part must hold at least two turns")
    prepare_workers(conversations.sparkSession)
    role = lower(trim(as_text("role")))
    role_position = array_position(lit(list(rules.following)), role)
    turn_struct = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role_position.alias("place"),
        role.alias("role"),
        as_text("text").alias("text"),
    )
    # Wrap the join key in a struct so that null conv_ids still match.
    turns_df = conversations.select(
        struct("conv_id").alias("chat"), turn_struct.alias("turn")
    )
    long_chats = checkpoint(
        turns_df.groupBy("chat").count().where(col("count") > part_turns), "long-chats"
    )

    short_chats_df = (
        skew_safe_join(turns_df, long_chats.rows, "chat", "left_anti")
        .repartition("chat")
        .groupBy("chat")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .withColumns({"part": lit(0).cast("bigint"), "ends": lit([OUTSIDE, OUTSIDE])})
    )

    def render_batch(turn_lists: pa.Array, boundary_states: pa.Array) -> pa.Array:
        cached_repair, rows = lru_cache(rules.repair), []
        for turns, (start, end) in zip(
            turn_lists.to_pylist(), boundary_states.to_pylist()
        ):
            edits = cached_repair(tuple(turn["role"] for turn in turns), start, end)
            rows.append(
                _render(
                    [t["text"] for t in turns], edits, start, rules.closing, template
                )
            )
        return pa.array(rows, _RENDERED)

    render_udf = arrow_udf(render_batch, from_arrow_type(_RENDERED))

    def render_parts(df: DataFrame) -> DataFrame:
        rendered_df = df.withColumn("rendered", render_udf("turns", "ends"))
        return rendered_df.select("chat.conv_id", "part", "rendered.*")

    chats_df = (
        render_parts(short_chats_df)
        if in_parts
        else render_parts(short_chats_df).drop("part")
    )
    if long_chats.count:
        long_chat_turns_df = skew_safe_join(
            turns_df, long_chats.rows, "chat", "left_semi"
        )
        parts_df = render_parts(
            _split_long_chats(long_chat_turns_df, rules, part_turns)
        )
        chats_df = chats_df.unionByName(
            parts_df if in_parts else _merge_rendered_parts(parts_df)
        )
    edit_costs = zip(
        _COUNTS[1:], (rules.merge_cost, rules.relabel_cost, rules.insert_cost)
    )
    return chats_df.withColumn(
        "cost", sum(col(name) * float(cost) for name, cost in edit_costs)
    )


def _merge_rendered_parts(parts_df: DataFrame) -> DataFrame:
    """Concatenate rendered parts into one row per conversation, adjusting reply span offsets."""
    length = F.length("text")
    offset = F.sum(length).over(Window.partitionBy("conv_id").orderBy("part")) - length

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[name] + col("offset")).alias(name) for name in ("start", "end"))
        )

    sorted_parts = sort_array(collect_list(struct("part", "text", "reply_spans")))
    return (
        parts_df.withColumn("offset", offset)
        .withColumn("reply_spans", transform("reply_spans", shift_span))
        .groupBy("conv_id")
        .agg(
            array_join(sorted_parts["text"], "").alias("text"),
            flatten(sorted_parts["reply_spans"]).alias("reply_spans"),
            *(F.sum(name).alias(name) for name in _COUNTS),
        )
    )


def _split_long_chats(
    turns_df: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split conversations into parts of at most ``part_turns`` turns.

    Returns ``chat``, ``part``, ``turns`` and ``ends`` (the boundary states in the optimal repair).
    """
    numbered_df = with_row_number(turns_df.distinct(), ["chat", "turn"], "number")
    bounds_df = with_group_aggregates(
        numbered_df, "chat", first=F.min("number"), last=F.max("number")
    )
    parts = checkpoint(
        bounds_df.groupBy(
            "chat", floor((bounds_df.number - col("first")) / part_turns).alias("part")
        ).agg(
            sort_array(collect_list("turn")).alias("turns"),
            bool_or(col("number") == col("last")).alias("closes"),
        ),
        "chat-parts",
        last_part=F.max("part"),
    )

    def compute_step_batch(roles: pa.Array, is_last_part: pa.Array) -> pa.Array:
        batch = zip(roles.to_pylist(), is_last_part.to_pylist())
        return pa.array([rules.step(*row).tolist() for row in batch])

    step = arrow_udf(compute_step_batch, _STEP)("turns.role", "closes")
    steps_df = parts.rows.select("chat", "part", step.alias("step"))
    boundaries_df = _resolve_boundary_states(
        steps_df, parts.figures["last_part"], part_turns
    )
    return parts.rows.drop("closes").join(boundaries_df, ["chat", "part"])


def _resolve_boundary_states(
    parts_df: DataFrame, last_part: int, fanout: int
) -> DataFrame:
    """Resolve each part's boundary states (``ends``) top-down over a tree of the given fanout."""
    if last_part == 0:
        return parts_df.select("chat", "part", lit([OUTSIDE, OUTSIDE]).alias("ends"))

    def compose_batch(step_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                compose_steps(np.array(steps)).tolist()
                for steps in step_lists.to_pylist()
            ]
        )

    def resolve_batch(step_lists: pa.Array, boundary_states: pa.Array) -> pa.Array:
        batch = zip(step_lists.to_pylist(), boundary_states.to_pylist())
        return pa.array(
            [
                list(pairwise(find_min_cost_path(np.array(steps), *states)))
                for steps, states in batch
            ]
        )

    sorted_steps = sort_array(collect_list(struct("part", "step")))["step"].alias(
        "steps"
    )
    grouped_df = parts_df.groupBy("chat", floor(col("part") / fanout).alias("run")).agg(
        sorted_steps
    )
    parents_df = checkpoint(
        grouped_df.withColumnRenamed("run", "part"), "chat-runs"
    ).rows
    step = arrow_udf(compose_batch, _STEP)("steps")
    parent_states_df = _resolve_boundary_states(
        parents_df.withColumn("step", step), last_part // fanout, fanout
    )
    child_states = arrow_udf(resolve_batch, "array<array<int>>")("steps", "ends")
    return (
        parents_df.join(parent_states_df, ["chat", "part"])
        .select("chat", "part", posexplode(child_states).alias("place", "ends"))
        .select("chat", (col("part") * fanout + col("place")).alias("part"), "ends")
    )


def _render(
    texts: Sequence[str],
    repair: Sequence[tuple[str | None, Edit]],
    start_state: int,
    reply_role: str,
    template: ChatTemplate,
) -> dict:
    rendered = ""
    spans = []
    in_message = start_state != OUTSIDE
    for text, (role, edit) in zip([*map(template.defuse, texts), ""], repair):
        if edit.merged:
            rendered += template.joiner
        else:
            rendered += template.closer if in_message else ""
            for inserted_role in edit.inserted:
                rendered += template.opener.format(role=inserted_role) + template.closer
            rendered += template.opener.format(role=role) if role else ""
        if role == reply_role and text:
            spans.append({"start": len(rendered), "end": len(rendered) + len(text)})
        rendered += text
        in_message = True
    edits = [edit for _, edit in repair]
    return {
        "text": rendered,
        "reply_spans": spans,
        "n_turns": len(texts),
        "merges": sum(edit.merged for edit in edits),
        "relabels": sum(edit.relabelled for edit in edits),
        "insertions": sum(len(edit.inserted) for edit in edits),
    }
