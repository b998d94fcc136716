"""Minimum-cost repair of chat role sequences using dynamic programming.

Each automaton state is the role of the current message. Each turn is a step made of two matrices:
the state transition costs and their tie-breaking ranks. Consecutive turns compose into a step of
the same form, so the same search works on the turns of a conversation or on the chunks of a very
long one, and finds the same repair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

# The initial and final state: before the first message and after the conversation ends.
OUTSIDE = 0
# Costs are scaled to whole numbers so that their sums do not depend on the order of addition.
_UNITS_PER_COST = 10_000


class Edit(NamedTuple):
    """A turn's repair: empty messages inserted before it and whether it is merged or relabelled."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


@dataclass(frozen=True, eq=False)
class TurnRules:
    """The allowed opening roles, role transitions and closing role of a chat, with repair costs."""

    opening: Sequence[str] = ("system", "user")
    following: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ["user"],
            "user": ["assistant"],
            "assistant": ["user"],
        }
    )
    closing: str = "assistant"
    merge_cost: float = 1
    insert_cost: float = 2
    relabel_cost: float = 3

    @cached_property
    def states(self) -> tuple[str | None, ...]:
        """The role of each state."""
        return (None, *self.following)

    def repair(
        self, roles: Sequence[str | None], start: int = OUTSIDE, end: int = OUTSIDE
    ) -> list[tuple[str | None, Edit]]:
        """Return each turn's repaired role and edit.

        If ``end`` is ``OUTSIDE``, a closing entry with role ``None`` is appended.
        """
        tables = self._tables(roles, closes=end == OUTSIDE)
        path = find_min_cost_path([step for step, _ in tables], start, end)
        transitions = zip(tables, path, path[1:])
        return [
            (self.states[dst], edits[src][dst]) for (_, edits), src, dst in transitions
        ]

    def step(self, roles: Sequence[str | None], closes: bool) -> np.ndarray:
        """Compose a sequence of turns into a single step."""
        return compose_steps([step for step, _ in self._tables(roles, closes)])

    def _tables(
        self, roles: Sequence[str | None], closes: bool
    ) -> list[tuple[np.ndarray, list]]:
        *role_tables, closing_table = self._all_tables
        indices = (
            self.states.index(role) if role in self.following else OUTSIDE
            for role in roles
        )
        return [role_tables[index] for index in indices] + [closing_table] * closes

    @cached_property
    def _all_tables(self) -> list[tuple[np.ndarray, list]]:
        """Transition and edit tables for an unknown role, each known role and the closing step."""
        states = self.states
        tables = [
            [[self._edit(a, b, role) for b in states] for a in states]
            for role in states
        ]
        tables.append(
            [[self._close(a), *[Edit(inf)] * len(self.following)] for a in states]
        )
        return [(_build_transition_matrix(edits), edits) for edits in tables]

    def _edit(
        self, from_role: str | None, to_role: str | None, role: str | None
    ) -> Edit:
        relabel_cost = self.relabel_cost * (to_role != role)
        candidates = [Edit(inf)]
        if to_role and to_role == from_role:
            candidates.append(
                Edit(self.merge_cost + relabel_cost, (), True, to_role != role)
            )
        if path := self._route(from_role, to_role):
            cost = self.insert_cost * (len(path) - 1) + relabel_cost
            candidates.append(Edit(cost, path[:-1], False, to_role != role))
        return min(candidates)

    def _close(self, from_role: str | None) -> Edit:
        path = () if from_role == self.closing else self._route(from_role, self.closing)
        return Edit(inf) if path is None else Edit(self.insert_cost * len(path), path)

    def _route(
        self, from_role: str | None, to_role: str | None
    ) -> tuple[str, ...] | None:
        """Find the shortest valid role sequence after ``from_role`` that ends in ``to_role``."""
        paths = [
            (role,)
            for role in (self.following[from_role] if from_role else self.opening)
        ]
        for path in paths:
            if path[-1] == to_role:
                return path
            paths += [
                (*path, role) for role in self.following[path[-1]] if role not in path
            ]
        return None


def compose_steps(steps: Sequence[np.ndarray]) -> np.ndarray:
    """Compose consecutive steps into a single step that yields exactly the same repair."""
    states = range(steps[0].shape[1])
    costs = np.zeros((len(states), len(states)))
    path_ranks = [[[]] * len(states) for _ in states]
    for end in states:
        costs_to_go = _costs_to_go(steps, end)
        costs[:, end] = costs_to_go[0]
        for start in np.flatnonzero(costs_to_go[0] < inf):
            edges = pairwise(_trace_path(steps, costs_to_go, start))
            path_ranks[start][end] = [
                ranks[edge] for (_, ranks), edge in zip(steps, edges)
            ]
    return np.array(
        [costs, [[sorted(row).index(key) for key in row] for row in path_ranks]]
    )


def find_min_cost_path(steps: Sequence[np.ndarray], start: int, end: int) -> list[int]:
    """Return the minimum-cost state path from ``start`` to ``end``. Ties go to the lower rank."""
    costs_to_go = _costs_to_go(steps, end)
    if costs_to_go[0][start] == inf:
        raise ValueError("The rules allow no conversation of this many turns")
    return _trace_path(steps, costs_to_go, start)


def _costs_to_go(steps: Sequence[np.ndarray], end: int) -> list[np.ndarray]:
    """Return the minimum cost from each state to ``end``, before each step and after the last."""
    costs_to_go = [np.where(np.arange(steps[0].shape[1]) == end, 0, inf)]
    for step in steps[::-1]:
        costs_to_go.append((step[0] + costs_to_go[-1]).min(axis=1))
    return costs_to_go[::-1]


def _trace_path(
    steps: Sequence[np.ndarray], costs_to_go: Sequence[np.ndarray], start: int
) -> list[int]:
    path = [start]
    for step, remaining_costs in zip(steps, costs_to_go[1:]):
        costs, ranks = step[:, path[-1]]
        path.append(int(np.lexsort((ranks, costs + remaining_costs))[0]))
    return path


def _build_transition_matrix(edits: Sequence[Sequence[Edit]]) -> np.ndarray:
    """Build a turn's cost and rank matrices, breaking ties by the lower state index."""
    costs = np.rint(
        np.array([[edit.cost for edit in row] for row in edits]) * _UNITS_PER_COST
    )
    return np.array([costs, np.indices(costs.shape)[1]])
