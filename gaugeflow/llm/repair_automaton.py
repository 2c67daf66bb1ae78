"""The conversation grammar, and a solver for the minimum-cost edits that make signatures match it.

A *signature* has one symbol per row: the role's initial (``s``, ``u`` or ``a``, or ``o`` for any
other role), in upper case if the text is truncated, or ``-`` if the row must be deleted. Signatures
with a common suffix share its solution, so the minimal automaton has one node per distinct suffix.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
UNUSABLE = "-"

# Grammar states: an optional system turn followed by one or more user/assistant pairs.
START, PRIMED, ASKED, ANSWERED = STATES = range(4)
# Sentinel goal state for the end of a conversation, which must be either empty or answered.
END_STATE = len(STATES)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type, plus the penalty for retaining a ``truncated`` row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something")

    def of(self, edit: str, is_truncated: bool = False) -> int:
        """Return the cost of one edit, including any truncation penalty."""
        base_cost = {
            KEEP: 0,
            REROLE: self.rerole,
            DELETE: self.delete,
            INSERT: self.insert,
        }[edit]
        return base_cost + self.truncated * (is_truncated and edit != DELETE)


class _Plan(NamedTuple):
    """The remaining cost and its optimal edit sequence, stored as a linked list."""

    cost: float
    edit: str = ""
    rest: "_Plan | None" = None

    def after(self, edit: str, cost: int) -> "_Plan":
        return _Plan(cost + self.cost, edit, self)

    def edits(self) -> Iterator[str]:
        plan = self
        while plan.rest is not None:
            yield plan.edit
            plan = plan.rest


_Node = Sequence[_Plan]


class SuffixAutomaton:
    """Builds the automaton back to front from a stream of signatures sorted by suffix.

    In that order, a node is never revisited once it leaves the current path. Each node is therefore
    computed once, and only the path of the most recent signature is kept in memory.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._goal, self._backwards = None, ""
        self._path: list[_Node] = []
        self.n_nodes = 0

    def solve(self, goal: int, reversed_signature: str) -> list[tuple[int, str] | None]:
        """Return the minimum cost and audit string for reaching ``goal`` from each start state.

        An entry is None if ``goal`` is unreachable from that state.
        """
        if goal != self._goal:
            self._goal, self._backwards, self._path = goal, "", [self._root(goal)]
        prefix_len = len(commonprefix([self._backwards, reversed_signature]))
        del self._path[prefix_len + 1 :]
        for symbol in reversed_signature[prefix_len:]:
            self._path.append(self._before(self._path[-1], symbol))
            self.n_nodes += 1
        self._backwards = reversed_signature
        plans = self._path[-1]
        return [
            (p.cost, "".join(p.edits())) if p.cost < math.inf else None for p in plans
        ]

    def _root(self, goal: int) -> _Node:
        accepting_states = (START, ANSWERED) if goal == END_STATE else (goal,)
        plans = [
            _Plan(0 if state in accepting_states else math.inf) for state in STATES
        ]
        # If the conversation continues, trailing insertions belong to the next segment.
        return self._with_insertions(plans) if goal == END_STATE else plans

    def _before(self, node: _Node, symbol: str) -> _Node:
        """Build the predecessor node that transitions to ``node`` on ``symbol``.

        Each transition from a state has a different edit code, so the first edit breaks cost ties.
        """

        def transitions(state: int) -> Iterator[tuple[str, int]]:
            yield DELETE, state
            if symbol != UNUSABLE:
                yield (
                    KEEP if symbol.lower() == _NEXT_ROLE[state][0] else REROLE
                ), _NEXT_STATE[state]
            if state == START and symbol.lower() == "s":
                yield KEEP, PRIMED

        def build_plan(edit: str, next_state: int) -> _Plan:
            return node[next_state].after(edit, self._costs.of(edit, symbol.isupper()))

        return self._with_insertions(
            [min(build_plan(*t) for t in transitions(s)) for s in STATES]
        )

    def _with_insertions(self, base_plans: _Node) -> _Node:
        """Allow up to two leading insertions; a third would reach the same state as the first."""
        plans = base_plans
        for _ in range(2):
            insert_plans = [
                plans[state].after(INSERT, self._costs.insert) for state in _NEXT_STATE
            ]
            plans = list(map(min, base_plans, insert_plans))
        return plans


def apply_edit(state: int, edit: str, role: str | None) -> tuple[int, str | None]:
    """Return the next state and the resulting role after applying ``edit`` to a row."""
    if edit == DELETE:
        return state, None
    if edit == KEEP:
        return PRIMED if role.startswith("s") else _NEXT_STATE[state], role
    return _NEXT_STATE[state], _NEXT_ROLE[state]
