"""Find minimum-cost edits that make conversation roles match ``(system? (user assistant)+)?``.

A *signature* encodes each row as one letter: ``s``, ``u``, ``a``, or ``o`` for any other role. The
letter is uppercase if the row is truncated, and ``x`` if it must be deleted. The optimal remaining
edits depend only on the signature's suffix and the grammar state. Signatures are therefore merged
by common suffix into an acyclic automaton with one node per distinct suffix, each solved once.

A *script* encodes each edit as one letter: Delete, Insert, Keep or Rerole (reassign the role).
Inserts and reroles that produce an assistant turn are lowercase. The *audit* is the uppercased
script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

MUST_DELETE = "x"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; a truncated row adds ``truncated`` unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every change must cost something")


class _Move(NamedTuple):
    """A state's cost-to-go and the edits leading to the next node. The best move sorts first."""

    cost: float
    audit: str
    script: str
    state: int


class _Node(NamedTuple):
    """The best move from each state. Move costs are stored relative to ``base``."""

    base: int
    moves: tuple[_Move, ...]


def _expected_role_transition(state: int, edit: str) -> tuple[str, int]:
    """Return the script letter and next state for an edit that produces the expected role."""
    return (
        (edit.lower(), _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else (edit, _AFTER_USER)
    )


def _relax_with_inserts(direct_moves: Sequence[_Move], costs: EditCosts) -> _Node:
    """Find the best moves allowing up to two leading inserts. A third would only form a cycle."""
    moves = list(direct_moves)
    for _ in range(2):
        for state in _STATES:
            letter, next_state = _expected_role_transition(state, "I")
            cost, audit, script, end_state = moves[next_state]
            insert_move = _Move(
                cost + costs.insert, "I" + audit, letter + script, end_state
            )
            moves[state] = min(moves[state], insert_move)
    base = min(move.cost for move in moves)
    return _Node(base, tuple(move._replace(cost=move.cost - base) for move in moves))


@cache
def _solve_node(letter: str, to_go: tuple[float, ...], costs: EditCosts) -> _Node:
    """Solve the node for ``letter`` given the next node's costs. Cached, as few inputs differ."""
    penalty = costs.truncated * letter.isupper()
    direct_moves = []
    for state in _STATES:
        options = [("D", state, costs.delete)]
        if letter != MUST_DELETE:
            options.append(
                (*_expected_role_transition(state, "R"), costs.rerole + penalty)
            )
        if letter.lower() in _TRANSITIONS[state]:
            options.append(("K", _TRANSITIONS[state][letter.lower()], penalty))
        direct_moves.append(
            min(
                _Move(edit_cost + to_go[next_state], edit.upper(), edit, next_state)
                for edit, next_state, edit_cost in options
            )
        )
    return _relax_with_inserts(direct_moves, costs)


class SuffixAutomaton:
    """Incrementally solve signatures sorted by reversed string, as in Daciuk et al. (2000).

    In that order, a node not shared with the next signature is never needed again, so only the
    latest signature's nodes are kept in memory. ``n_nodes`` is the total number of nodes created.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._latest = ""
        self.n_nodes = 1
        terminal_moves = [
            _Move(0 if state in _ACCEPTING_STATES else float("inf"), "", "", state)
            for state in _STATES
        ]
        self._nodes = [_relax_with_inserts(terminal_moves, costs)]

    def repair(self, signature: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script, breaking ties by audit sort order."""
        reversed_signature = signature[::-1]
        nodes = self._nodes
        n_shared = len(commonprefix([reversed_signature, self._latest]))
        del nodes[n_shared + 1 :]
        for letter in reversed_signature[n_shared:]:
            solved_node = _solve_node(
                letter, tuple(move.cost for move in nodes[-1].moves), self._costs
            )
            nodes.append(_Node(nodes[-1].base + solved_node.base, solved_node.moves))
        self._latest, self.n_nodes = (
            reversed_signature,
            self.n_nodes + len(reversed_signature) - n_shared,
        )

        state, edits = _START, []
        for node in reversed(nodes):
            _, _, script, state = node.moves[state]
            edits.append(script)
        return nodes[-1].base + nodes[-1].moves[_START].cost, "".join(edits)
