"""Find the minimum-cost edits that make conversation roles alternate, using bidirectional Dijkstra search.

A lattice node combines the number of rows consumed with a state of the automaton for ``(s?(ua)+)?``, which matches
role initials. Each edge is an edit: Delete, Insert, Keep or Rerole. A path's audit string is the sequence of its edit
initials. Each initial leads from a node to exactly one successor, so an audit string uniquely identifies its path.

Rows are encoded as a *signature* with one character per row: the role's initial (``o`` for anything but s, u or a),
in upper case if the row is truncated, or ``-`` if the row must be deleted.
"""

from collections.abc import Callable, Iterable, Sequence
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Terminal state for paths that may end in either accepting state (OPENING or AFTER_ASSISTANT).
CLOSED = len(STATES)

_NUM_STATES = CLOSED + 1
_TRANSITIONS = {
    (OPENING, "s"): AFTER_SYSTEM,
    (OPENING, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# Maps a node to its edges as (offset, cost, label) tuples, where the neighbour's id is node + offset.
EdgeFunction = Callable[[int], Iterable[tuple[int, int, object]]]


class EditCosts(NamedTuple):
    """The cost of each edit, which must be positive, and the penalty for retaining a truncated row. Keep costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def find_shortest_path(
    start: int, goal: int, out_edges: EdgeFunction, in_edges: EdgeFunction
) -> tuple[int, list] | None:
    """Return the cost and labels of the shortest path, or None if there is none. Ties break lexicographically by label.

    A node's outgoing edges must have distinct labels, the goal must have none, and every cycle must have positive cost.
    """
    heaps = ([(0, start)], [(0, goal)])
    settled = ({}, {})
    edges = (out_edges, in_edges)
    distances, best_cost = ({start: 0}, {goal: 0}), inf
    # Continue while the two searches could still tie the best cost, so that every node on a shortest path is settled.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best_cost:
        side = int(
            (heaps[1][0][0], len(settled[1])) < (heaps[0][0][0], len(settled[0]))
        )
        dist, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = dist
        for offset, cost, _ in edges[side](node):
            if dist + cost < distances[side].get(node + offset, inf):
                distances[side][node + offset] = dist + cost
                heappush(heaps[side], (dist + cost, node + offset))
                best_cost = min(
                    best_cost, dist + cost + distances[1 - side].get(node + offset, inf)
                )
    if best_cost == inf:
        return None

    # Propagate the backward search's distances to the goal from every optimal meeting node back to the start.
    from_start = distances[0]
    to_goal = dict(distances[1])
    stack = [
        node
        for node, cost in from_start.items()
        if cost + to_goal.get(node, inf) == best_cost
    ]
    while stack:
        node = stack.pop()
        for offset, cost, _ in in_edges(node):
            if (
                from_start.get(node + offset, inf) + cost == from_start[node]
                and to_goal.get(node + offset) != to_goal[node] + cost
            ):
                to_goal[node + offset] = to_goal[node] + cost
                stack.append(node + offset)

    labels, node = [], start
    while node != goal:
        label, node = min(
            (label, node + offset)
            for offset, cost, label in out_edges(node)
            if cost + to_goal.get(node + offset, inf) == to_goal[node]
        )
        labels.append(label)
    return best_cost, labels


class EditLattice:
    """Graph of the allowed edits for each row type and automaton state."""

    def __init__(self, costs: EditCosts):
        if min(costs.rerole, costs.delete, costs.insert) <= 0 or costs.truncated < 0:
            raise ValueError("Edits must cost more than 0, and truncation at least 0.")
        self._leaving = {
            (symbol, state): []
            for symbol in ("", *"-suaoSUAO")
            for state in range(_NUM_STATES)
        }
        self._entering = {key: [] for key in self._leaving}
        for symbol, state in self._leaving:
            for edit, next_state, cost in (
                _candidate_edits(symbol, state, costs) if state != CLOSED else []
            ):
                offset = (
                    next_state - state + (_NUM_STATES if edit in ("D", "K", "R") else 0)
                )
                self._leaving[symbol, state].append((offset, cost, edit))
                self._entering[symbol, next_state].append((-offset, cost, edit))

    def search(
        self, signature: str, entry: int = OPENING, end: int = CLOSED
    ) -> tuple[int, str] | None:
        """Return the cost and audit string of the shortest path over ``signature`` from state ``entry`` to ``end``.

        Unless ``end`` is ``CLOSED``, the path stops at its last row, and trailing insertions belong to the next rows.
        """
        last_layer = len(signature) * _NUM_STATES

        def out_edges(node: int) -> list:
            if node < last_layer:
                return self._leaving[signature[node // _NUM_STATES], node % _NUM_STATES]
            return self._leaving["", node % _NUM_STATES] if end == CLOSED else []

        def in_edges(node: int) -> list:
            is_after_row = node >= _NUM_STATES and node % _NUM_STATES != CLOSED
            edges = self._entering[
                signature[node // _NUM_STATES - 1] if is_after_row else "",
                node % _NUM_STATES,
            ]
            return (
                edges
                if node < last_layer or end == CLOSED
                else [edge for edge in edges if edge[2] != "I"]
            )

        path = find_shortest_path(entry, last_layer + end, out_edges, in_edges)
        return path and (path[0], "".join(path[1]))

    def crossings(self, signature: str) -> list[tuple[int, int, int]]:
        """Return every feasible (entry, end, cost) for a conversation page, sorted by entry state and audit string."""
        paths = [
            (entry, end, self.search(signature, entry, end))
            for entry in STATES
            for end in STATES
        ]
        transitions = sorted(
            (entry, path[1], end, path[0]) for entry, end, path in paths if path
        )
        return [(entry, end, cost) for entry, _, end, cost in transitions]

    def entries(self, pages: Sequence[Sequence[tuple[int, int, int]]]) -> list[int]:
        """Return each page's entry state on the conversation's shortest path, given the pages' ``crossings``."""
        pages = [
            *pages,
            [(entry, CLOSED, self.search("", entry)[0]) for entry in STATES],
            [],
        ]

        def out_edges(node: int) -> list:
            transitions = enumerate(pages[node // _NUM_STATES])
            return [
                (_NUM_STATES + end - entry, cost, (n, end))
                for n, (entry, end, cost) in transitions
                if entry == node % _NUM_STATES
            ]

        def in_edges(node: int) -> list:
            transitions = pages[node // _NUM_STATES - 1]
            return [
                (entry - end - _NUM_STATES, cost, None)
                for entry, end, cost in transitions
                if end == node % _NUM_STATES
            ]

        _, labels = find_shortest_path(
            OPENING, (len(pages) - 1) * _NUM_STATES + CLOSED, out_edges, in_edges
        )
        return [OPENING, *[end for _, end in labels[:-2]]]


def replay_edits(
    signature: str, entry: int, audit: str
) -> list[tuple[int | None, str | None]]:
    """Apply ``audit`` and return each repaired row's source index (None if inserted) and new role (None if kept)."""
    repaired, state, row_idx = [], entry, 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _next_speaker(state)
            repaired.append((None if edit == "I" else row_idx, role))
            state = _TRANSITIONS[state, (role or signature[row_idx])[0].lower()]
        row_idx += edit != "I"
    return repaired


def _next_speaker(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _candidate_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterable[tuple[str, int, int]]:
    """Yield (edit, next state, cost) for each edit allowed at a row. An empty ``symbol`` marks the end of the rows."""
    next_state = _TRANSITIONS[state, _next_speaker(state)[0]]
    penalty = costs.truncated * symbol.isupper()
    yield "I", next_state, costs.insert
    if not symbol and state in (OPENING, AFTER_ASSISTANT):
        yield "", CLOSED, 0
    if symbol:
        yield "D", state, costs.delete
    if symbol.isalpha():
        yield "R", next_state, costs.rerole + penalty
    if (state, symbol.lower()) in _TRANSITIONS:
        yield "K", _TRANSITIONS[state, symbol.lower()], penalty
