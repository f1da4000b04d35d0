"""Minimum-cost edits that make a conversation match the grammar: an optional system turn, then user/assistant pairs.

Each lattice node is a (rows consumed, grammar state) pair, and each edge is an edit. An audit string lists the edits
in order by their initials: Delete, Insert, Keep and Rerole (reassign the role).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# A shape string has one symbol per row: the role's initial ("o" for other roles), uppercased if the row is truncated.
# Rows that must be deleted use this symbol instead.
MUST_DELETE = "x"

_EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}
_STATE_AFTER = {"user": AFTER_USER, "assistant": AFTER_ASSISTANT}

Node = tuple[int, int]


class Edge(NamedTuple):
    """A state transition within a layer, or to the next layer if ``advance`` is 1. Labels break ties."""

    label: str | int
    source: int
    target: int
    cost: int
    advance: int = 1


@dataclass(frozen=True)
class Costs:
    """Cost of each edit operation. Keeping a row is free; ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert, self.truncated + 1) < 1:
            raise ValueError(
                f"Edits must cost something, and no cost may be negative: {self}"
            )

    @cached_property
    def closing_layer(self) -> list[Edge]:
        """The transitions allowed after the last row."""
        return sorted(
            [
                *self._inserts(),
                *(Edge("", state, END, 0) for state in (START, AFTER_ASSISTANT)),
            ]
        )

    def edits(
        self, shape: str, entry_state: int = START, exit_state: int = END
    ) -> list[Edge] | None:
        """Return the minimum-cost edit path for ``shape`` between two states, or None if there is none.

        Ties resolve to the lexicographically smallest audit string. Unless the conversation ends here, nothing is
        inserted after the last row, because such insertions belong to the next row's layer.
        """
        return find_shortest_path(
            [
                *map(self._layers.get, shape),
                *[self.closing_layer] * (exit_state == END),
            ],
            entry_state,
            exit_state,
        )

    def crossings(self, shape: str) -> list[Edge]:
        """Collapse ``shape`` into one layer with an edge per reachable pair of states, ranked by audit string."""
        paths = (
            self.edits(shape, source, target)
            for source in _EXPECTED_ROLE
            for target in _EXPECTED_ROLE
        )
        ranked = enumerate(sorted(filter(None, paths), key=audit_of))
        return [
            Edge(rank, path[0].source, path[-1].target, path_cost(path))
            for rank, path in ranked
        ]

    @cached_property
    def _layers(self) -> dict[str, list[Edge]]:
        return {
            symbol: sorted([*self._inserts(), *self._row_edits(symbol)])
            for symbol in f"suaoSUAO{MUST_DELETE}"
        }

    def _inserts(self) -> Iterator[Edge]:
        return (
            Edge("I", state, _STATE_AFTER[role], self.insert, 0)
            for state, role in _EXPECTED_ROLE.items()
        )

    def _row_edits(self, symbol: str) -> Iterator[Edge]:
        penalty = self.truncated * symbol.isupper()
        for state, role in _EXPECTED_ROLE.items():
            yield Edge("D", state, state, self.delete)
            if symbol.lower() == role[0]:
                yield Edge("K", state, _STATE_AFTER[role], penalty)
            elif symbol != MUST_DELETE:
                yield Edge("R", state, _STATE_AFTER[role], self.rerole + penalty)
        if symbol.lower() == "s":
            yield Edge("K", START, AFTER_SYSTEM, penalty)


def audit_of(path: Sequence[Edge]) -> str:
    """Return the path's audit string, with one initial per edit."""
    return "".join(edge.label for edge in path)


def path_cost(path: Sequence[Edge]) -> int:
    """Return the total cost of the edits in the path."""
    return sum(edge.cost for edge in path)


def iter_repaired_turns(
    path: Sequence[Edge],
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source row index (None if inserted) and new role (None if unchanged)."""
    row_index = 0
    for edge in path:
        if edge.label in ("I", "K", "R"):
            yield None if edge.label == "I" else row_index, (
                None if edge.label == "K" else _EXPECTED_ROLE[edge.source]
            )
        row_index += edge.advance


def find_shortest_path(
    layers: Sequence[Sequence[Edge]], entry_state: int, exit_state: int
) -> list[Edge] | None:
    """Run bidirectional Dijkstra over layers of sorted edges, breaking ties by the lexicographically smallest labels.

    The searches continue after they meet, until no further meeting point can match the best cost. By then every node on
    a shortest path is settled in at least one direction, and the result is reconstructed by following tight edges.
    """
    source = (0, entry_state)
    target = (len(layers), exit_state)

    def iter_successors(position: int, state: int) -> Iterator[tuple[Edge, Node]]:
        edges = layers[position] if position < len(layers) else ()
        return (
            (edge, (position + edge.advance, edge.target))
            for edge in edges
            if edge.source == state
        )

    def iter_predecessors(position: int, state: int) -> Iterator[tuple[Edge, Node]]:
        for layer in range(max(position - 1, 0), min(position + 1, len(layers))):
            incoming = (
                edge
                for edge in layers[layer]
                if (layer + edge.advance, edge.target) == (position, state)
            )
            yield from ((edge, (layer, edge.source)) for edge in incoming)

    forward, reverse, best_cost = (
        _Search(source, iter_successors),
        _Search(target, iter_predecessors),
        0 if source == target else inf,
    )
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        active, opposite = (
            (forward, reverse)
            if forward.heap[0][0] <= reverse.heap[0][0]
            else (reverse, forward)
        )
        for node in active.settle_next():
            best_cost = min(
                best_cost, active.reached[node] + opposite.reached.get(node, inf)
            )
    if best_cost == inf:
        return None

    dist = {
        node: best_cost - cost for node, cost in reverse.settled.items()
    } | forward.settled
    stack, path = [source], []
    while (node := stack[-1]) != target:
        tight_edges = (
            (edge, dst)
            for edge, dst in iter_successors(*node)
            if dist.get(dst) == dist[node] + edge.cost
        )
        if step := next(tight_edges, None):
            path.append(step[0])
            stack.append(step[1])
        else:
            del dist[stack.pop()], path[-1]
    return path


class _Search:
    """State for one direction of a bidirectional Dijkstra search."""

    def __init__(
        self,
        origin: Node,
        neighbours: Callable[[int, int], Iterator[tuple[Edge, Node]]],
    ):
        self.heap = [(0, origin)]
        self.reached = {origin: 0}
        self.settled = {}
        self._neighbours = neighbours

    def settle_next(self) -> Iterator[Node]:
        """Pop the nearest node, relax its edges and yield each neighbour whose distance improved."""
        cost, node = heapq.heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = cost
        for edge, neighbour in self._neighbours(*node):
            if cost + edge.cost < self.reached.get(neighbour, inf):
                self.reached[neighbour] = cost + edge.cost
                heapq.heappush(self.heap, (cost + edge.cost, neighbour))
                yield neighbour
