"""Find minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A lattice node is a (turn index, grammar state) pair. The grammar accepts an optional system turn
followed by user/assistant pairs. Each turn adds one layer of edges. A path is encoded by
concatenating its edge labels: `K` (keep), `D` (delete), `Ru` and `Ra` (reassign the role), and `Iu`
and `Ia` (insert a turn). A comma terminates each layer.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

KEEP_COST = 0
REROLE_COST = 2
INSERT_COST = 2
DELETE_COST = 3
TRUNCATION_COST = 1

# A state is either the initial of the last emitted role or one of these sentinels.
START, END = "^", "$"

# The role initials allowed after each state, and the states in which a conversation may end.
_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (START, "a")

_Node = tuple[int, str]


class Edge(NamedTuple):
    """A single transition, or an entire path, between two states."""

    source: str
    label: str
    target: str
    cost: int
    advance: int = 1
    """1 if the edge advances to the next layer, 0 if it stays in the current one."""


Layer = Sequence[Edge]


def turn_layer(role_initial: str, must_delete: bool, is_truncated: bool) -> Layer:
    """Return the edges for all edits allowed at a turn with the given role initial."""
    edges = [
        *_insertion_edges(),
        *(Edge(state, "D,", state, DELETE_COST) for state in _TRANSITIONS),
    ]
    penalty = TRUNCATION_COST * is_truncated
    for state, roles in () if must_delete else _TRANSITIONS.items():
        for role in roles:
            if role == role_initial:
                edges.append(Edge(state, "K,", role, KEEP_COST + penalty))
            elif role != "s":
                edges.append(Edge(state, f"R{role},", role, REROLE_COST + penalty))
    return edges


def closing_layer() -> Layer:
    """Return the edges for the edits allowed after the last turn."""
    return [
        *_insertion_edges(),
        *(Edge(state, "", END, 0) for state in _ACCEPTING_STATES),
    ]


def cheapest_segment_paths(
    layers: Sequence[Layer], is_first: bool, is_last: bool
) -> list[Edge]:
    """Return the minimum-cost path for each feasible pair of start and end states of a segment.

    The result is sorted, so paths with the same source state are in lexicographic label order.
    """
    sources = [START] if is_first else _TRANSITIONS
    targets = [END] if is_last else _TRANSITIONS
    paths = (
        cheapest_path(layers, source, target)
        for source in sources
        for target in targets
    )
    return sorted(filter(None, paths))


def cheapest_path(layers: Sequence[Layer], source: str, target: str) -> Edge | None:
    """Return the minimum-cost path through all layers, or None if there is no path.

    Ties go to the lexicographically smallest label. The forward and reverse searches alternate for
    as long as their next nodes could lie on a path that matches the best cost, so every meeting
    point of that cost is examined before the tie is broken.
    """
    forward = _DijkstraSearch(layers, (0, source), 1)
    reverse = _DijkstraSearch(layers, (len(layers), target), -1)
    best = math.inf, ""
    while True:
        for search, opposite in ((forward, reverse), (reverse, forward)):
            for node, cost, label in search.settle_next():
                if node in opposite.settled:
                    remaining_cost, remaining_label = opposite.settled[node]
                    best = min(
                        best,
                        (
                            cost + remaining_cost,
                            search.extended(label, remaining_label),
                        ),
                    )
        lower_bound = forward.next_cost() + reverse.next_cost()
        if lower_bound > best[0] or lower_bound == math.inf:
            return (
                Edge(source, best[1], target, best[0]) if best[0] < math.inf else None
            )


class _DijkstraSearch:
    """Dijkstra search from one end of the lattice, forward (direction 1) or in reverse (-1).

    Only edges that advance a layer can have zero cost. Breaking cost ties by depth and then by label
    therefore settles each node with the smallest label among its minimum-cost paths.
    """

    def __init__(self, layers: Sequence[Layer], root: _Node, direction: int):
        self.settled: dict[_Node, tuple[int, str]] = {}
        self._layers, self._direction = layers, direction
        self._heap = [(0, direction * root[0], "", root)]

    def extended(self, label: str, extension: str) -> str:
        """Append `extension` to a path label, or prepend it in a reverse search."""
        return label + extension if self._direction > 0 else extension + label

    def next_cost(self) -> float:
        """Return the cost of the next node to settle, or infinity if none remain."""
        while self._heap and self._heap[0][-1] in self.settled:
            heapq.heappop(self._heap)
        return self._heap[0][0] if self._heap else math.inf

    def settle_next(self) -> Iterator[tuple[_Node, int, str]]:
        """Settle the next node and yield each neighbour with its path cost and label via that node."""
        cost, _, label, node = heapq.heappop(self._heap)
        self.settled[node] = cost, label
        for edge, neighbour in self._neighbours(*node):
            new_cost = cost + edge.cost
            new_label = self.extended(label, edge.label)
            if neighbour not in self.settled:
                heapq.heappush(
                    self._heap,
                    (new_cost, self._direction * neighbour[0], new_label, neighbour),
                )
            yield neighbour, new_cost, new_label

    def _neighbours(self, index: int, state: str) -> list[tuple[Edge, _Node]]:
        if self._direction > 0:
            edges = self._layers[index] if index < len(self._layers) else ()
            return [
                (e, (index + e.advance, e.target)) for e in edges if e.source == state
            ]
        return [
            (edge, (source_index, edge.source))
            for source_index in range(
                max(index - 1, 0), min(index + 1, len(self._layers))
            )
            for edge in self._layers[source_index]
            if edge.target == state and source_index + edge.advance == index
        ]


def _insertion_edges() -> Iterator[Edge]:
    for state, roles in _TRANSITIONS.items():
        yield Edge(state, f"I{roles[-1]}", roles[-1], INSERT_COST, advance=0)
