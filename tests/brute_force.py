"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse RFC 4180 text into its non-empty records, or return None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for index, character in enumerate(text + "\n"):
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == '"':
            if state == "bare":
                return None
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif text[index : index + 2] != "\r\n":
            if state == "closed":
                return None
            field, state = field + character, "bare"
    return None if state == "quoted" else records


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def shortest_distances(start, edges: Iterable[tuple]) -> dict:
    """Return the shortest path length, in edges, from `start` to every reachable node."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances
