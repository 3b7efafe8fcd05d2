"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge
    from the node to the sink. An edge (a, b, capacity) costs its capacity if it crosses the cut.

    Each node pushes its supply along shortest augmenting paths to the nearest demand. If a search
    finds none, the nodes it visited can never reach the sink, so they are assigned to the source
    side and skipped in later searches.
    """
    supply = list(terminal_capacities)
    residual = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Run BFS and return a node with residual sink capacity (or None) and the predecessor map."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
