"""Binary labelling of a small graph using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity connects the source to its node, and a negative one connects its node to
    the sink. Edges are undirected ``(u, v, capacity)`` tuples. The maximum flow is found using shortest
    augmenting paths; the source side is every node still reachable from the source in the residual graph.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, residual, excess, source_side)
            if end is None:
                # No later augmenting path can leave these nodes either, so future searches can skip them.
                for node in parents:
                    source_side[node] = True
            else:
                _augment_flow(start, end, parents, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int, residual: list[dict], excess: list[int], source_side: list[bool]
) -> tuple[dict, int | None]:
    """Return the BFS parent map and the nearest node with residual capacity to the sink, or None if there is none."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment_flow(
    start: int, end: int, parents: dict, residual: list[dict], excess: list[int]
) -> None:
    path = [end]
    while path[-1] != start:
        path.append(parents[path[-1]])
    path_edges = list(zip(path[1:], path))
    flow = min(
        excess[start],
        -excess[end],
        *(residual[tail][head] for tail, head in path_edges)
    )
    for tail, head in path_edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
    excess[start] -= flow
    excess[end] += flow
