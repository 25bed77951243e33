"""Binary labelling by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node subset that maximises its total score minus the weight of the cut edges.

    A positive score is the capacity of an edge from the source; a negative score, of an edge to the sink. Flow is
    pushed along shortest augmenting paths until none remain, and the nodes still reachable from the source are
    selected. Ties resolve to the smallest optimal subset.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in scores]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    source_side = [False] * len(scores)
    for start in range(len(scores)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                # No later flow can enter or leave these nodes, so they are never searched again.
                for node in parents:
                    source_side[node] = True
            else:
                _push_flow(start, end, parents, excess, residual)
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS for a node with residual capacity to the sink. Return the parent map and that node, or None."""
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


def _push_flow(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
