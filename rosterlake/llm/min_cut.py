"""Minimum-cost binary labelling of a sparse graph, solved as a minimum cut.

See Greig, Porteous and Seheult, "Exact maximum a posteriori estimation for binary images" (1989).
"""

from collections import deque
from collections.abc import Iterable, Sequence


def source_side(
    node_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of a minimum cut, choosing the smallest side on ties.

    A positive node weight is the capacity from the source to that node; a negative weight is the
    capacity from the node to the sink. Edges `(u, v, capacity)` are undirected.

    Flow is pushed along shortest augmenting paths, searched from one node at a time. Paths are
    short because edge capacities are small relative to node weights, so runtime is roughly linear
    in page length.
    """
    excess = list(node_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment(parents, end, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int | None], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    parents, queue = {start: None}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    parents: dict[int, int | None],
    end: int,
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, start = [], end
    while parents[start] is not None:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
