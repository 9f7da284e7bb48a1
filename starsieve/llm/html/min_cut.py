"""Minimum s-t cut for small graphs, using push-relabel with global relabelling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut; ties favour the source.

    A positive terminal capacity connects a node to the source, and a negative one to the sink.
    Edges are undirected ``(u, v, capacity)`` tuples. Each iteration computes distances to the sink
    by BFS and pushes excess flow towards it. Once no excess can reach the sink, the flow is
    maximal, and the nodes with no residual path to the sink form the source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbour in residual[node]:
                if neighbour not in distance and residual[neighbour][node]:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]
        for node in reversed(bfs_order):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbour) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
                    excess[node] -= flow
                    excess[neighbour] += flow
