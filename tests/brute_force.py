"""Brute-force reference implementations of the algorithms that the library runs on Spark."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    connected_components = set()
    unvisited = set(nodes) | set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        unvisited -= component
        connected_components.add(frozenset(component))
    return connected_components


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def page_rank(
    nodes: Iterable[int], weights: Mapping[tuple[int, int], int]
) -> dict[int, float]:
    index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        adjacency[index[dst], index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(index, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )
