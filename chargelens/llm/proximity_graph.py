"""A Vamana proximity graph over one block of unit vectors (Subramanya et al., 2019).

A graph is an adjacency array with one row of neighbour indices per node, padded with ``NO_NODE``.
Searches are vectorised across each batch, so loops iterate over hops rather than vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chargelens.llm.batches import concat_ranges

NO_NODE = -1

# Number of nodes whose edges are updated together before reverse edges are added.
BUILD_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree, search beam width and pruning relaxation factor."""

    degree: int = 16
    beam: int = 16
    alpha: float = 1.2


def find_medoid(vectors: np.ndarray) -> int:
    """Return the node nearest to the centroid, used as the entry point of every search."""
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Refine a random graph in two passes of greedy search, pruning and reverse edge insertion."""
    rng = np.random.default_rng(0)
    graph = rng.integers(len(vectors), size=(len(vectors), settings.degree))
    entry_point = find_medoid(vectors)
    for alpha in (1.0, settings.alpha):
        order = rng.permutation(len(vectors))
        for nodes in np.split(
            order, range(BUILD_BATCH_SIZE, len(order), BUILD_BATCH_SIZE)
        ):
            expanded = greedy_search(
                vectors, graph, entry_point, vectors[nodes], settings.beam
            )
            candidates = np.hstack([expanded, graph[nodes]])
            graph[nodes] = robust_prune(
                vectors, nodes, candidates, alpha, settings.degree
            )

            row, col = np.nonzero(graph[nodes] != NO_NODE)
            targets, target_idx = np.unique(graph[nodes[row], col], return_inverse=True)
            inbound = build_adjacency(target_idx, nodes[row], len(targets))
            candidates = np.hstack([graph[targets], inbound])
            graph[targets] = robust_prune(
                vectors, targets, candidates, alpha, settings.degree
            )
    return graph


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Build a padded adjacency array from an edge list."""
    degrees = np.bincount(sources, minlength=n_nodes)
    order = np.argsort(sources, kind="stable")
    graph = np.full((n_nodes, degrees.max(initial=1)), NO_NODE)
    graph[sources[order], concat_ranges(np.zeros_like(degrees), degrees)] = targets[
        order
    ]
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes expanded per query, stopping once its top ``beam_width`` are all expanded."""
    # The extra column is a sentinel indexed by NO_NODE (-1).
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, NO_NODE]] = True
    query_idx = np.arange(len(queries))
    beam = np.full((len(queries), 1), entry_point)
    similarity = _similarities(vectors, queries, beam)
    unexpanded = np.ones(beam.shape, bool)
    expanded = []
    while len(query_idx):
        next_idx = np.arange(len(query_idx)), unexpanded.argmax(axis=1)
        unexpanded[next_idx] = False
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][query_idx] = beam[next_idx]

        neighbours = graph[beam[next_idx]]
        neighbours[seen[query_idx[:, None], neighbours]] = NO_NODE
        seen[query_idx[:, None], neighbours] = True
        similarity = np.hstack(
            [similarity, _similarities(vectors, queries[query_idx], neighbours)]
        )
        top_idx = (
            next_idx[0][:, None],
            np.argsort(-similarity, axis=1, kind="stable")[:, :beam_width],
        )
        unexpanded = np.hstack([unexpanded, neighbours != NO_NODE])[top_idx]
        state = (
            query_idx,
            np.hstack([beam, neighbours])[top_idx],
            similarity[top_idx],
            unexpanded,
        )
        is_active = unexpanded.any(axis=1)
        query_idx, beam, similarity, unexpanded = (array[is_active] for array in state)
    return np.column_stack(expanded)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    candidates[candidates == nodes[:, None]] = NO_NODE
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = 1 - _similarities(vectors, vectors[nodes], candidates)
    rows = np.arange(len(nodes))
    top_idx = (
        rows[:, None],
        np.argsort(distances, axis=1, kind="stable")[:, : 2 * degree],
    )
    candidates = candidates[top_idx]
    distances = distances[top_idx]
    points = vectors[candidates]
    occludes = (
        alpha**2 * (1 - points @ points.transpose(0, 2, 1)) <= distances[:, None, :]
    )

    is_eligible = candidates != NO_NODE
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for col in range(degree):
        nearest = is_eligible.argmax(axis=1)
        neighbours[:, col] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        is_eligible[rows, nearest] = False
        is_eligible &= ~occludes[rows, nearest]
    return neighbours


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with cosine at least ``min_similarity``.

    The beam width limits only the initial greedy search from the medoid. A breadth-first search
    then expands every in-range node along edges in both directions. Results are never capped.
    """
    source, col = np.nonzero(graph != NO_NODE)
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[source, graph[source, col]] = adjacency[graph[source, col], source] = True

    expanded = greedy_search(vectors, graph, find_medoid(vectors), queries, beam_width)
    in_range = _similarities(vectors, queries, expanded) >= min_similarity
    matches = np.zeros((len(queries), len(vectors)), bool)
    for query in np.flatnonzero(in_range.any(axis=1)):
        frontier = expanded[query, in_range[query]]
        while len(frontier):
            matches[query, frontier] = True
            neighbours = np.flatnonzero(
                adjacency[frontier].any(axis=0) & ~matches[query]
            )
            frontier = neighbours[
                vectors[neighbours] @ queries[query] >= min_similarity
            ]
    return matches


def _similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to the nodes in its row, with ``-inf`` for padding."""
    row, col = np.nonzero(nodes != NO_NODE)
    similarity = np.full(nodes.shape, -np.inf, vectors.dtype)
    similarity[row, col] = np.einsum("ij,ij->i", queries[row], vectors[nodes[row, col]])
    return similarity
