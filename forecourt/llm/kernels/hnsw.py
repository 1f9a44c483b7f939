"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) for maximum inner product search.

Batched searches and insertions traverse the graph in lockstep, so each step is one vectorised operation.
"""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.kernels.buffers import lengths_to_offsets, expand_runs

_NO_NODE = -1
_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW index with nodes numbered by descending level.

    Layer ``l`` holds the first ``layer_sizes[l]`` nodes, and node 0 is the entry point.
    ``neighbours`` stores the adjacency lists of all layers in one flat array. A node has ``2 * degree`` slots
    in the bottom layer and ``degree`` in each higher layer; unused slots hold -1.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from ``vectors``, which must be in random order. Layers shrink by a factor of ``degree``."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors,
            np.array(sizes),
            np.full((sum(sizes) + sizes[0]) * degree, _NO_NODE, np.int32),
            degree,
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, beam)
            n_inserted += len(batch)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a writable view of one layer, with a row of neighbours per node."""
        slots = self.layer_sizes * self.degree
        slots[0] *= 2
        start, end = lengths_to_offsets(slots)[level : level + 2]
        return self.neighbours[start:end].reshape(self.layer_sizes[level], -1)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the approximate top ``beam`` nodes for each query, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for level in range(len(self.layer_sizes) - 1, 0, -1):
                entry_points, _ = self._search_layer(
                    batch, entry_points, level, self.degree
                )
            results.append(self._search_layer(batch, entry_points, 0, beam)[0])
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for level in range(len(self.layer_sizes) - 1, -1, -1):
            new_nodes = batch[batch < self.layer_sizes[level]]
            entry_points, scores = self._search_layer(
                self.vectors[batch], entry_points, level, beam if len(new_nodes) else 1
            )
            if not len(new_nodes):
                continue
            # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
            pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
            np.fill_diagonal(pairwise_scores, -np.inf)
            nodes = np.hstack(
                [
                    entry_points[: len(new_nodes)],
                    np.tile(new_nodes, (len(new_nodes), 1)),
                ]
            )
            selected = self._select(
                *_select_top_n(
                    beam, np.hstack([scores[: len(new_nodes)], pairwise_scores]), nodes
                ),
                self.degree,
            )
            self._link(level, np.repeat(new_nodes, self.degree), selected.ravel())

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search, expanding each beam's best unexpanded node until none remain."""
        adjacency = self.layer(level)
        rows = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        is_visited[:, _NO_NODE] = is_visited[rows[:, None], entry_points] = True
        entry_points = np.pad(
            entry_points,
            ((0, 0), (0, max(0, beam - entry_points.shape[1]))),
            constant_values=_NO_NODE,
        )
        scores, nodes = _select_top_n(
            beam, self._score(queries, entry_points), entry_points
        )
        is_open = nodes != _NO_NODE
        while len(rows := rows[is_open[rows].any(axis=1)]):
            column = is_open[rows].argmax(axis=1)
            is_open[rows, column] = False
            neighbours = adjacency[nodes[rows, column]]
            neighbours[is_visited[rows[:, None], neighbours]] = _NO_NODE
            is_visited[rows[:, None], neighbours] = True
            scores[rows], nodes[rows], is_open[rows] = _select_top_n(
                beam,
                np.hstack([scores[rows], self._score(queries[rows], neighbours)]),
                np.hstack([nodes[rows], neighbours]),
                np.hstack([is_open[rows], neighbours != _NO_NODE]),
            )
        return nodes, scores

    def _link(self, level: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add bidirectional edges. On overflow, reselect a node's neighbours from its existing and best new ones."""
        adjacency = self.layer(level)
        is_valid = targets != _NO_NODE
        edges = np.unique(
            np.concatenate(
                [
                    sources[is_valid] << 32 | targets[is_valid],
                    targets[is_valid] << 32 | sources[is_valid],
                ]
            )
        )
        nodes = edges >> 32
        neighbours = edges & 0xFFFFFFFF
        max_degree = adjacency.shape[1]
        neighbours = neighbours[
            np.lexsort(
                [
                    -np.einsum(
                        "ij,ij->i", self.vectors[nodes], self.vectors[neighbours]
                    ),
                    nodes,
                ]
            )
        ]
        nodes, n_new = np.unique(nodes, return_counts=True)
        row, rank = expand_runs(n_new)
        slot = np.count_nonzero(adjacency[nodes] != _NO_NODE, axis=1)[row] + rank
        candidates = np.pad(
            adjacency[nodes], ((0, 0), (0, self.degree)), constant_values=_NO_NODE
        )
        in_bounds = slot < candidates.shape[1]
        candidates[row[in_bounds], slot[in_bounds]] = neighbours[in_bounds]

        adjacency[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows = overflow_rows[start : start + _BATCH_SIZE]
            ranked = _select_top_n(
                candidates.shape[1],
                self._score(self.vectors[nodes[rows]], candidates[rows]),
                candidates[rows],
            )
            adjacency[nodes[rows]] = self._select(*ranked, max_degree)

    def _select(self, scores: np.ndarray, nodes: np.ndarray, n: int) -> np.ndarray:
        """Select ``n`` ranked candidates, deprioritising those closer to a selected neighbour than to the base node."""
        candidates = self.vectors[nodes]
        dominates = candidates @ candidates.transpose(0, 2, 1) > scores[:, None, :]
        is_dominated = np.isneginf(scores)
        for column in range(nodes.shape[1]):
            is_dominated[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~is_dominated[:, column, None]
            )
        order = np.argsort(is_dominated, axis=1, kind="stable")[:, :n]
        return np.take_along_axis(
            np.where(np.isneginf(scores), _NO_NODE, nodes), order, axis=1
        )

    def _score(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, products)


def _select_top_n(
    n: int, scores: np.ndarray, *matrices: np.ndarray
) -> list[np.ndarray]:
    """Return the top ``n`` scores per row in descending order, and the corresponding elements of ``matrices``."""
    flat_indices = (
        np.argsort(-scores, axis=1, kind="stable")[:, :n]
        + scores.shape[1] * np.arange(len(scores))[:, None]
    )
    return [matrix.take(flat_indices) for matrix in (scores, *matrices)]
