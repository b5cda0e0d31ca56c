"""Directed nearest-neighbour graph for one shard, built with greedy search and robust pruning.

Implements Vamana (Subramanya et al., 2019). Nodes are inserted in batches of increasing size.
The searches in a batch run in lockstep, so each step takes only a few vectorised operations.
"""

from dataclasses import dataclass

import numpy as np

from tallyfleet.llm.support.arrays import expand_runs

NO_NODE = -1
BATCH_ROWS = 256
# Number of search entry points. Using several avoids getting stuck in one dense cluster.
ENTRY_NODES = 16
# Number of edges a node may have above the maximum degree before it is pruned again.
SPARE_EDGES = 16


@dataclass(frozen=True)
class GraphShape:
    """Graph build parameters: maximum degree, beam width and pruning relaxation factor."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


class Graph:
    """Graph over distinct, randomly ordered vectors. `edges` has one adjacency list per vector."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self._centre = np.median(vectors, axis=0)
        self._vectors = vectors - self._centre
        self.edges = edges
        self._norms = np.einsum("ij,ij->i", self._vectors, self._vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, shape: GraphShape) -> "Graph":
        """Build the graph. An extra edge from each node to the next keeps all nodes reachable."""
        num_nodes = len(vectors)
        graph = cls(
            vectors, np.full((num_nodes, shape.degree + SPARE_EDGES), NO_NODE, np.int32)
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            nodes = np.arange(
                num_inserted,
                min(num_nodes, num_inserted + min(1 + num_inserted // 4, BATCH_ROWS)),
            )
            _, visited = graph._walk(graph._vectors[nodes], shape.beam, num_inserted)
            graph._prune(nodes, visited, shape)
            graph._link_back(nodes, shape)
            num_inserted += len(nodes)
        overfull_nodes = np.flatnonzero(graph.edges[:, shape.degree] != NO_NODE)
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], shape)
        ring_edges = np.roll(np.arange(num_nodes, dtype=np.int32), -1)[:, None]
        edges = graph.edges[:, : shape.degree]
        graph.edges = np.hstack(
            [np.where(edges == ring_edges, NO_NODE, edges), ring_edges]
        )
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` nearest nodes found for each query, nearest first."""
        return self._walk(queries - self._centre, beam_width, len(self.edges))[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int, num_inserted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search for each query and return the final beams and visited nodes."""
        active = np.arange(len(queries))
        # NO_NODE indexes the extra last column, so it is always treated as seen.
        seen = np.zeros((len(queries), num_inserted + 1), bool)
        seen[:, NO_NODE] = True
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        candidates = np.tile(
            np.arange(min(ENTRY_NODES, num_inserted), dtype=np.int32), (len(queries), 1)
        )
        visited = []
        while len(active):
            is_new = ~seen[active[:, None], candidates]
            query_indices = active[is_new.nonzero()[0]]
            new_nodes = candidates[is_new]
            seen[query_indices, new_nodes] = True
            # Omit the query's norm: it is constant per query and does not affect the ranking.
            new_distances = np.full(candidates.shape, np.inf)
            dot_products = np.einsum(
                "ij,ij->i", self._vectors[new_nodes], queries[query_indices]
            )
            new_distances[is_new] = self._norms[new_nodes] - 2 * dot_products
            merged = np.hstack([distances[active], new_distances])
            top_indices = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            top_indices += np.arange(len(active))[:, None] * merged.shape[1]
            distances[active] = merged.take(top_indices)
            nodes[active] = np.hstack(
                [nodes[active], np.where(is_new, candidates, NO_NODE)]
            ).take(top_indices)
            is_open[active] = np.hstack([is_open[active], is_new]).take(top_indices)

            active = active[is_open[active].any(axis=1)]
            nearest_open = is_open[active].argmax(axis=1)
            is_open[active, nearest_open] = False
            visited.append(np.full(len(queries), NO_NODE, np.int32))
            visited[-1][active] = nodes[active, nearest_open]
            candidates = self.edges[visited[-1][active]]
        return nodes, np.stack(visited, axis=1)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, shape: GraphShape
    ) -> None:
        """Link each node to its nearest candidates, skipping any closer to a selected neighbour.

        A strict first pass selects neighbours in diverse directions. A second pass, relaxed by
        `alpha`, fills the remaining slots.
        """
        batch_size = max(
            1,
            2**19
            // (candidates.shape[1] * max(candidates.shape[1], len(self._centre))),
        )
        for start in range(0, len(nodes), batch_size):
            batch_nodes = nodes[start : start + batch_size]
            batch_candidates = candidates[start : start + batch_size]
            offsets = self._vectors[batch_candidates] - self._vectors[batch_nodes, None]
            dot_products = offsets @ offsets.transpose(0, 2, 1)
            sq_dist = np.einsum("ijj->ij", dot_products)
            rows = np.arange(len(batch_nodes))
            available = batch_candidates != NO_NODE
            sq_dist_to_neighbours = np.full(sq_dist.shape, np.inf)
            degrees = np.zeros(len(batch_nodes), np.int64)
            self.edges[batch_nodes] = NO_NODE
            for alpha in (1.0, shape.alpha):
                while True:
                    eligible = (
                        available
                        & (alpha**2 * sq_dist_to_neighbours > sq_dist)
                        & (degrees < shape.degree)[:, None]
                    )
                    active = rows[eligible.any(axis=1)]
                    if not len(active):
                        break
                    selected = np.where(eligible, sq_dist, np.inf)[active].argmin(
                        axis=1
                    )
                    self.edges[batch_nodes[active], degrees[active]] = batch_candidates[
                        active, selected
                    ]
                    available[active, selected] = False
                    degrees[active] += 1
                    sq_dist_sums = sq_dist[active] + sq_dist[active, selected, None]
                    sq_dist_to_selected = (
                        sq_dist_sums - 2 * dot_products[active, selected]
                    )
                    sq_dist_to_neighbours[active] = np.minimum(
                        sq_dist_to_neighbours[active], sq_dist_to_selected
                    )

    def _link_back(self, nodes: np.ndarray, shape: GraphShape) -> None:
        """Add reverse edges for the new nodes and prune any adjacency lists that overflow."""
        rows, cols = (self.edges[nodes] != NO_NODE).nonzero()
        neighbours = self.edges[nodes[rows], cols]
        targets, new_edge_counts = np.unique(neighbours, return_counts=True)
        capacity = self.edges.shape[1]
        degrees = (self.edges[targets] != NO_NODE).sum(axis=1)
        candidates = np.pad(
            self.edges[targets],
            [(0, 0), (0, new_edge_counts.max())],
            constant_values=NO_NODE,
        )
        target_rows, offsets = expand_runs(new_edge_counts)
        candidates[target_rows, degrees[target_rows] + offsets] = nodes[
            rows[np.argsort(neighbours, kind="stable")]
        ]
        self.edges[targets] = candidates[:, :capacity]
        overflows = degrees + new_edge_counts > capacity
        self._prune(targets[overflows], candidates[overflows], shape)
