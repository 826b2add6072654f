"""A hierarchical navigable small-world (HNSW) index of unit vectors, with batched build and search.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Vectors are assumed to be in random order, so each
layer is a prefix of the layer below, and node 0 is the entry point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adweir.llm.arrays import concat_ranges

NO_NODE = -1

# A beam entry packs a distance, a node and an "expanded" flag into one sortable integer.
_EMPTY = np.iinfo(np.uint64).max

# Per-batch memory budget, in bytes, for either the visited flags or the gathered vectors.
_BATCH_BYTES = 8 << 20


class HnswGraph(NamedTuple):
    """Indexed vectors and one adjacency table per layer, from the bottom layer up."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph in batches, inserting each vector with up to ``degree`` links per layer."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            layer_end = min(len(links) for links in layers if len(links) > start)
            stop = min(start + min(start // 4 + 1, graph._batch_size(beam)), layer_end)
            graph._insert(np.arange(start, stop), degree, beam)
            start = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes found per query (``NO_NODE``-padded) and their cosines."""
        results = []
        batch_size = self._batch_size(self.layers[0].shape[1])
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes = np.zeros((len(batch), 1), np.int32)
            for links in self.layers[:0:-1]:
                nodes, _ = self._search_layer(links, batch, nodes, 1)
            results.append(self._search_layer(self.layers[0], batch, nodes, beam))
        nodes, similarities = map(np.concatenate, zip(*results))
        return nodes, similarities

    def _batch_size(self, nodes_per_query: int) -> int:
        bytes_per_query = max(
            len(self.vectors), nodes_per_query * self.vectors[0].nbytes
        )
        return max(_BATCH_BYTES // bytes_per_query, 16)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _search_layer(
        self, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search from ``nodes``, expanding one beam entry per query each round."""
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), width), _EMPTY)
        active = np.arange(len(queries))
        while len(active):
            visited_idx = active[:, None] * visited.shape[1] + nodes
            distances = (2 - self._cosines(queries[active], nodes)).view(np.uint32)
            entries = distances.astype(np.uint64) << 32 | nodes.astype(np.uint32) << 1
            entries[visited.take(visited_idx)] = _EMPTY
            visited.put(visited_idx, True)
            merged = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :width]
            next_idx = np.arange(len(active)), (merged & 1).argmin(axis=1)
            selected = merged[next_idx]
            merged[next_idx] |= 1
            beams[active] = merged
            is_open = selected & 1 == 0
            active = active[is_open]
            nodes = links[selected[is_open].astype(np.uint32) >> 1]
        similarities = 2 - (beams >> 32).astype(np.uint32).view(np.float32)
        return beams.astype(np.int32) >> 1, np.where(
            beams == _EMPTY, -np.inf, similarities
        )

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        # Nodes in the same batch cannot reach each other in the graph, so compare them directly.
        batch_similarities = queries @ queries.T
        np.fill_diagonal(batch_similarities, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-batch_similarities, axis=1)[
                :, : min(degree, len(new_nodes) - 1)
            ]
        ]
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for links in reversed(self.layers):
            in_layer = new_nodes[0] < len(links)
            nodes, _ = self._search_layer(
                links, queries, nodes, beam if in_layer else 1
            )
            if in_layer:
                links[new_nodes, :degree] = self._diverse(
                    new_nodes, np.hstack([nodes, batch_neighbours]), degree
                )
                self._link_back(links, new_nodes, degree)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse links from each neighbour to its nearest new nodes, pruning on overflow."""
        rows, columns = np.nonzero(links[new_nodes] != NO_NODE)
        sources = new_nodes[rows]
        targets = links[new_nodes[rows], columns]
        similarities = np.einsum(
            "ij,ij->i", self.vectors[sources], self.vectors[targets]
        )
        sources = sources[np.lexsort([-similarities, targets])]
        targets, counts = np.unique(targets, return_counts=True)
        rows = np.repeat(np.arange(len(targets)), counts)
        columns = concat_ranges(0, counts)
        candidates = np.full((len(targets), degree), NO_NODE, np.int32)
        in_bounds = columns < degree
        candidates[rows[in_bounds], columns[in_bounds]] = sources[in_bounds]

        merged = np.sort(np.hstack([links[targets], candidates]), axis=1)
        capacity = links.shape[1]
        merged[:, :-1][merged[:, :-1] == merged[:, 1:]] = NO_NODE
        merged.sort(axis=1)
        links[targets] = merged[:, -capacity:]
        overflow_rows = np.flatnonzero(merged[:, -capacity - 1] != NO_NODE)
        batch_size = self._batch_size(2 * capacity)
        for start in range(0, len(overflow_rows), batch_size):
            batch = overflow_rows[start : start + batch_size]
            links[targets[batch]] = self._diverse(
                targets[batch], merged[batch], capacity
            )

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any closer to a selected node than to the base."""
        similarities = self._cosines(self.vectors[base_nodes], candidates)
        similarities[candidates == NO_NODE] = -np.inf
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, similarities)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= similarities[:, None, :]
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, [rank]]
            )
        order = np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NODE), order, axis=1
        )
