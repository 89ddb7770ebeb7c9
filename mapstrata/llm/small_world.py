"""Build and search one shard's hierarchical navigable small-world (HNSW) graph in a task (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer can simply be a prefix of the layer below. Searches are vectorized across
queries, and nodes are inserted in batches that are small relative to the graph (Manohar et al., "ParlayANN", 2024).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from mapstrata.llm.arrays import parent_indices, concat_ranges, run_offsets

NO_NODE = -1

_SEARCHES_PER_BATCH = 512
_LISTS_PER_BATCH = 64
_COMPONENTS_PER_BATCH = 2**17
_BEAM_PER_EXPANSION = 32
# Upper bound on the rounding error of a squared distance derived from a single-precision dot product.
_ROUNDING_TOLERANCE = 1e-4

# A beam entry packs the distance, the node and an "expanded" flag (the lowest bit), so entries sort by distance.
_EMPTY_ENTRY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index: unit vectors and one matrix of adjacency lists per layer, bottom first, padded with `NO_NODE`."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, unit_vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "SmallWorld":
        shapes = _layer_shapes(len(unit_vectors), degree)
        flat_layers = np.split(
            neighbours, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
        )
        return cls(
            unit_vectors,
            [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)],
        )

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        graph = cls(
            unit_vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(unit_vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(unit_vectors):
            top_level = max(
                level
                for level, layer in enumerate(graph.layers)
                if len(layer) > n_inserted
            )
            end = min(
                n_inserted + min(1 + n_inserted // 8, _SEARCHES_PER_BATCH),
                len(graph.layers[top_level]),
            )
            graph._insert(np.arange(n_inserted, end), top_level, degree, beam)
            n_inserted = end
        return graph

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit query vector, nearest first, padded with `NO_NODE`."""
        batches = np.split(
            queries, range(_SEARCHES_PER_BATCH, len(queries), _SEARCHES_PER_BATCH)
        )
        return np.concatenate(
            [
                self._search_layer(0, batch, self._descend(batch, 0), beam)
                for batch in batches
            ]
        )

    def _descend(self, queries: np.ndarray, to_level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for level in range(len(self.layers) - 1, to_level, -1):
            entry_points = self._search_layer(level, queries, entry_points, 1)
        return entry_points

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        candidates = self._descend(self.units[nodes], top_level)
        for level in range(top_level, -1, -1):
            candidates = self._search_layer(
                level, self.units[nodes], candidates[:, :1], max(beam, degree)
            )
            chunks = _slices(len(nodes), _LISTS_PER_BATCH)
            neighbours = np.concatenate(
                [
                    self._diverse(nodes[chunk], candidates[chunk], degree)
                    for chunk in chunks
                ]
            )
            self.layers[level][nodes, :degree] = neighbours
            self._link_back(
                self.layers[level], np.repeat(nodes, degree), neighbours.ravel()
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, and prune any adjacency list that overflows."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        bounds = run_offsets(targets[order])
        max_degree = layer.shape[1]
        nodes = targets[order[bounds[:-1]]]
        n_new = np.diff(bounds)
        n_old = np.count_nonzero(layer[nodes] != NO_NODE, axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, n_new.max())), constant_values=NO_NODE
        )
        adjacency[parent_indices(bounds), concat_ranges(n_old, n_new)] = sources[order]
        overflow_rows = np.argsort(n_old + n_new, kind="stable")[
            np.count_nonzero(n_old + n_new <= max_degree) :
        ]
        for rows in (
            overflow_rows[chunk]
            for chunk in _slices(len(overflow_rows), _LISTS_PER_BATCH)
        ):
            adjacency[rows, :max_degree] = self._diverse(
                nodes[rows], adjacency[rows, : (n_old + n_new)[rows[-1]]], max_degree
            )
        layer[nodes] = adjacency[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select neighbours nearest first, deferring any that is closer to a selected neighbour than to the node."""
        vectors = self.units[candidates]
        similarities = np.where(
            candidates == NO_NODE,
            -np.inf,
            (vectors @ self.units[nodes, :, None])[..., 0],
        )
        order = np.argsort(-similarities, axis=1, kind="stable")
        candidates, similarities = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, similarities)
        )
        vectors = self.units[candidates]
        occludes = vectors @ vectors.mT > similarities[:, None, :]
        is_deferred = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_deferred[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_deferred[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_deferred, axis=1, kind="stable")[:, :limit],
            axis=1,
        )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a beam search per query, expanding the nearest few unexpanded nodes in its beam until none remain."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        frontier = entry_points
        is_visited = np.zeros(len(queries) * len(layer), bool)
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        while len(active):
            positions = np.flatnonzero(
                self._may_enter(
                    queries[active], frontier, _unpack_distances(beams[active, -1])
                )
            )
            visit_keys = (
                active[positions // frontier.shape[1]] * len(layer)
                + frontier.ravel()[positions]
            )
            visit_keys = np.sort(visit_keys[~is_visited[visit_keys]])
            is_visited[visit_keys] = True
            query_ids, nodes = np.divmod(
                visit_keys[run_offsets(visit_keys)[:-1]], len(layer)
            )
            n_new = np.bincount(query_ids, minlength=len(queries))[active]
            merged = np.full((len(active), beam + n_new.max()), _EMPTY_ENTRY)
            merged[:, :beam] = beams[active]
            merged[:, beam:][np.arange(n_new.max()) < n_new[:, None]] = self._entries(
                queries, query_ids, nodes
            )
            merged.sort(axis=1)

            is_unexpanded = merged[:, :beam] & np.uint64(1) == 0
            nearest_unexpanded = np.argsort(~is_unexpanded, axis=1, kind="stable")[
                :, : 1 + beam // _BEAM_PER_EXPANSION
            ]
            to_expand = (np.arange(len(active))[:, None], nearest_unexpanded)
            still_active = is_unexpanded.any(axis=1)
            merged[to_expand] |= np.uint64(1)
            beams[active] = merged[:, :beam]
            frontier = layer[_unpack_nodes(merged[to_expand])]
            frontier[~is_unexpanded[to_expand]] = NO_NODE
            active, frontier = (
                active[still_active],
                frontier.reshape(len(active), -1)[still_active],
            )
        return _unpack_nodes(beams)

    def _may_enter(
        self, queries: np.ndarray, frontier: np.ndarray, max_distances: np.ndarray
    ) -> np.ndarray:
        """Prefilter nodes by dot product. It is fast but imprecise, so only reject those clearly beyond a full beam."""
        chunks = _slices(
            len(queries),
            1 + _COMPONENTS_PER_BATCH // (frontier.shape[1] * queries.shape[1]),
        )
        dots = np.concatenate(
            [
                self.units.take(frontier[chunk], axis=0) @ queries[chunk, :, None]
                for chunk in chunks
            ]
        )
        return (
            dots[..., 0] >= 1 - (max_distances[:, None] + _ROUNDING_TOLERANCE) / 2
        ) & (frontier != NO_NODE)

    def _entries(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Build packed beam entries. Distances use vector differences to stay accurate for near-identical vectors."""
        distances = np.empty(len(nodes), np.float32)
        for chunk in _slices(len(nodes), 1 + _COMPONENTS_PER_BATCH // queries.shape[1]):
            diffs = self.units.take(nodes[chunk], axis=0)
            diffs -= queries.take(query_ids[chunk], axis=0)
            distances[chunk] = np.einsum("nd,nd->n", diffs, diffs)
        return distances.view(np.uint32).astype(np.uint64) << np.uint64(
            32
        ) | nodes.astype(np.uint64) << np.uint64(1)


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _unpack_distances(entries: np.ndarray) -> np.ndarray:
    return np.where(
        entries == _EMPTY_ENTRY,
        np.inf,
        (entries >> np.uint64(32)).astype(np.uint32).view(np.float32),
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32).view(np.int32) >> 1


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes
