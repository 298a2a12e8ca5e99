"""Hierarchical navigable small-world (HNSW) index over one shard's unit vectors, based on Malkov and Yashunin (2018).

Searches and insertions are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

from armazem.llm import ragged

# The HNSW parameter M: a new node links to up to M others, the maximum degree is 2M, and 1 in M nodes is promoted.
MAX_NEIGHBORS = 16

_BUILD_BEAM, _DESCENT_BEAM = 48, 4
_BATCH_SIZE = 512
# From high to low bits, a beam entry packs a float distance, a node id and an expanded flag. This marks an empty slot.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _pack_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(1 - cosines, 0).view(np.int32).astype(np.int64)
    return np.where(nodes >= 0, distances << 32 | nodes << 1, _EMPTY_ENTRY)


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _unpack_cosines(entries: np.ndarray) -> np.ndarray:
    return np.where(
        entries == _EMPTY_ENTRY,
        -np.inf,
        1 - (entries >> 32).astype(np.int32).view(np.float32),
    )


@dataclass(frozen=True)
class Graph:
    """HNSW graph of float32 unit vectors, with per-layer adjacency lists padded with -1, bottom layer first.

    The vectors must be in random order, because each layer's nodes are a prefix of the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build a graph from a non-empty array of vectors."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * MAX_NEIGHBORS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBORS)
        graph = cls(
            vectors,
            [np.full((size, 2 * MAX_NEIGHBORS), -1, np.int32) for size in layer_sizes],
        )
        start = 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + _BATCH_SIZE,
                *(size for size in layer_sizes if size > start)
            )
            graph._insert(np.arange(start, end, dtype=np.int32))
            start = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) pairs in the final beams whose cosine similarity is at least ``min_cosine``."""
        matches = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entries = self._top_entries(batch)
            for level in reversed(range(len(self.layers))):
                entries = self._search_layer(
                    batch,
                    entries,
                    self.layers[level],
                    _DESCENT_BEAM if level else beam_width,
                )
            is_match = _unpack_cosines(entries) >= min_cosine
            matches.append(
                (start + np.nonzero(is_match)[0], _unpack_nodes(entries)[is_match])
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _measured(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_entries(
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], nodes
        )

    def _top_entries(self, queries: np.ndarray) -> np.ndarray:
        return self._measured(queries, np.zeros((len(queries), 1), np.int32))

    def _search_layer(
        self,
        queries: np.ndarray,
        entries: np.ndarray,
        links: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_ENTRY, _EMPTY_ENTRY, entries & ~1
        )[:, :beam_width]
        # The extra column keeps the -1 padding from indexing a real node.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        active = np.arange(len(queries))
        visited[active[:, None], _unpack_nodes(beams)] = True
        while True:
            nearest = (beams[active] & 1).argmin(1)
            pending = beams[active, nearest] & 1 == 0
            active = active[pending]
            nearest = nearest[pending]
            if not len(active):
                return beams
            beams[active, nearest] |= 1
            neighbors = links[_unpack_nodes(beams[active, nearest])]
            unvisited = np.where(visited[active[:, None], neighbors], -1, neighbors)
            visited[active[:, None], neighbors] = True
            beams[active] = np.sort(
                np.hstack([beams[active], self._measured(queries[active], unvisited)])
            )[:, :beam_width]

    def _insert(self, nodes: np.ndarray) -> None:
        queries = self.vectors[nodes]
        batch_entries = _pack_entries(
            queries @ queries.T, np.where(np.eye(len(nodes), dtype=bool), -1, nodes)
        )
        entries = self._top_entries(queries)
        for links in reversed(self.layers):
            in_layer = nodes[0] < len(links)
            entries = self._search_layer(
                queries, entries, links, _BUILD_BEAM if in_layer else _DESCENT_BEAM
            )
            if in_layer:
                self._connect(
                    links,
                    nodes,
                    self._diverse(
                        np.sort(np.hstack([entries, batch_entries]))[:, :_BUILD_BEAM],
                        MAX_NEIGHBORS,
                    ),
                )

    def _diverse(self, candidates: np.ndarray, max_neighbors: int) -> np.ndarray:
        """Select the first sorted candidates closer to the base node than to any already selected, padded with -1.

        This heuristic preserves links between clusters, which selecting only the nearest neighbors would lose.
        """
        nodes = _unpack_nodes(candidates)
        base_cosines = _unpack_cosines(candidates)
        vectors = self.vectors.take(nodes, axis=0)
        closer_to_base = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            <= base_cosines[:, None, :]
        )
        is_selected = nodes >= 0
        for i in range(nodes.shape[1] - 1):
            is_selected[:, i + 1 :] &= (
                closer_to_base[:, i, i + 1 :] | ~is_selected[:, i, None]
            )
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :max_neighbors]
        return np.take_along_axis(np.where(is_selected, nodes, -1), top_indices, axis=1)

    def _connect(
        self, links: np.ndarray, nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add bidirectional links, pruning nodes over the maximum degree to a diverse set of nearest neighbors."""
        src = np.broadcast_to(nodes[:, None], neighbors.shape)[neighbors >= 0]
        dst = neighbors[neighbors >= 0]
        pairs = np.unique(
            np.concatenate([src, dst]).astype(np.int64) << 32
            | np.concatenate([dst, src])
        )
        sources = pairs >> 32
        targets = pairs.astype(np.int32)
        offsets = np.append(
            np.flatnonzero(ragged.run_start_mask(sources)), len(sources)
        )
        updated_nodes = sources[offsets[:-1]]
        num_added = np.diff(offsets)
        degrees = (links[updated_nodes] >= 0).sum(1)
        max_degree = links.shape[1]
        extended_links = np.pad(
            links[updated_nodes], ((0, 0), (0, num_added.max())), constant_values=-1
        )
        extended_links[
            ragged.offsets_to_row_ids(offsets), ragged.concat_ranges(degrees, num_added)
        ] = targets
        links[updated_nodes] = extended_links[:, :max_degree]
        rows_to_prune = np.flatnonzero(degrees + num_added > max_degree)
        rows_to_prune = rows_to_prune[
            np.argsort((degrees + num_added)[rows_to_prune], kind="stable")
        ]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            rows = rows_to_prune[start : start + _BATCH_SIZE]
            candidates = extended_links[rows, : (degrees + num_added)[rows[-1]]]
            nearest = np.sort(
                self._measured(self.vectors[updated_nodes[rows]], candidates)
            )[:, : 2 * max_degree]
            links[updated_nodes[rows]] = self._diverse(nearest, max_degree)
