"""Find similar vector pairs (links) between two shards, or within one shard, in a single task."""

from dataclasses import dataclass

import numpy as np

from armazem.llm import ragged
from armazem.llm.hnsw import Graph

BEAM_WIDTHS = (16, 32, 64, 128, 256)

_AUDITED_QUERIES = 512
# The HNSW graphs use float32, so the search threshold is lowered slightly to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4
_BLOCK_CELLS = 2**21


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first so that squaring does not overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the given edges, labeling each with its smallest member."""
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


@dataclass(frozen=True)
class LinkResult:
    """Each vector's total neighbor weight and component root (smallest reachable index), plus the beam width used.

    ``beam`` is None if no beam width passed the recall checks and all pairs were compared instead.
    """

    degrees: np.ndarray
    roots: np.ndarray
    beam: int | None


class ShardPair:
    """One or two HNSW graphs and their full-precision unit vectors, indexed consecutively across the graphs."""

    def __init__(self, graphs: list[Graph], vectors: np.ndarray, threshold: float):
        self._vectors = vectors
        self._threshold = threshold
        self._members = np.split(
            np.arange(len(vectors)),
            np.cumsum([len(graph.vectors) for graph in graphs[:-1]]),
        )
        self._directions = list(
            zip(graphs, self._members, reversed(graphs), reversed(self._members))
        )
        self._random = np.random.default_rng(0)

    def links(self, weights: np.ndarray, min_recall: float) -> LinkResult:
        """Query each graph with the other's vectors, widening the beam until both recall checks reach ``min_recall``.

        A beam cannot hold every neighbor of a vector that has thousands. Search results are therefore only used to
        form candidate groups, and every cosine similarity within a group is then verified in blocks.
        """
        for beam_width in BEAM_WIDTHS:
            if self._recall_of_probes(beam_width) < min_recall:
                continue
            groups = self._groups(beam_width)
            if self._recall_of_groups(groups) >= min_recall:
                return LinkResult(*self._verify(groups, weights), beam_width)
        return LinkResult(
            *self._verify(np.zeros(len(weights), np.int64), weights), None
        )

    def _groups(self, beam_width: int) -> np.ndarray:
        labels = np.arange(len(self._vectors))
        for query_graph, query_ids, target_graph, target_ids in self._directions:
            queries, nodes = target_graph.search(
                query_graph.vectors, beam_width, self._threshold - _ROUNDING_TOLERANCE
            )
            labels = _union_components(labels, query_ids[queries], target_ids[nodes])
        return labels

    def _recall_of_probes(self, beam_width: int) -> float:
        """Estimate recall with worst-case synthetic queries placed exactly at the similarity threshold from a node.

        Most shards have too few real links to evaluate a beam width. A real link can be found from either endpoint,
        so this estimate is conservative.
        """
        recalls = []
        for graph, *_ in self._directions:
            target_ids = self._random.integers(
                len(graph.vectors), size=_AUDITED_QUERIES
            )
            targets = graph.vectors[target_ids]
            noise = self._random.normal(size=targets.shape)
            noise -= targets * (noise * targets).sum(1, keepdims=True)
            noise *= np.sqrt(1 - self._threshold**2) / np.maximum(
                np.linalg.norm(noise, axis=1, keepdims=True), 1e-9
            )
            probes = (self._threshold * targets + noise).astype(np.float32)
            queries, nodes = graph.search(probes, beam_width, -1.0)
            near_target = (graph.vectors[nodes] * targets[queries]).sum(
                1
            ) >= self._threshold - _ROUNDING_TOLERANCE
            recalls.append(len(np.unique(queries[near_target])) / len(target_ids))
        return float(np.mean(recalls))

    def _recall_of_groups(self, groups: np.ndarray) -> float:
        """Return the mean fraction of brute-force neighbors in the same group, over sampled vectors that have any."""
        recalls = []
        for _, query_ids, target_graph, target_ids in self._directions:
            sample = self._random.choice(
                query_ids, min(_AUDITED_QUERIES, len(query_ids)), replace=False
            )
            for block in np.array_split(
                sample, len(sample) * len(target_ids) // _BLOCK_CELLS + 1
            ):
                linked = (
                    self._vectors[block].astype(np.float32) @ target_graph.vectors.T
                    >= self._threshold
                )
                linked &= block[:, None] != target_ids
                found = (linked & (groups[block, None] == groups[target_ids])).sum(1)
                expected = linked.sum(1)
                recalls.extend(found[expected > 0] / expected[expected > 0])
        return float(np.mean(recalls)) if recalls else 1.0

    def _verify(
        self, groups: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        degrees = np.zeros(len(groups), np.int64)
        roots = np.arange(len(groups))
        candidates = np.flatnonzero(np.bincount(groups)[groups] > 1)
        candidates = candidates[np.argsort(groups[candidates], kind="stable")]
        for group in np.split(
            candidates, np.flatnonzero(ragged.run_start_mask(groups[candidates]))
        )[1:]:
            degrees[group], labels = self._verify_group(group, weights[group])
            roots[group] = group[labels]
        return degrees, roots

    def _verify_group(
        self, group: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        degrees = np.zeros(len(group), np.int64)
        labels = np.arange(len(group))
        left = np.flatnonzero(group <= self._members[0][-1])
        right = np.flatnonzero(group >= self._members[-1][0])
        right_vectors = self._vectors[group[right]].T
        for rows in np.array_split(
            left, min(len(left), len(left) * len(right) // _BLOCK_CELLS + 1)
        ):
            linked = (self._vectors[group[rows]] @ right_vectors >= self._threshold) & (
                rows[:, None] < right
            )
            degrees[rows] += linked @ weights[right]
            degrees[right] += weights[rows] @ linked
            while (linked := linked & (labels[rows, None] != labels[right])).any():
                row_mask = linked.any(1)
                column_mask = linked.any(0)
                labels = _union_components(
                    labels, rows[row_mask], right[linked.argmax(1)[row_mask]]
                )
                labels = _union_components(
                    labels, rows[linked.argmax(0)[column_mask]], right[column_mask]
                )
        return degrees, labels
