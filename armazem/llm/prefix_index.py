"""Set similarity join between two bounded groups of ordered sets, run within a single task.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from armazem.llm import ragged
from armazem.llm.shingles import prefix_length

# Number of buckets in the suffix filter. Every suffix is partitioned the same way.
_PARTS = 32


class PrefixIndex:
    """An inverted index over each set's non-private prefix, built from the ``private`` and ``shingles`` columns."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self._threshold = threshold
        hashes, self._offsets = ragged.from_list_array(
            sets["shingles"].combine_chunks()
        )
        self._shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
        self._held = np.zeros(len(hashes), bool)
        self.sizes = np.diff(self._offsets)

        private_counts = sets["private"].to_numpy()
        prefix_lengths = prefix_length(self.sizes, threshold)
        self._postings = ragged.lengths_to_offsets(prefix_lengths - private_counts)
        self._owners = ragged.offsets_to_row_ids(self._postings)
        self._positions = ragged.concat_ranges(
            private_counts, prefix_lengths - private_counts
        )
        prefix_shingles = self._shingles[self._offsets[self._owners] + self._positions]
        self._by_shingle = np.argsort(prefix_shingles, kind="stable")
        self._list_starts = np.searchsorted(
            prefix_shingles[self._by_shingle], prefix_shingles
        )
        self._list_lengths = np.bincount(prefix_shingles)[prefix_shingles]
        self._suffix_parts = self._count_suffix_parts(private_counts, prefix_lengths)

    def _count_suffix_parts(
        self, private_counts: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """For each posting, count the shingles per bucket from its position to the end of its set."""
        set_ids = ragged.offsets_to_row_ids(self._offsets)
        positions = ragged.concat_ranges(0, self.sizes)
        postings = (
            self._postings[set_ids]
            + np.minimum(positions, prefix_lengths[set_ids] - 1)
            - private_counts[set_ids]
        )
        flat_indices = (postings * _PARTS + self._shingles % _PARTS)[
            positions >= private_counts[set_ids]
        ]
        counts = np.bincount(
            flat_indices, minlength=(len(self._owners) + 1) * _PARTS
        ).reshape(-1, _PARTS)
        suffix_sums = counts[::-1].cumsum(0, dtype=np.int32)[::-1]
        return suffix_sums[:-1] - suffix_sums[self._postings[self._owners + 1]]

    def partners(
        self, probe: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets that meet the Jaccard threshold with the probe, and their overlap sizes."""
        probe_postings, candidate_postings = self._first_common_postings(
            probe, eligible
        )
        candidates = self._owners[candidate_postings]
        probe_size = self.sizes[probe]
        sizes = self.sizes[candidates]
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = -(-(probe_size + sizes) * numerator // (numerator + denominator))
        probe_suffix_len = probe_size - self._positions[probe_postings]
        suffix_lens = sizes - self._positions[candidate_postings]

        length_mask = denominator * np.minimum(
            probe_size, sizes
        ) >= numerator * np.maximum(probe_size, sizes)
        position_mask = np.minimum(probe_suffix_len, suffix_lens) >= min_overlap
        idx = np.flatnonzero(length_mask & position_mask)
        suffix_mask = (
            np.minimum(
                self._suffix_parts[probe_postings[idx]],
                self._suffix_parts[candidate_postings[idx]],
            ).sum(1)
            >= min_overlap[idx]
        )
        idx = idx[suffix_mask]

        overlaps = self._overlaps(probe, candidates[idx])
        return (
            candidates[idx][overlaps >= min_overlap[idx]],
            overlaps[overlaps >= min_overlap[idx]],
        )

    def _first_common_postings(
        self, probe: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each eligible set whose prefix overlaps the probe's, return both postings of the first common shingle."""
        postings = np.arange(self._postings[probe], self._postings[probe + 1])
        candidate_postings = self._by_shingle[
            ragged.concat_ranges(
                self._list_starts[postings], self._list_lengths[postings]
            )
        ]
        mask = eligible[self._owners[candidate_postings]]
        probe_postings = np.repeat(postings, self._list_lengths[postings])[mask]
        candidate_postings = candidate_postings[mask]
        first_indices = np.unique(self._owners[candidate_postings], return_index=True)[
            1
        ]
        return probe_postings[first_indices], candidate_postings[first_indices]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles[self._offsets[probe] : self._offsets[probe + 1]]
        self._held[probe_shingles] = True
        in_probe = self._held[
            self._shingles[
                ragged.concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._held[probe_shingles] = False
        return ragged.segment_sum(
            in_probe, ragged.lengths_to_offsets(self.sizes[candidates])
        )

    def links(
        self, sides: np.ndarray, classes: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (set index, later set index, overlap) for similar pairs across ``sides``, or within a single side.

        If ``classes`` gives each set's known connected component, only pairs that connect different components are
        considered, and only one pair is yielded per merge.
        """
        set_ids = np.arange(len(sides))
        is_self_join = (sides == sides[0]).all()
        classes = None if classes is None else classes.copy()
        for probe in range(len(sides) - 1):
            eligible = (set_ids > probe) & (is_self_join | (sides != sides[probe]))
            if classes is not None:
                eligible &= classes != classes[probe]
            if not eligible.any():
                continue
            matches, overlaps = self.partners(probe, eligible)
            if classes is not None:
                merged_classes, first_indices = np.unique(
                    classes[matches], return_index=True
                )
                classes[np.isin(classes, merged_classes, kind="sort")] = classes[probe]
                matches, overlaps = matches[first_indices], overlaps[first_indices]
            yield from (
                (probe, *link) for link in zip(matches.tolist(), overlaps.tolist())
            )
