"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Two sets with Jaccard similarity ``j`` have a Hamming distance of at most ``(1 - j) / (1 + j)`` times the sum of
their sizes. Sizes are banded by powers of two, and a pair is matched in the band of its smaller set. Within a band:

* *Partition.* The hash range is split into groups, and each group into ``PARTS`` parts.
* *Enumerate.* Each combination of all but one of a group's parts yields a signature: a hash of the set's
  elements in those parts.

The number of groups exceeds half the maximum distance of a similar pair. Some groups therefore contain at most
one differing element, and the combination that omits its part has the same signature in both sets.

A few extra groups guarantee that a similar pair shares several signatures. With ``k`` guaranteed, each set can
drop its ``k - 1`` signatures with the highest corpus frequency, such as those of empty parts and boilerplate.
This is prefix filtering, so it introduces no false negatives.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from freguesia.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from freguesia.llm.key_counts import hashes_to_keys

PARTS = 3

_PART_COMBINATIONS = np.array(list(itertools.combinations(range(PARTS), PARTS - 1)))


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, stored as one list per set and size band."""

    keys: np.ndarray
    lengths: np.ndarray
    set_of_list: np.ndarray
    least_shared: np.ndarray

    def probes(self, corpus_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the join keys that pass the prefix filter and their set indices, in ascending set order."""
        is_shared = corpus_counts > 1
        list_ids = lengths_to_parent_indices(self.lengths)
        n_shared = np.bincount(list_ids[is_shared], minlength=len(self.lengths))
        n_shared[n_shared < self.least_shared] = 0
        shared = np.flatnonzero(is_shared & (n_shared > 0)[list_ids])
        by_frequency = shared[
            np.lexsort((self.keys[shared], corpus_counts[shared], list_ids[shared]))
        ]
        prefix_lengths = np.maximum(n_shared - self.least_shared + 1, 0)
        prefix_indices = by_frequency[
            ranges(lengths_to_offsets(n_shared)[:-1], prefix_lengths)
        ]
        return self.keys[prefix_indices], self.set_of_list[list_ids[prefix_indices]]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _count_groups(distances: np.ndarray) -> np.ndarray:
    """Return half the Hamming distance plus a margin, relatively larger for small sets, whose parts vary most."""
    return np.ceil(0.55 * distances + 2 * np.sqrt(distances)).astype(np.int64) + 1


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, threshold_pct: int
) -> Signatures:
    """Compute join signatures for sets of 64-bit hashes at ``threshold_pct`` similarity. Empty sets get none."""

    def get_max_distance(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - threshold_pct) // (100 + threshold_pct)

    min_band = _size_band(-(-set_sizes * threshold_pct // 100))
    n_bands = np.where(set_sizes > 0, _size_band(set_sizes) - min_band + 1, 0)
    set_ids = lengths_to_parent_indices(n_bands)
    bands = ranges(min_band, n_bands)
    sizes = set_sizes[set_ids]
    band_limits = (1 << bands) - 1
    n_groups = _count_groups(
        get_max_distance(band_limits, band_limits * 100 // threshold_pct)
    )
    n_parts = n_groups * PARTS

    members = elements[ranges(lengths_to_offsets(set_sizes)[set_ids], sizes)]
    parts = (members >> np.uint64(33)).view(np.int64) * np.repeat(n_parts, sizes) >> 31
    part_hashes = splitmix64(ranges(bands << 40, n_parts))
    np.add.at(
        part_hashes, parts + np.repeat(lengths_to_offsets(n_parts)[:-1], sizes), members
    )
    by_group = part_hashes.reshape(-1, PARTS)
    keys = hashes_to_keys(
        splitmix64(
            sum(by_group[:, part_ids] for part_ids in _PART_COMBINATIONS.T).ravel()
        )
    )

    # One differing element in a group changes all but one of its signatures, and a second can change the last.
    max_distances = get_max_distance(
        sizes, np.where(sizes <= band_limits, sizes * 100 // threshold_pct, band_limits)
    )
    max_mismatches = (PARTS - 1) * np.minimum(max_distances, n_groups) + np.maximum(
        max_distances - n_groups, 0
    )
    return Signatures(keys, n_parts, set_ids, n_parts - max_mismatches)
