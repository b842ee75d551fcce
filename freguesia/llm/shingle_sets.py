"""Executor-side logic for the Jaccard join: sketching word shingle sets and computing their exact similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from freguesia.llm import partenum
from freguesia.llm.arrays import (
    KeyGroups,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from freguesia.llm.key_counts import Block
from freguesia.llm.words import hash_windows

SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "probes": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)
EDGE_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be at least 1, and the percentage from 1 to 100."
            )

    def _sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted, deduplicated shingle hashes and their count."""
        lengths = block.lengths
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, self.width), 0)
        text_starts = lengths_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[ranges(text_starts, lengths)] = block.words
        n_windows = np.maximum(padded_lengths - self.width + 1, 0)
        hashes = hash_windows(padded, ranges(text_starts, n_windows), self.width)

        offsets = lengths_to_offsets(n_windows)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][n_windows > 0]] = True
        return hashes[is_first_occurrence], list_sums(is_first_occurrence, offsets)

    def signatures(self, block: Block) -> np.ndarray:
        return partenum.compute_signatures(*self._sets(block), self.percent).keys

    def sketch(self, block: Block, signature_counts: np.ndarray) -> pa.Table:
        """Build one sketch row per document. Only documents with a possible match get a shingle set fingerprint.

        Within the block, probes and shingles are stored only on the row with the minimum id for each fingerprint.
        """
        shingles, sizes = self._sets(block)
        signatures = partenum.compute_signatures(shingles, sizes, self.percent)
        keys, doc_indices = signatures.probes(
            KeyGroups(signatures.keys).spread(signature_counts)
        )
        n_probes = np.bincount(doc_indices, minlength=len(sizes))
        key_offsets = lengths_to_offsets(n_probes)
        set_offsets = lengths_to_offsets(sizes)

        fingerprints, probes, sets = ([None] * len(sizes) for _ in range(3))
        seen_fingerprints = set()
        id_order = pc.sort_indices(block.ids).to_numpy()[
            : len(sizes) - block.ids.null_count
        ]
        for row in id_order[n_probes[id_order] > 0].tolist():
            packed_set = shingles[set_offsets[row] : set_offsets[row + 1]].tobytes()
            fingerprints[row] = xxhash.xxh3_128_digest(packed_set)
            if fingerprints[row] not in seen_fingerprints:
                seen_fingerprints.add(fingerprints[row])
                probes[row], sets[row] = (
                    np.unique(keys[key_offsets[row] : key_offsets[row + 1]]),
                    packed_set,
                )
        return pa.table(
            [block.ids, sizes, fingerprints, probes, sets], schema=SKETCH_SCHEMA
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare each document with the indexed (``resident``) documents that share a probe key with it.

        Pairs already in the same connected component are skipped. The result links each document to the
        minimum id in its component, omitting self-edges, so it has fewer rows than the tile.
        """
        tile = tile.sort_by([("resident", "descending"), ("id", "ascending")])
        index = _PrefixIndex(tile)
        sets = _DenseIdSets(tile["shingles"].to_pylist())
        ids = tile["id"].to_numpy()
        component_ids = ids.copy()
        for row in range(len(ids)):
            candidates = index.residents_before(row)
            batch_size = 4
            while len(
                candidates := candidates[
                    component_ids[candidates] != component_ids[row]
                ]
            ):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                intersection_sizes = sets.intersections(row, batch)
                union_sizes = sets.sizes[row] + sets.sizes[batch] - intersection_sizes
                matches = batch[100 * intersection_sizes >= self.percent * union_sizes]
                if len(matches):
                    merged_ids = np.append(component_ids[matches], component_ids[row])
                    component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
        return pa.table(
            [ids[ids != component_ids], component_ids[ids != component_ids]],
            schema=EDGE_SCHEMA,
        )


class _PrefixIndex:
    """Inverted index from probe key to a tile's ``resident`` rows, which must come first in the tile."""

    def __init__(self, tile: pa.Table):
        probes = tile["probes"].combine_chunks()
        keys = probes.flatten().to_numpy()
        lengths = probes.value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(lengths)
        self._n_residents = pc.sum(tile["resident"]).as_py()
        order = np.argsort(keys[: self._offsets[self._n_residents]])
        self._holders = lengths_to_parent_indices(lengths)[order]
        self._starts = np.searchsorted(keys[order], keys)
        self._counts = np.searchsorted(keys[order], keys, "right") - self._starts

    def residents_before(self, row: int) -> np.ndarray:
        probe_slice = slice(self._offsets[row], self._offsets[row + 1])
        is_candidate = np.zeros(self._n_residents, bool)
        is_candidate[
            self._holders[ranges(self._starts[probe_slice], self._counts[probe_slice])]
        ] = True
        return np.flatnonzero(is_candidate[:row])


class _DenseIdSets:
    """Sets with elements encoded as dense ids, so that one set can be intersected with many using a bitmap."""

    def __init__(self, packed_sets: list[bytes]):
        self.sizes = np.array([len(packed_set) // 8 for packed_set in packed_sets])
        self._offsets = lengths_to_offsets(self.sizes)
        unique_hashes, self._numbers = np.unique(
            np.frombuffer(b"".join(packed_sets), np.uint64), return_inverse=True
        )
        self._marked = np.zeros(len(unique_hashes), bool)

    def intersections(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        element_ids = self._numbers[self._offsets[row] : self._offsets[row + 1]]
        self._marked[element_ids] = True
        hits = self._marked[
            self._numbers[ranges(self._offsets[other_rows], self.sizes[other_rows])]
        ]
        self._marked[element_ids] = False
        return list_sums(hits, lengths_to_offsets(self.sizes[other_rows]))
