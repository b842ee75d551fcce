"""Word segmentation lattices over a SentencePiece vocabulary, with exact sampling."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from freguesia.llm.arrays import flatten_binaries, lengths_to_offsets, ranges

SPACE_MARK = "▁"
REPLACEMENT = "�".encode()

_ODDS_BITS = 31


@dataclass(frozen=True)
class Pieces:
    """A vocabulary indexed by id, with a trie over the UTF-8 bytes of its non-special pieces.

    State 0 is the root. State ``n + 1`` is reached by the transition ``trie_steps[n]``, encoded as
    ``256 * state + byte``, and matches the piece ``trie_pieces[n]``, or -1 if there is none.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    prefix: str
    trie_steps: pa.Array
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, model_file: str | Path) -> "Pieces":
        """Load a SentencePiece model, which must have byte fallback.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so their
        probabilities are derived from rank using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_pieces)):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        ids = list(range(model.get_piece_size()))
        special = {i: b"" for i in ids if model.is_control(i) or model.is_unused(i)}
        special |= {i: bytes([byte]) for byte, i in enumerate(byte_pieces)} | {
            model.unk_id(): REPLACEMENT
        }
        surface_forms = [
            special.get(i, model.id_to_piece(i).replace(SPACE_MARK, " ").encode())
            for i in ids
        ]
        piece_to_id = {surface_forms[i]: i for i in ids if i not in special}
        if any(b" " in piece.lstrip(b" ") for piece in piece_to_id):
            raise ValueError("Pieces that span several words are not supported.")

        scores = np.array(model.get_score(list(piece_to_id.values())))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[list(piece_to_id.values())] = scores

        prefixes = sorted(
            {piece[:n] for piece in piece_to_id for n in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        return cls(
            spellings=pa.array(surface_forms, pa.binary()),
            log_probabilities=log_probabilities,
            byte_pieces=np.array(byte_pieces, np.int32),
            unknown=model.unk_id(),
            prefix=(
                " " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else ""
            ),
            trie_steps=pa.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
            ),
            trie_pieces=np.array(
                [piece_to_id.get(prefix, -1) for prefix in prefixes[1:]], np.int32
            ),
        )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece within a word. Unknown characters fall back to bytes."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        matches = []
        while len(starts) or not matches:
            transitions = pc.index_in(
                256 * states + data[starts + length], self.trie_steps
            )
            transitions = transitions.fill_null(-1).to_numpy()
            length = length + 1
            starts = starts[transitions >= 0]
            transitions = transitions[transitions >= 0]
            pieces = self.trie_pieces[transitions]
            matches.append(
                (starts[pieces >= 0], starts[pieces >= 0] + length, pieces[pieces >= 0])
            )
            has_next_byte = starts + length < word_ends[starts]
            starts = starts[has_next_byte]
            states = transitions[has_next_byte] + np.int64(1)

        starts, ends, pieces = map(np.concatenate, zip(*matches))
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        is_piece = np.zeros(len(data) + 1, bool)
        is_piece[
            char_indices[starts][char_indices[starts] == char_indices[ends - 1]]
        ] = True
        oov_positions = np.flatnonzero(~is_piece[char_indices])
        fallback = (
            oov_positions,
            oov_positions + 1,
            self.byte_pieces[data[oov_positions]],
        )
        return tuple(map(np.concatenate, zip((starts, ends, pieces), fallback)))


class Lattice:
    """Segmentation lattices for a batch of words, after forward filtering.

    Node ``n`` follows the ``n``-th byte of the concatenated words, and node 0 represents the start of any word.
    Edge ``e`` starts at ``sources[e]`` and is labelled with ``pieces[e]``, which is ``lengths[e]`` bytes long.
    """

    def __init__(self, words: pa.Array, vocabulary: Pieces, alpha: float):
        data, offsets = flatten_binaries(words)
        self.last_nodes = offsets[1:]
        self.word_lengths = np.diff(offsets)
        depths = ranges(0, self.word_lengths)
        starts, ends, pieces = vocabulary.occurrences(data, offsets)
        by_end = np.argsort(ends, kind="stable")
        starts = starts[by_end]
        ends = ends[by_end]
        self.pieces = pieces[by_end]
        self.sources = np.where(depths[starts] > 0, starts, 0)
        self.lengths = ends - starts
        n_edges = np.bincount(ends, minlength=len(data) + 1)
        self._first_edges = lengths_to_offsets(n_edges)

        weights = alpha * vocabulary.log_probabilities[self.pieces]
        forward = np.zeros(len(data) + 1)
        reachable = np.flatnonzero(n_edges)
        by_depth = reachable[np.argsort(depths[reachable - 1], kind="stable")]
        for nodes in np.split(
            by_depth, np.flatnonzero(np.diff(depths[by_depth - 1])) + 1
        ):
            edges = ranges(self._first_edges[nodes], n_edges[nodes])
            path_scores = forward[self.sources[edges]] + weights[edges]
            forward[nodes] = np.logaddexp.reduceat(
                path_scores, lengths_to_offsets(n_edges[nodes])[:-1]
            )

        # Fixed-point probabilities sum exactly, so a sample does not depend on the other words in the batch.
        edge_probabilities = np.exp(forward[self.sources] + weights - forward[ends])
        self._odds_before = lengths_to_offsets(
            (edge_probabilities * (1 << _ODDS_BITS)).astype(np.int64)
        )

    def draw_edges_into(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Run one backward step: sample an incoming edge per node, in proportion to its total path weight."""
        edges = self._first_edges[nodes]
        low = self._odds_before[edges]
        high = self._odds_before[self._first_edges[nodes + 1]]
        samples = low + (
            (random_bits >> np.uint64(64 - _ODDS_BITS)).view(np.int64) * (high - low)
            >> _ODDS_BITS
        )
        active = np.flatnonzero(self._odds_before[edges + 1] <= samples)
        while len(active):
            edges[active] += 1
            active = active[self._odds_before[edges[active] + 1] <= samples[active]]
        return edges
