"""Split a batch of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from freguesia.llm.arrays import (
    flatten_binaries,
    splitmix64,
    lengths_to_offsets,
    ranges,
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbering(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return Words.numbering(
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _find_long_word_splits(
    data: np.ndarray, starts: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return split offsets every ``max_bytes`` within each word, rounded down to a UTF-8 character boundary."""
    n_splits = (np.diff(starts) - 1) // max_bytes
    splits = np.repeat(starts[:-1], n_splits) + max_bytes * ranges(1, n_splits)
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return splits


def split_before(
    texts: pa.Array, delimiters: bytes, max_bytes: int | None = None
) -> Words:
    """Split before each whitespace run that starts with one of ``delimiters``.

    Concatenating the words restores the text. If ``max_bytes`` is set, longer words are split into
    segments of roughly that size.
    """
    data, text_offsets = flatten_binaries(texts)
    splits = (
        np.flatnonzero(
            np.logical_or.reduce([data[2:] == delimiter for delimiter in delimiters])
        )
        + 2
    )
    prev_bytes = data[splits - 1]
    after_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[splits - 2], _WIDE_SPACE_BYTES
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[splits[(prev_bytes > 0x20) & ~after_multibyte_space]] = is_start[
        text_offsets
    ] = True
    if max_bytes:
        is_start[_find_long_word_splits(data, np.flatnonzero(is_start), max_bytes)] = (
            True
        )
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Words.numbering(words, np.searchsorted(starts, text_offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``window_size`` consecutive word hashes at each start offset."""
    hashes = word_hashes[starts]
    for offset in range(1, window_size):
        hashes = splitmix64(hashes) + word_hashes[starts + offset]
    return splitmix64(hashes)
