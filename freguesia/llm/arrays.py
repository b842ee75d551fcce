"""NumPy building blocks for the code that runs inside tasks.

Many short lists are held as one flat array of values, in which list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import zstandard


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + length - 1`` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans; 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each list as one binary value that holds the bytes of its values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binaries(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary values or texts, and the offsets of each among them."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each list of mostly small non-negative integers as one binary value, seven bits to a byte (LEB128)."""
    wide = np.flatnonzero(values > 0x7F)
    n_leading = np.searchsorted(1 << np.arange(7, 63, 7), values[wide], "right")
    last_bytes = values.astype(np.uint8)
    last_bytes[wide] = values[wide] >> 7 * n_leading
    leading = (
        np.repeat(values[wide], n_leading) >> 7 * ranges(0, n_leading) | 0x80
    ).astype(np.uint8)
    data = np.insert(last_bytes, np.repeat(wide, n_leading), leading)
    return to_binary_array(
        data, offsets + lengths_to_offsets(n_leading)[np.searchsorted(wide, offsets)]
    )


def decode_varints(binaries: pa.Array) -> np.ndarray:
    """The integers of all lists, one after another."""
    data, _ = flatten_binaries(binaries)
    leading = np.flatnonzero(data > 0x7F)
    values = np.delete(data, leading).astype(np.int64)
    owners = leading - np.arange(len(leading))
    wide, n_leading = np.unique(owners, return_counts=True)
    values[wide] <<= 7 * n_leading
    np.add.at(
        values,
        owners,
        (data[leading] & 0x7F).astype(np.int64) << 7 * ranges(0, n_leading),
    )
    return values


def compress_ints(values: np.ndarray) -> bytes:
    """Compress a long list of non-negative integers byte plane by byte plane, so that unused high bits cost nothing."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


class KeyGroups:
    """A group-by on integer keys: the sorted ``distinct`` keys and their ``counts``."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        in_order = keys[self._order]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = in_order[1:] != in_order[:-1]
        self._starts = np.flatnonzero(is_first)
        self.distinct = in_order[self._starts]
        self.counts = np.diff(self._starts, append=len(keys))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per original key into one per distinct key."""
        return np.add.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Hand one value per distinct key back to the original keys."""
        spread = np.empty(len(self._order), values.dtype)
        spread[self._order] = np.repeat(values, self.counts)
        return spread


def count_within_groups(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each hash, how often its owner holds it."""
    tally = KeyGroups(keys.view(np.uint64) ^ splitmix64(owners))
    return tally.spread(tally.counts)
