"""Count hashed keys across a corpus and join the counts back to each occurrence.

This is ``keys JOIN (SELECT key, count(*) FROM keys GROUP BY key)`` for tables with several keys per word of
text. One Spark row per key would shuffle many times the corpus size, so keys are packed into binary columns:

1. The corpus is stored as *blocks*, each holding a few megabytes of whole documents.
2. Each block explodes and counts its keys, then splits the result by hash range into one *slice* per bucket.
3. Each *bucket* aggregates its slices into one partition of the count table, and joins that to the slices.
4. The counts are shuffled back to their source blocks.

Pre-aggregation means a block emits each key only once, so frequent keys cause no skew. Blocks and buckets
have a fixed size, and their number grows with the corpus. Slices shrink as the corpus grows, down to one key
per row as in the plain join, so encoding and decoding are always vectorised across slices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freguesia.llm.arrays import (
    KeyGroups,
    flatten_binaries,
    decode_varints,
    lengths_to_offsets,
    compress_ints,
    to_binary_array,
    encode_varints,
    decompress_ints,
)
from freguesia.llm.batches import (
    iter_chunk_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from freguesia.llm.frames import (
    StagingTable,
    repartition_and_group,
    count_partitions,
    materialise,
)
from freguesia.llm.words import hash_strings, split_words

# With a trillion distinct keys, one in 70,000 has a hash collision and shares its count with another key.
KEY_BITS = 56
BLOCK_BYTES = 5 << 20
KEYS_PER_BUCKET = 2_500_000

_BLOCK_SCHEMA = (
    "ids array<long>, n_words long, lengths binary, codes binary, vocabulary binary"
)
_LOW_BITS_DTYPE = np.dtype("<u4")
_SLICE_KEY_FIELDS = {"bucket": pa.int64(), "block": pa.int64()}
_SLICE_SCHEMA = pa.schema(
    _SLICE_KEY_FIELDS | dict.fromkeys(("low_bits", "high_steps", "counts"), pa.binary())
)
_JOINED_SCHEMA = pa.schema(_SLICE_KEY_FIELDS | {"counts": pa.binary()})


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


@dataclass(frozen=True)
class Block:
    """A batch of tokenised documents: their ``ids``, ``lengths`` in words, and ``words`` as 64-bit hashes."""

    ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        words = np.frombuffer(row["vocabulary"], np.uint64)[
            decompress_ints(row["codes"])
        ]
        return cls(
            pa.array(row["ids"], pa.int64()), decompress_ints(row["lengths"]), words
        )


def _encode_block(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(texts))
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "n_words": [len(words.codes)],
            "lengths": [compress_ints(words.lengths)],
            "codes": [compress_ints(words.codes)],
            "vocabulary": [hash_strings(words.vocabulary).tobytes()],
        }
    )


def _encode_slices(
    block_id: int | None, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Encode sorted keys and their counts as one slice per bucket.

    The low 32 bits are effectively random and stored as is; the high bits are delta-encoded. Most keys occur
    once, so the lowest bit of each delta flags a repeated key, and only those keys' counts are stored.
    """
    buckets = keys // ((1 << KEY_BITS) // n_buckets + 1)
    high_bits = keys >> 32
    is_repeated = counts > 1
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(keys))
    deltas = np.diff(high_bits, prepend=0)
    deltas[starts] = high_bits[starts]
    packed = (
        to_binary_array(keys.astype(_LOW_BITS_DTYPE), offsets),
        encode_varints(deltas << 1 | is_repeated, offsets),
        encode_varints(counts[is_repeated], lengths_to_offsets(is_repeated)[offsets]),
    )
    return pa.record_batch(
        [buckets[starts], [block_id] * len(starts), *packed], schema=_SLICE_SCHEMA
    )


def _decode_slices(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and counts of all slices, and each slice's offset into them."""
    low_bytes, byte_offsets = flatten_binaries(slices["low_bits"].combine_chunks())
    offsets = byte_offsets // _LOW_BITS_DTYPE.itemsize
    flagged_deltas = decode_varints(slices["high_steps"].combine_chunks())
    prefix_sums = lengths_to_offsets(flagged_deltas >> 1)
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    counts = np.ones(len(high_bits), np.int64)
    counts[flagged_deltas & 1 == 1] = decode_varints(slices["counts"].combine_chunks())
    return high_bits << 32 | low_bytes.view(_LOW_BITS_DTYPE), counts, offsets


def _self_join(slices: pa.Table) -> pa.Table:
    keys, counts, offsets = _decode_slices(slices)
    key_groups = KeyGroups(keys)
    return _with_counts(slices, key_groups.spread(key_groups.sum(counts)), offsets)


def _join_to_table(slices: pa.Table, table: pa.Table) -> pa.Table:
    keys, counts, offsets = _decode_slices(pa.concat_tables([slices, table]))
    offsets = offsets[: len(slices) + 1]
    key_groups = KeyGroups(keys)
    counts[: offsets[-1]] = 0
    return _with_counts(
        slices, key_groups.spread(key_groups.sum(counts))[: offsets[-1]], offsets
    )


def _with_counts(slices: pa.Table, counts: np.ndarray, offsets: np.ndarray) -> pa.Table:
    return pa.table(
        [slices["bucket"], slices["block"], encode_varints(counts, offsets)],
        schema=_JOINED_SCHEMA,
    )


@dataclass(frozen=True)
class KeyCounts:
    """Keys and their counts, partitioned into ``n_buckets`` equal hash ranges."""

    slices: DataFrame
    n_buckets: int

    def _by_bucket(self) -> GroupedData:
        return repartition_and_group(self.slices, self.n_buckets, "bucket")

    def added_up(self) -> "KeyCounts":
        """Aggregate into the count table: one slice per bucket, with one total per distinct key."""
        n_buckets = self.n_buckets

        def aggregate_bucket(slices: pa.Table) -> pa.Table:
            keys, counts, _ = _decode_slices(slices)
            key_groups = KeyGroups(keys)
            return pa.table(
                _encode_slices(
                    None, key_groups.distinct, key_groups.sum(counts), n_buckets
                )
            )

        return KeyCounts(
            self._by_bucket().applyInArrow(
                aggregate_bucket, from_arrow_schema(_SLICE_SCHEMA)
            ),
            n_buckets,
        )

    def joined_to(self, table: "KeyCounts") -> DataFrame:
        """Look up the counts of each slice's keys in ``table``, using 0 for missing keys."""
        if table.n_buckets != self.n_buckets:
            raise ValueError("Both sides of the join need the same number of buckets.")
        cogrouped = self._by_bucket().cogroup(table._by_bucket())
        return cogrouped.applyInArrow(_join_to_table, from_arrow_schema(_JOINED_SCHEMA))

    def joined_to_itself(self) -> DataFrame:
        """Compute ``joined_to(added_up())`` in a single shuffle."""
        return self._by_bucket().applyInArrow(
            _self_join, from_arrow_schema(_JOINED_SCHEMA)
        )


class WordBlocks:
    """A corpus staged in shared storage as tokenised blocks, with ASCII letters lowercased."""

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in (batch.columns for batch in batches):
                for chunk in iter_chunk_slices(texts, block_bytes):
                    yield _encode_block(ids[chunk], texts[chunk])

        limit_arrow_batch_size(docs.sparkSession)
        input_df = docs.select(
            F.col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
        blocks = input_df.mapInArrow(to_blocks, _BLOCK_SCHEMA)
        self._stage = StagingTable(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        self._table = self._stage.rows
        self._n_blocks, n_words = self._table.agg(
            F.count("*"), F.sum("n_words")
        ).first()
        self.n_words = n_words or 0

    def discard(self) -> None:
        """Delete the staged blocks. Call this only after all dependent results have been computed."""
        self._stage.discard()

    def buckets_for(
        self, keys_per_word: int, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> int:
        return count_partitions(self.n_words * keys_per_word, keys_per_bucket)

    def count(
        self, extract_keys: Callable[[Block], np.ndarray], n_buckets: int
    ) -> KeyCounts:
        """Count the keys returned by ``extract_keys`` within each block."""

        def to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (row,) in (
                batch.slice(i, 1).to_pylist()
                for batch in batches
                for i in range(len(batch))
            ):
                keys, counts = np.unique(
                    extract_keys(Block.from_row(row)), return_counts=True
                )
                yield _encode_slices(row["block"], keys, counts, n_buckets)

        return KeyCounts(
            self._table.mapInArrow(to_slices, from_arrow_schema(_SLICE_SCHEMA)),
            n_buckets,
        )

    def finish(
        self,
        joined_counts: DataFrame,
        summarise: Callable[[Block, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Call ``summarise`` with each block and the joined counts of its distinct keys, in key order."""

        def summarise_block(blocks: pa.Table, counts: pa.Table) -> pa.Table:
            (row,) = blocks.to_pylist()
            return summarise(
                Block.from_row(row),
                decode_varints(counts.sort_by("bucket")["counts"].combine_chunks()),
            )

        # Materialise the counts to free the key shuffle files, which are the largest, before shuffling the blocks.
        inputs = self._table, materialise(joined_counts)
        blocks, counts = (
            repartition_and_group(df, max(self._n_blocks, 1), "block") for df in inputs
        )
        return blocks.cogroup(counts).applyInArrow(
            summarise_block, from_arrow_schema(schema)
        )
