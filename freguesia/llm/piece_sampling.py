"""Sampled SentencePiece segmentations for subword regularisation (Kudo, 2018), and lossless decoding.

Segmentations are drawn by forward filtering and backward sampling, with probability proportional to the product
of their piece probabilities raised to ``alpha``. Each random number is a hash of the seed, the row key and the
position in the text. A row's segmentation is therefore deterministic across clusters, partitions and
task retries.

Texts are not normalised, and out-of-vocabulary characters fall back to byte pieces, as does a literal U+2581.
Decoding therefore returns the original text exactly. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.arrays import (
    list_sums,
    splitmix64,
    lengths_to_offsets,
    to_list_array,
)
from freguesia.llm.batches import Kernel, map_chunks, sanitize_text
from freguesia.llm.frames import with_derived
from freguesia.llm.piece_lattice import Lattice, Pieces
from freguesia.llm.words import split_before

ALPHA = 0.5
# Forward filtering takes one step per byte of the longest word, so longer runs without a space are sampled in
# chunks of this size. Pieces never cross a chunk boundary.
LATTICE_BYTES = 4096

_IDS_TYPE = pa.list_(pa.int32())
_CHECKED_IDS_TYPE = pa.struct({"ids": _IDS_TYPE, "lossless": pa.bool_()})


def sample_ids(
    pieces: Pieces, alpha: float, texts: pa.Array, row_seeds: pa.Array
) -> pa.ListArray:
    """Sample a segmentation for each text in a batch and return its piece ids."""
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""),
        texts,
        pc.binary_join_element_wise(pieces.prefix, texts, ""),
    )
    words = split_before(prefixed, b" ", LATTICE_BYTES)
    lattice = Lattice(words.vocabulary, pieces, alpha)

    word_offsets = lengths_to_offsets(lattice.word_lengths[words.codes])
    text_offsets = word_offsets[words.offsets]
    rng_streams = np.repeat(
        splitmix64(row_seeds.to_numpy()).view(np.int64) - text_offsets[:-1],
        words.lengths,
    )
    nodes = lattice.last_nodes[words.codes]
    positions = word_offsets[1:]
    piece_ids = np.full(word_offsets[-1], -1, np.int32)
    while len(nodes):
        edges = lattice.draw_edges_into(nodes, splitmix64(rng_streams + positions))
        nodes = lattice.sources[edges]
        positions = positions - lattice.lengths[edges]
        piece_ids[positions] = lattice.pieces[edges]
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        positions = positions[active]
        rng_streams = rng_streams[active]
    return to_list_array(
        piece_ids[piece_ids >= 0],
        lengths_to_offsets(list_sums(piece_ids >= 0, text_offsets)),
    )


def decode_ids(pieces: Pieces, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids in a batch to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(pieces.spellings)), ids, pieces.unknown)
    offsets = pa.array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    surface_forms = pa.ListArray.from_arrays(
        offsets, pieces.spellings.take(ids), mask=id_lists.is_null()
    )
    joined = pc.binary_join(surface_forms, b"")
    without_prefix = pc.binary_replace_slice(joined, 0, len(pieces.prefix), b"")
    return pc.if_else(pc.starts_with(joined, pieces.prefix), without_prefix, joined)


def _sample_and_check(
    pieces: Pieces, alpha: float, texts: pa.Array, row_seeds: pa.Array
) -> pa.Array:
    ids = sample_ids(pieces, alpha, texts, row_seeds)
    lossless = pc.equal(decode_ids(pieces, ids), texts.cast(pa.binary()))
    return pa.StructArray.from_arrays([ids, lossless], type=_CHECKED_IDS_TYPE)


def _with_broadcast_vocabulary(
    spark: SparkSession, kernel: Kernel, pieces: Pieces, *args: float
) -> Callable[[], Kernel]:
    """Broadcast the vocabulary as plain arrays and return a factory that binds it to ``kernel`` in each task."""
    broadcast_vocab = spark.sparkContext.broadcast(vars(pieces))
    return lambda: partial(kernel, Pieces(**broadcast_vocab.value), *args)


def encode(
    docs: DataFrame,
    pieces: Pieces,
    alpha: float = ALPHA,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``piece_ids`` and ``lossless``, which flags whether the ids round-trip to the input text.

    An ``alpha`` of 0 samples segmentations uniformly, and a large one picks the most likely. Use a different
    ``seed`` for each epoch. A null text yields null and an empty text yields no ids. Rows with the same text
    and key, including null keys, get the same ids.
    """
    sampler = _with_broadcast_vocabulary(
        docs.sparkSession, _sample_and_check, pieces, alpha
    )
    row_seeds = F.xxhash64(F.lit(seed).cast("long"), F.col(key_column).cast("string"))
    sampled = map_chunks(
        sampler, _CHECKED_IDS_TYPE, sanitize_text(text_column), row_seeds
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "piece_ids": F.when(F.col(text_column).isNotNull(), result.ids),
            "lossless": result.lossless,
        }

    return with_derived(docs, sampled, build_columns)


def decode(
    df: DataFrame, pieces: Pieces, ids_column: str = "piece_ids", into: str = "text"
) -> DataFrame:
    """Add or replace the ``into`` column with the decoded text, or null for a null id list.

    Control pieces decode to an empty string. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoded = map_chunks(
        _with_broadcast_vocabulary(df.sparkSession, decode_ids, pieces),
        pa.binary(),
        F.col(ids_column),
    )
    return df.withColumn(into, F.make_valid_utf8(decoded.cast("string")))
