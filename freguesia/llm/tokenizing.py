"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import codecs
import json
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freguesia.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_binary_array,
)
from freguesia.llm.batches import (
    iter_chunk_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from freguesia.llm.words import Words, split_before

SEQUENCE_LENGTH = 2048
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 128 << 20
_ENTRY_BYTES = 140
# Matches a run of Latin letters, which a byte-level tokenizer never merges with a preceding newline or with
# trailing punctuation.
_PLAIN_WORD = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ſ]+)((?:[!-/:-@].*)?)", re.S)
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokenizing word by word is guaranteed to match tokenizing the full text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_isolated = all(
        re.fullmatch(r"[<\[]\S+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and added_tokens_are_isolated
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
    )


class _Encoder(dict):
    """Encodes texts as token ids, using a per-word cache when that gives identical results."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._n_bytes = 0
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge_letters = self._tokenizer.model.tokenize

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            packed = self._whole(word)
        elif match[1] or match[3]:
            packed = self[match[1]] + self[match[2]] + self[match[3]]
        else:
            tokens = self._merge_letters(
                codecs.charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
            )
            packed = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        self[word] = packed
        self._n_bytes += _ENTRY_BYTES + len(word) + len(packed)
        return packed

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._n_bytes > _CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        if self._by_word:
            segments = split_before(texts, b" \n")
            encode_segment = self.__getitem__
        else:
            segments = Words.numbering(texts, np.arange(len(texts) + 1))
            encode_segment = self._whole
        packed = list(
            map(encode_segment, segments.vocabulary.to_numpy(zero_copy_only=False))
        )
        n_tokens = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // TOKEN_DTYPE.itemsize
        )
        starts = lengths_to_offsets(n_tokens)[segments.codes]
        lengths = n_tokens[segments.codes]
        token_ids = np.frombuffer(b"".join(packed), TOKEN_DTYPE)
        return token_ids[ranges(starts, lengths)], list_sums(lengths, segments.offsets)


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-n_tokens // max_length)
    doc_indices = lengths_to_parent_indices(n_chunks)
    chunk_indices = ranges(0, n_chunks)
    ends = n_tokens[doc_indices] - max_length * (
        n_chunks[doc_indices] - 1 - chunk_indices
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per token chunk: the document id, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``eos_token_id`` is appended to every document, so
    a null or empty text yields one token. Only documents longer than ``max_length`` are split, and only their
    first chunk may be shorter than that. Rows with null or duplicate ids are kept.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for doc_ids, texts in (batch.columns for batch in batches):
            encoder = encoder or _Encoder(tokenizer_broadcast.value, by_word)
            for row_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
                token_ids, n_tokens = encoder.encode(texts[row_slice])
                ids_with_eos = np.insert(token_ids, np.cumsum(n_tokens), eos_token_id)
                yield _split_into_chunks(
                    doc_ids[row_slice], ids_with_eos, n_tokens + 1, max_length
                )

    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = (
        f"id {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return input_df.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )
