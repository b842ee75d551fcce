import itertools
import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freguesia.llm import queries
from freguesia.llm.packing import assemble_sequences, best_fit, pack
from freguesia.llm.tokenizing import TOKEN_DTYPE, tokenize_documents
from freguesia.llm.vocabularies import BYTE_BPE_FILE, get_vocabulary_path
from freguesia.llm.words import split_before
from freguesia.runtime import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column,
    documents,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(BYTE_BPE_FILE)))


def build_reference_chunks(
    tokenizer: Tokenizer, doc_ids: list, texts: list, max_tokens: int = 2048
) -> list[tuple]:
    rows = []
    for doc_id, text in zip(doc_ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        offsets = [0, *range(len(tokens), 0, -max_tokens)[::-1]]
        rows += [
            (doc_id, n, a, b - a, tokens[a:b].tobytes())
            for n, (a, b) in enumerate(itertools.pairwise(offsets))
        ]
    return rows


def get_validated_sequence_lengths(packed, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it is contiguous and within capacity."""
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert (
            offset == sequence_lengths.get(sequence_id, 0)
            and offset + length <= capacity
        )
        sequence_lengths[sequence_id] = offset + length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, limit",
    [(BYTE_BPE_FILE, 2048), (BYTE_BPE_FILE, 2), ("word_bpe_49k.json", 2048)],
)
def test_chunks_match_reference_tokenizer(spark, name, limit):
    texts = [
        *EDGE_CASE_TEXTS[: None if limit > 2 else -1],
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        " a" * 4095,
    ]
    ids = [None, *range(len(texts) - 3), 77, 77]
    chunks = tokenize_documents(
        with_conflicting_columns(documents(spark, texts, ids)),
        get_vocabulary_path(name),
        limit,
    )
    assert_same_rows(
        chunks,
        build_reference_chunks(
            Tokenizer.from_file(str(get_vocabulary_path(name))), ids, texts, limit
        ),
    )


@settings(max_examples=300, deadline=None)
@given(st.text(" \n\t  　\u0085\x1cas'1.é漢"))
def test_word_splitting_preserves_token_ids(tokenizer, text):
    words = split_before(to_string_array(text), b" \n")
    ids_per_word = [
        tokenizer.encode(word).ids
        for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    assert list(itertools.chain(*ids_per_word)) == tokenizer.encode(text).ids


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 20)):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max((n for n in bin_loads.values() if n + size <= 20), default=0)
        )
        bin_loads[bin_id] = offset + size


def test_corpus_packing_is_near_optimal(spark, medium, tokenizer):
    packed = queries.packing_plan(spark, medium)
    chunks = build_reference_chunks(
        tokenizer,
        *(read_column(medium, "documents", name) for name in ("doc_id", "text"))
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in chunks],
    )
    sequence_lengths = get_validated_sequence_lengths(packed, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_merges_underfilled_bins_across_partitions(wide):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(600)]
    chunks = with_conflicting_columns(
        create_small_df(wide, zip(lengths), "length long")
    )
    sequence_lengths = get_validated_sequence_lengths(
        pack(chunks, capacity=1000, partition_items=15), 1000
    )
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= math.ceil(sum(lengths) / 1000) + 1
    )


def test_chunks_with_invalid_length_remain_unassigned(spark):
    packed = pack(
        create_small_df(spark, [(None,), (0,), (11,), (10,), (10,)], "length long"),
        capacity=10,
    )
    assert (
        get_validated_sequence_lengths(packed.filter("sequence_id IS NOT NULL"), 10)
        == [10, 10]
        and packed.count() == 5
    )


def test_sequences_decode_to_source_documents(spark, tokenizer):
    texts = ["one two three four", "five", "six seven eight"]
    sequences = assemble_sequences(
        pack(
            tokenize_documents(
                documents(spark, texts), get_vocabulary_path(BYTE_BPE_FILE), 7
            ),
            7,
        )
    )
    decoded = [
        (tokenizer.decode(np.frombuffer(ids, TOKEN_DTYPE).tolist()), *metadata)
        for ids, *metadata in collect_rows(
            sequences.select("ids", "length", "documents", "offsets")
        )
    ]
    assert sorted(decoded) == [
        ("one two three four!five!", 7, [0, 1], [0, 5]),
        ("six seven eight!", 4, [2], [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_documents(documents(spark, []), get_vocabulary_path(BYTE_BPE_FILE))
        ).collect()
        == []
    )
