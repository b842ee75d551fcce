import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.llm import queries
from freguesia.llm.piece_lattice import Pieces
from freguesia.llm.piece_sampling import decode, decode_ids, encode, sample_ids
from freguesia.llm.vocabularies import SENTENCEPIECE_FILE, get_vocabulary_path
from freguesia.runtime import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column,
    documents,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def pieces() -> Pieces:
    return Pieces.load(get_vocabulary_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(get_vocabulary_path(SENTENCEPIECE_FILE))
    )


@pytest.mark.parametrize("alpha", [0, 0.1, 0.5])
def test_samples_match_exact_distribution(pieces, processor, alpha):
    def iter_segmentations(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in iter_segmentations(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * pieces.log_probabilities[list(ids)].sum())
        for ids in iter_segmentations("▁été▁ring")
    }
    n_samples = 40_000
    samples = sample_ids(
        pieces,
        alpha,
        to_string_array(*["été ring"] * n_samples),
        pa.array(range(n_samples)),
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * math.sqrt(expected) + 3


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text() | st.text(" \n▁é漢a"), min_size=1, max_size=5))
def test_arbitrary_texts_round_trip(pieces, texts):
    ids = sample_ids(pieces, 0.2, to_string_array(*texts), pa.array(range(len(texts))))
    assert decode_ids(pieces, ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_words_round_trip(pieces):
    texts = ["a" * 1_000_000, "é漢🙂" * 100_000]
    ids = sample_ids(pieces, 0.2, to_string_array(*texts), pa.array([1, 2]))
    assert decode_ids(pieces, ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_texts_round_trip(spark, pieces):
    encoded = encode(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), pieces
    )
    decoded = decode(encoded, pieces, into="back").select("text", "back", "lossless")
    assert_same_rows(decoded, [(text, text, True) for text in EDGE_CASE_TEXTS])


def test_sentencepiece_library_decodes_sampled_corpus(spark, small, processor):
    texts = dict(
        zip(
            read_column(small, "documents", "doc_id"),
            read_column(small, "documents", "text"),
        )
    )
    rows = collect_rows(queries.sampled_segmentations(spark, small))
    assert {doc_id: processor.decode(ids) for doc_id, _, _, ids in rows} == texts
    assert all(lossless and n_pieces == len(ids) for _, n_pieces, lossless, ids in rows)


def test_sampling_depends_only_on_key_text_and_seed(spark, pieces):
    def collect_samples(docs, seed: int = 0) -> list[tuple]:
        return collect_rows(
            encode(docs, pieces, seed=seed).select("doc_id", "piece_ids")
        )

    docs = documents(spark, [generate_text(0, 200)] * 6, [1, 1, 2, 3, None, None])
    baseline = collect_samples(docs.coalesce(1))
    assert len({tuple(ids) for _, ids in baseline}) == 4
    assert_same_rows(collect_samples(docs.repartition(5)), baseline)
    assert dict(collect_samples(docs, seed=1))[2] != dict(baseline)[2]


def test_decode_handles_special_and_invalid_ids(spark, pieces, processor):
    word_id = processor.piece_to_id("▁word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    cases = [
        ([1, word_id, 2], "word"),
        ([], ""),
        (None, None),
        ([word_id, None, -5, 10**6, invalid_byte_id], "word����"),
    ]
    df = create_small_df(spark, cases, "piece_ids array<int>, expected string")
    assert all(row.text == row.expected for row in decode(df, pieces).collect())


def test_empty_input_returns_no_rows(spark, pieces):
    assert decode(encode(documents(spark, []), pieces), pieces).collect() == []
