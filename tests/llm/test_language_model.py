import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freguesia.llm.arrays import (
    decode_varints,
    compress_ints,
    encode_varints,
    decompress_ints,
)
from freguesia.llm.key_counts import WordBlocks, hashes_to_keys
from freguesia.llm.language_model import NgramModel, score_leave_one_out
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(text: str | None, corpus: list[str | None], order: int) -> tuple:
    def tokenize_and_pad(doc_text: str | None) -> tuple:
        return (None,) * order + tuple(split_lowercase_words(doc_text))

    counts = Counter(
        words[end - n : end]
        for words in map(tokenize_and_pad, corpus)
        for end in range(order, len(words) + 1)
        for n in range(1, order + 1)
    )
    counts[()] = max(
        sum(len(split_lowercase_words(doc_text)) for doc_text in corpus), 1
    )
    words = tokenize_and_pad(text)
    backoff_steps = []
    log_score = 0.0
    for end in range(order + 1, len(words) + 1):
        ngram = next(
            words[end - n : end]
            for n in range(order, -1, -1)
            if counts[words[end - n : end]]
        )
        backoff_steps.append(order - len(ngram))
        log_score += math.log(
            0.4 ** backoff_steps[-1]
            * (counts[ngram] if ngram else 1)
            / counts[ngram[:-1]]
        )
    perplexity = math.exp(-log_score / len(backoff_steps)) if backoff_steps else None
    return (
        len(backoff_steps),
        sum(map(bool, backoff_steps)),
        backoff_steps.count(order),
        log_score,
        perplexity,
    )


def test_score_matches_manual_calculation(spark):
    model = NgramModel.fit(documents(spark, ["a b c", "a b d"]))
    ((_, *counts, log_score, _),) = collect_rows(
        model.score(documents(spark, ["A b c b x"]))
    )
    assert counts == [5, 2, 1]
    assert log_score == pytest.approx(
        math.log(1 * 1 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4**3 / 6))
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force(spark, order):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(n % 9, 150, vocabulary=12) for n in range(12)),
        generate_text(1, 3000),
    ]
    ids = [None, 7, 7, *range(10, 7 + len(texts))]
    docs = with_conflicting_columns(documents(spark, texts, ids)).repartition(5)
    expected = [
        (ids[n], *brute_force(text, texts[:n] + texts[n + 1 :], order))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(score_leave_one_out(docs, order, keys_per_bucket=2000), expected)


def test_saved_model_scores_new_documents(spark, tmp_path):
    corpus = [generate_text(n, 400, vocabulary=20) for n in range(8)]
    NgramModel.fit(documents(spark, corpus).repartition(3), keys_per_bucket=1500).save(
        f"{tmp_path}/model"
    )
    scores = NgramModel.load(spark, f"{tmp_path}/model").score(
        documents(spark, [*EDGE_CASE_TEXTS, corpus[0]])
    )
    assert_same_rows(
        scores,
        [
            (n, *brute_force(t, corpus, 3))
            for n, t in enumerate([*EDGE_CASE_TEXTS, corpus[0]])
        ],
    )


def test_handles_empty_corpus(spark):
    assert score_leave_one_out(documents(spark, [])).count() == 0
    scores = NgramModel.fit(documents(spark, [])).score(documents(spark, ["a b"]))
    assert_same_rows(scores, [(0, *brute_force("a b", [], 3))])


def test_hot_key_is_preaggregated_per_block(spark):
    blocks = WordBlocks(
        documents(spark, ["hot " * 50] * 200), "doc_id", "text", block_bytes=4000
    )
    slices = blocks.count(
        lambda block: hashes_to_keys(block.words), n_buckets=4
    ).slices.toArrow()
    counts = decode_varints(slices["counts"].combine_chunks())
    assert len(counts) == len(slices) >= 10 and counts.sum() == 10_000


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_encodings_round_trip(values):
    assert decompress_ints(compress_ints(np.array(values, np.int64))).tolist() == values
    midpoint = len(values) // 2
    encoded = encode_varints(
        np.array(values, np.int64), np.array([0, midpoint, len(values)])
    )
    assert [decode_varints(encoded[n : n + 1]).tolist() for n in (0, 1)] == [
        values[:midpoint],
        values[midpoint:],
    ]
