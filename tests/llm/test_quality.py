import re
from collections import Counter

import numpy as np
import pytest

from freguesia.llm import quality_rules, queries
from freguesia.llm.label_model import Accuracies
from freguesia.llm.quality_classifier import QualityClassifier
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def compute_reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_keep_rate_by_label(
    kept_by_id: dict[int, bool], data_dir: str
) -> list[float]:
    labels = list(
        zip(
            read_column(data_dir, "labels", "doc_id"),
            read_column(data_dir, "labels", "quality"),
        )
    )
    return [
        np.mean(
            [
                kept_by_id[n]
                for n, quality in labels
                if quality == label and n in kept_by_id
            ]
        )
        for label in (0, 1)
    ]


def test_expectation_maximisation_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.98, 0.6])
    specificity = np.array([0.5, 0.9, 0.7, 0.3, 0.45])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    fitted = Accuracies.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.good_share == pytest.approx(0.7, abs=0.02)
    assert np.append(fitted.on_good, fitted.on_junk) == pytest.approx(
        np.append(sensitivity, specificity), abs=0.02
    )


def test_base_signals_match_brute_force(spark, small):
    ngram = "a b c d e"
    boundary_texts = [f"{ngram} {generate_text(3, n)} {ngram}" for n in (39, 40)] + [
        generate_text(4, 9),
        generate_text(4, 10),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x\n \nx\n \nx\r\n",
        ngram,
        ngram,
        *read_column(small, "documents", "text"),
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    rows = collect_rows(
        quality_rules.evaluate_quality(
            with_conflicting_columns(documents(spark, texts, ids))
        )
    )
    assert_same_rows(
        [row[:7] for row in rows],
        [(n, *compute_reference_signals(text)) for n, text in zip(ids, texts)],
    )
    assert not any(failed and kept for *_, failed, kept, _, _ in rows)


def test_rule_voting_matches_held_out_labels(spark, medium):
    predictions = queries.quality_verdicts(spark, medium).filter("NOT base_failed")
    false_positive_rate, recall = compute_keep_rate_by_label(
        dict(collect_rows(predictions.select("doc_id", "kept"))), medium
    )
    assert false_positive_rate < 0.1 and recall > 0.99


def test_single_failing_rule_does_not_reject_document(spark):
    unpunctuated = [generate_text(n, 200).replace(".", "") for n in range(20)]
    noisy = [generate_text(n, 200).replace(" ", "$$$ ") for n in range(20)]
    docs = with_conflicting_columns(
        documents(
            spark, [*unpunctuated, *noisy, *(generate_text(n, 200) for n in range(100))]
        )
    )
    assert (
        quality_rules.evaluate_quality(docs)
        .filter("kept AND objections = 'n_sentence_ends'")
        .count()
        == 20
    )
    assert_same_rows(
        quality_rules.keep_good(docs),
        collect_rows(docs.filter("doc_id NOT BETWEEN 20 AND 39")),
    )


def test_classifier_accuracy_on_held_out_documents(spark, medium, large):
    classifier = QualityClassifier.train(
        queries.read_table(spark, medium, "documents"), max_training_docs=700
    )
    scored = classifier.classify(
        queries.read_table(spark, large, "documents").filter("doc_id >= 1000")
    )
    false_positive_rate, recall = compute_keep_rate_by_label(
        dict(collect_rows(scored.select("doc_id", "kept"))), large
    )
    assert false_positive_rate < 0.05 and recall > 0.995


def test_both_filters_keep_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [generate_text(n, 10 + 3 * n) for n in range(120)])
    assert (
        QualityClassifier.train(docs).keep_good(docs).count()
        == quality_rules.keep_good(docs).count()
        == 120
    )


def test_classifier_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2, [None] * 24))
    scores = collect_rows(
        QualityClassifier.train(docs).classify(docs).select("text", "quality_score")
    )
    assert (
        len(scores) == 24
        and len(set(scores)) == 12
        and all(0 <= score <= 1 for _, score in scores)
    )
    assert [dict(scores)[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        QualityClassifier.train(docs).classify(docs).collect()
        == quality_rules.evaluate_quality(docs).collect()
        == []
    )
