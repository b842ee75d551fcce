"""Tests for PII detection and redaction. All addresses, numbers and dates are fake."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.llm import pii_examples, queries
from freguesia.llm.arrays import sigmoid
from freguesia.llm.boosting import BoostedTrees, calibrated_threshold
from freguesia.llm.pii import BASE_KINDS, PersonalDataFinder
from freguesia.llm.spans import redact_spans, covered_by
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column,
    documents,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def _is_valid_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    luhn_sum = sum(
        digit if n % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for n, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
}
FRAGMENTS = [*"a@.+- (é٣", "1.", "255", "256", "007.", "4111 1111 ", "1111 1111", "b.c"]


def brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def finder(spark) -> PersonalDataFinder:
    return PersonalDataFinder.standard(spark)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_base_spans_match_brute_force(finder, fragments):
    text = "".join(fragments)
    assert [
        span
        for span in finder.spans(to_string_array(text))[0]
        if span.kind in BASE_KINDS
    ] == brute_force(text)


def test_report_matches_brute_force(spark, medium, tmp_path):
    injected_text = (
        "🙂 +49 30 1234567, a@b.cc@d.ee 1.2.3.4.5 256.1.1.1 4111-1111-1111-1111"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        injected_text,
        injected_text,
        *read_column(medium, "documents", "text"),
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(collect_rows(queries.personal_data_findings(spark, tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        base_spans = ",".join(":".join(map(str, span)) for span in brute_force(text))
        assert counts == list(map(base_spans.count, REFERENCE_RULES))
        assert digest == hashlib.sha256(
            base_spans.encode()
        ).hexdigest() and spans.startswith(base_spans)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("Write to jane [at] example [dot] org today.", "Write to [MAILBOX] today."),
        ("Ask zoë.müller@example.com first.", "Ask [MAILBOX] first."),
        (
            "You can call (212) 555-0147 after six.",
            "You can call [PHONE_NUMBER] after six.",
        ),
        ("Her SSN is 123-45-6789.", "Her SSN is [NATIONAL_ID]."),
        ("Pay to DE89 3704 0044 0532 0130 00 please.", "Pay to [BANK_ACCOUNT] please."),
        (
            "He was born on 14 March 1987 in town.",
            "He was born on [BIRTH_DATE] in town.",
        ),
        (
            "My card 4111 1111 1111 1112 was refused.",
            "My card [CARD_NUMBER] was refused.",
        ),
        ("Seen from 2001:db8::8a2e:370:7334 twice.", "Seen from [HOST_ADDRESS] twice."),
        ("The report was published on 14 March 1987.", None),
        ("Your tracking number 4111111111111112 is active.", None),
        ("The city had 12 345 678 people in 1990-2010.", None),
        ("We met at 12:30:45 and looked at example.com together.", None),
    ],
)
def test_detects_pii_by_format_and_context(finder, text, redacted):
    assert redact_spans(text, finder.spans(to_string_array(text))[0]) == (
        redacted or text
    )


def test_precision_and_recall_on_held_out_texts(finder):
    texts, ground_truth = zip(
        *map(pii_examples.labelled_text, range(1_000_000, 1_001_000))
    )
    pairs = list(zip(ground_truth, finder.spans(to_string_array(*texts))))
    recall = np.mean(
        [covered_by(preds)(*span[1:]) for labels, preds in pairs for span in labels]
    )
    precision = np.mean(
        [
            span in labels
            for labels, preds in pairs
            for span in preds
            if span.kind not in BASE_KINDS
        ]
    )
    assert recall > 0.97 and precision > 0.97


def test_redaction_preserves_columns_and_non_pii_text(spark, finder):
    long_texts = [
        "9" * 300_000,
        "a" * 300_000 + " @",
        "1" + "@" * 100_000,
        "1." * 3 + "0" * 5_000 + "999",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *long_texts, "at 10.0.0.1: x@example.com"])
    )
    redacted = finder.redact(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("text"),
        zip([*EDGE_CASE_TEXTS, *long_texts, "at [IP]: [EMAIL]"]),
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 100, (4000, 4)).astype(float)
    labels = (features[:, 0] > 30) != (features[:, 2] > 60)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], n_trees=20)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_calibration_corrects_overconfident_margins():
    rng = np.random.default_rng(0)
    true_log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(true_log_odds)
    assert calibrated_threshold(3 * true_log_odds + 1, labels, 0.9) == pytest.approx(
        3 * np.log(9) + 1, abs=0.4
    )


def test_empty_input_returns_no_rows_and_fails_training(spark, finder):
    assert finder.find(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        PersonalDataFinder.train(pii_examples.generate_labelled_texts(spark, 0))
