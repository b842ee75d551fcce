"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.llm import queries
from freguesia.llm.secret_scan import SecretScanner, find_common_identifiers
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column,
    documents,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(
    text: str, scanner: SecretScanner = SecretScanner()
) -> list[str]:
    return [
        text[start:end]
        for kind, start, end in scanner.spans(to_string_array(text))[0]
        if kind == "novel"
    ]


def generate_random_key(seed: int, length: int = 28) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "api_key",
                "ſecret",
                "=",
                ": ",
                '"',
                "AKIA",
                "A1B2C3",
                "0af1" * 4,
                "🙂",
            ]
        )
    )
)
def test_base_spans_match_brute_force(fragments):
    text = "".join(fragments)
    assert [
        span
        for span in SecretScanner().spans(to_string_array(text))[0]
        if span.kind != "novel"
    ] == brute_force(text)


def test_report_matches_brute_force(spark, medium, tmp_path):
    injected_texts = [
        "🙂 secret='1234567' PASSWD : 12345678",
        f"AKIA{'X' * 11} AKIA{'X' * 12} {'a' * 31} {'b' * 200_000}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *injected_texts * 2,
        *read_column(medium, "documents", "text"),
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected(text: str | None) -> tuple:
        spans_str = ",".join(":".join(map(str, span)) for span in brute_force(text))
        return (
            *map(spans_str.count, REFERENCE_RULES),
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    assert_same_rows(
        queries.secret_findings(spark, tmp_path),
        [(n, *build_expected(t)) for n, t in enumerate(texts)],
    )


@pytest.mark.parametrize(
    "template",
    [
        'headers = {{"Authorization": "Bearer {0}"}}',
        "url = postgres://admin:{0}@db.example.com/shop",
        "signing_key => {0}\nprint({0})",
        "-----BEGIN PRIVATE KEY-----\n{0}\n-----END PRIVATE KEY-----",
    ],
)
def test_flags_random_strings_in_sensitive_contexts_as_novel(template):
    keys = [generate_random_key(seed) for seed in range(40)]
    assert sum(find_novel_secrets(template.format(key)) == [key] for key in keys) >= 39


@pytest.mark.parametrize(
    "text",
    [
        "auth_handler(getUserAccessTokenFromCache)",
        'key("YOUR_API_KEY_HERE")',
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxx",
        'session expires "2024-01-15T10:30:00Z"',
        "key file /etc/ssl/private/server.key",
        f"picture {generate_random_key(1)}",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert find_novel_secrets(text) == []


def test_context_and_known_identifiers_suppress_false_positives(spark):
    name = "zqxvJkwqzXvqjkWzxq"
    assert find_novel_secrets(f"key({name})") == [name]
    assert find_novel_secrets(f"{name[:-1]}a = {name[1:]}b\nkey({name})") == []
    identifiers = find_common_identifiers(
        documents(
            spark,
            [f"{name}()", f"{name} a_b retry_count", generate_random_key(2), None],
        )
    )
    assert (
        identifiers == [name, "retry_count"]
        and find_novel_secrets(f"key({name})", SecretScanner(identifiers)) == []
    )


def test_redacts_secrets(spark):
    docs = documents(
        spark,
        [f"use token={'a1' * 20} or Bearer {generate_random_key(3)}.", "nothing", None],
    )
    assert collect_rows(SecretScanner().redact(docs)) == [
        (0, "use [ASSIGN] or Bearer [NOVEL]."),
        (1, "nothing"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert SecretScanner(find_common_identifiers(docs)).find(docs).collect() == []
