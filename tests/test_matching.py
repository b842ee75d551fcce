"""Tests for match keys, similarity scoring and dictionary matching, using synthetic names."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.functions.coercion import to_money
from freguesia.functions.similarity import Outline, find_best_matches, similarity_of
from freguesia.functions.spelling import display_case, key_of, title_case
from freguesia.operators import cleaning, matching
from freguesia.operators.matching import Dictionary
from freguesia.plans import cities, transactions
from freguesia.runtime import create_small_df
from freguesia.sources.dictionaries import read_dictionary_lines
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

words = st.text("abc", min_size=1, max_size=6)
keys = st.builds(
    str.join, st.sampled_from(" \t"), st.lists(words, min_size=1, max_size=6)
)

CANONICAL_NAMES = [
    "Taruma",
    " Tarumacaia ",
    "",
    "42",
    "Porto Belo do Sul",
    "TARUMÃ",
    "Vila d'Oeste",
]
SPELLINGS = [
    "taruma",
    "Taru",
    "tarumã - xy",
    "Sul do Porto Belo",
    "vila",
    "Quixote",
    "a",
    "123",
    None,
]


def lines(spark, names):
    return create_small_df(spark, enumerate(names), "line_no bigint, line_text string")


@pytest.mark.parametrize(
    "text, key",
    [
        ("Vale Pré-Pago 50", "vale pre pago"),
        ("Ｒｅｃａｒｇａ ﬁxa", "recarga fixa"),
        ("a\tb", "a\tb"),
        ("a\t b", "a b"),
        ("a1\nb", "a b"),
        ("łodź", "odz"),
        ("123", ""),
        (None, ""),
    ],
)
def test_match_keys(text, key):
    assert key_of(text) == key


@given(st.text())
def test_key_normalization_is_idempotent(text):
    assert key_of(key_of(text)) == key_of(text)


def test_display_and_title_case(spark):
    df = create_small_df(spark, [("santa \t d'OESTE-sul",), (None,)], "text string")
    assert collect_rows(df.select(display_case("text"), title_case("text"))) == [
        ("Santa D'oeste-sul", "Santa \t D'Oeste-Sul"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "a, b, score",
    [
        ("vale pre pago", "vale pre pago", 100),
        ("vale", "vale pre pago", 90),
        ("pre pago vale", "vale pre pago", 95),
        ("vale pago", "vale pre pago", 95),
        ("vale transporte", "vale pre pago", 61.071429),
        ("recarg dig", "recarga digital", 81),
        ("recarga digtal", "recarga digital", 96.551724),
        ("digital x", "recarga digital", 85.5),
        ("a", "bbbbbbba", 90),
        ("a", "bbbbbbbba", 60),
        ("", "vale", 0),
    ],
)
def test_known_scores(a, b, score):
    assert similarity_of(a, b) == score


@settings(max_examples=1500, deadline=None)
@given(keys, keys, st.floats(0, 100))
def test_similarity_matches_brute_force(a, b, min_score):
    score = brute_force.similarity(a, b)
    assert (
        similarity_of(a, b)
        == similarity_of(b, a)
        == similarity_of(a, b, score)
        == score
    )
    assert (score == 100) == (a == b)
    pruned_score = similarity_of(a, b, min_score)
    assert pruned_score == score if score >= min_score else pruned_score <= score


@settings(max_examples=1000, deadline=None)
@given(
    keys,
    st.lists(keys, max_size=8, unique=True),
    st.sampled_from([1, 2, None]),
    st.sampled_from([0, 60, 80]),
)
def test_upper_bound_pruning_preserves_best_matches(key, entries, top_k, min_score):
    scores = sorted(
        ((entry, similarity_of(key, entry)) for entry in entries),
        key=lambda pair: -pair[1],
    )
    expected = [pair for pair in scores if pair[1] >= min_score][:top_k]
    assert (
        find_best_matches(
            key, [Outline.of(entry) for entry in entries], top_k, min_score
        )
        == expected
    )


def test_similarity_does_not_truncate_long_text():
    assert similarity_of("x" * 5000 + "taruma", "taruma") == 60
    score = brute_force.similarity("xy " * 30 + "tarumx", "taruma")
    assert find_best_matches("xy " * 300_000 + "tarumx", [Outline.of("taruma")]) == [
        ("taruma", score)
    ]


def test_duplicate_keys_keep_last_name_and_first_position(spark):
    keys_df = matching.build_dictionary_keys(lines(spark, CANONICAL_NAMES)).orderBy(
        "first_line_no"
    )
    assert collect_rows(keys_df)[:2] == [
        ("taruma", "TARUMÃ", 0),
        ("tarumacaia", "Tarumacaia", 1),
    ]
    assert list(Dictionary.of(CANONICAL_NAMES).names.items()) == [
        row[:2] for row in collect_rows(keys_df)
    ]


def test_dictionary_file_is_read_in_line_order(spark, tmp_path):
    (tmp_path / "names.txt").write_text(
        "Tarumã\r\n\nVila", encoding="utf-8-sig", newline=""
    )
    assert collect_rows(read_dictionary_lines(spark, str(tmp_path / "names.txt"))) == [
        (1, "Tarumã"),
        (2, ""),
        (3, "Vila"),
    ]


@pytest.mark.parametrize("keep", [1, 2, None])
def test_distributed_dictionary_matches_in_memory_ranking(spark, keep):
    df = create_small_df(spark, [(text,) for text in SPELLINGS], "city string")
    in_memory = Dictionary.from_lines(lines(spark, CANONICAL_NAMES))
    distributed = Dictionary.from_lines(lines(spark, CANONICAL_NAMES), max_task_lines=2)
    assert in_memory.keys is None and distributed.names is None
    expected = collect_rows(matching.rank_entries(df, "city", in_memory, keep))
    assert_same_rows(matching.rank_entries(df, "city", distributed, keep), expected)


def test_city_mapping_handles_ties_unmatched_values_and_nulls(spark):
    df = create_small_df(spark, [(text,) for text in SPELLINGS], "cidade string")
    audit = collect_rows(
        cities.audit_mapping(cities.city_mapping(df, Dictionary.of(CANONICAL_NAMES)))
    )
    assert audit[0] == ("123", "123", "", 0) and audit[-1] == (None, None, "", 0)
    assert ("Taru", "Tarumã", "taruma", 90) in audit
    assert (
        "Quixote",
        "Quixote",
        "",
        max(similarity_of("quixote", key_of(n)) for n in CANONICAL_NAMES),
    ) in audit


def test_empty_dictionary_matches_nothing_and_skips_name_inference(spark):
    df = create_small_df(spark, [("vila  nova",)], "cidade string")
    assert collect_rows(
        cities.audit_mapping(cities.city_mapping(df, Dictionary.of([])))
    ) == [("vila  nova", "Vila Nova", "", 0)]


def test_missing_column_error_includes_column_name(spark):
    df = create_small_df(spark, [], "id_pessoa bigint")
    with pytest.raises(ValueError, match="cidade is absent"):
        cities.city_mapping(df, Dictionary.of(CANONICAL_NAMES))
    with pytest.raises(ValueError, match="produto is absent"):
        transactions.build_product_mapping(df)


def test_cleans_and_standardizes_arbitrary_schema(spark):
    rows = [(" porto belo sul", "1.5"), ("N/A", " "), ("Quixote", "x"), (None, "2")]
    result = (
        create_small_df(spark, rows, "`Home town` string, `Fee (R$)` string")
        .transform(cleaning.normalize_columns)
        .transform(cleaning.clean_columns)
        .transform(cleaning.drop_empty_rows)
        .transform(cleaning.coerce_columns, {"FEE_R": to_money})
        .transform(
            matching.standardize,
            "HOME_TOWN",
            Dictionary.of(CANONICAL_NAMES),
            into="TOWN",
        )
    )
    expected = [("Porto Belo do Sul", 1.5), ("Quixote", None), (None, 2)]
    assert_same_rows(result.select("TOWN", "FEE_R"), expected)
