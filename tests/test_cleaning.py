"""Tests for column names, whitespace, empty rows and lenient type coercion. Malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freguesia.functions import coercion
from freguesia.functions.text import (
    MISSING_MARKERS,
    WHITE_SPACE,
    upper_snake,
    upper_snake_name,
)
from freguesia.operators import cleaning
from freguesia.runtime import create_small_df
from tests import brute_force
from tests.support import collect_rows


def apply_rule(spark, rule, texts) -> list:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(rule("text")))]


def generate_mutations(seeds: list[str], alphabet: str, n: int) -> list[str]:
    """Return the seed strings plus variants made by applying one to three random edits to a seed."""
    rng, texts = random.Random(7), list(seeds)
    while len(texts) < n:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.choice([0, 1, 1]) :]
            )
        texts.append(text)
    return texts


NUMBERS = generate_mutations(
    [
        "12",
        "0012.0",
        "-0.005",
        ".5",
        "30.",
        "2E1",
        "1e-40",
        "0e99",
        "999999.5",
        "9999999999999999.995",
        "9223372036854775807",
        "-9223372036854775808.0",
        "1.00000000000000000000001",
        "1e-999999999",
    ],
    "0159.eE+-,d ٣\x01",
    4000,
)


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" id  pessoa ", "ID_PESSOA"),
        ("Valor (R$)", "VALOR_R"),
        ("Nível-Cliente", "NÍVEL_CLIENTE"),
        ("_a__2ª_", "A_2ª"),
        ("straße", "STRASSE"),
        ("??", ""),
    ],
)
def test_converts_names_to_upper_snake_case(spark, raw, expected):
    assert upper_snake_name(raw) == expected
    assert apply_rule(spark, lambda name: upper_snake(F.col(name)), [raw]) == [expected]


def test_rejects_column_name_collisions(spark):
    df = create_small_df(spark, [], "`a b` int, `num. loja` int, `a-b` int")
    assert cleaning.normalize_columns(df.drop("a-b")).columns == ["A_B", "NUM_LOJA"]
    with pytest.raises(ValueError, match="'a b', 'a-b'"):
        cleaning.normalize_columns(df)


def test_trims_whitespace_and_converts_missing_markers_to_null(spark):
    values = ["x", "é", "~é~", "a\tb", "na", " 007", *MISSING_MARKERS]
    texts = [
        f"{a}{value}{b}"
        for value in values
        for pad in WHITE_SPACE
        for a, b in ((pad, ""), ("", pad), ("", ""))
    ]
    df = create_small_df(spark, [(text,) for text in texts], "`odd.``name` string")
    cleaned = cleaning.clean_columns(df)
    expected = [
        (None if text.strip() in MISSING_MARKERS else text.strip(),) for text in texts
    ]
    assert (
        collect_rows(cleaned)
        == collect_rows(cleaning.clean_columns(cleaned))
        == expected
    )


def test_drops_only_all_null_rows(spark):
    df = create_small_df(
        spark,
        [(None, " ", 1), (7, None, 2), (None, "x", 3)],
        "id int, text string, day int",
    )
    non_empty = cleaning.drop_empty_rows(cleaning.clean_columns(df), ignore=["day"])
    assert collect_rows(non_empty) == [(7, None, 2), (None, "x", 3)]


def test_coercion_skips_missing_columns(spark):
    df = create_small_df(spark, [("5/1/2024", "007")], "day string, store string")
    coerced = cleaning.coerce_columns(
        df, {"day": coercion.to_date, "amount": coercion.to_money}
    )
    assert collect_rows(coerced) == [(date(2024, 1, 5), "007")]


def test_parses_dates_and_amounts(spark):
    dates = [
        "2024-01-05",
        "2024-01-05 10:00:00",
        "2024-02-30",
        "ontem",
        "2024",
        "9999-12-31",
        None,
    ]
    expected_timestamps = [datetime(2024, 1, 5), datetime(2024, 1, 5, 10)]
    assert (
        apply_rule(spark, coercion.to_timestamp, dates)
        == expected_timestamps + [None] * 5
    )
    amounts = ["10.005", "-10.005", "1e3", "1,50", "nan", "10d"]
    expected_amounts = [Decimal("10.01"), Decimal("-10.01"), 1000]
    assert (
        apply_rule(spark, coercion.to_money, amounts) == expected_amounts + [None] * 3
    )


def test_parses_locale_formatted_amounts(spark):
    parseable = {
        "R$ 12.5": "12.5",
        "R$\xa01.250,00": "1250",
        "-R$3": "-3",
        "R$ -1,5": "-1.5",
        "(40.00)": "-40",
    }
    assert apply_rule(spark, coercion.to_local_money, parseable) == list(
        map(Decimal, parseable.values())
    )
    unparseable = [
        "R$ 1.000",
        "1,250",
        "12.34,5",
        "(-4)",
        "1 000",
        "R$",
        "9" * 30 + ",00",
        None,
    ]
    assert apply_rule(spark, coercion.to_local_money, unparseable) == [None] * len(
        unparseable
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coercion_matches_reference_with_and_without_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    dates = generate_mutations(
        [
            "2024-02-29",
            "1678-01-01",
            "2261-12-31 23:59:59",
            "2018-11-04 00:10:00",
            "1/2/2024",
            "31/12/1678",
        ],
        "012369-/: TZ+.٣\x01",
        8000,
    )
    assert apply_rule(session, coercion.to_timestamp, dates) == [
        brute_force.timestamp(text) for text in dates
    ]
    assert apply_rule(session, coercion.to_money, NUMBERS) == [
        brute_force.parse_decimal(n, 18, 2) for n in NUMBERS
    ]
    assert apply_rule(session, coercion.to_tier, NUMBERS) == [
        brute_force.parse_decimal(n, 6, 0) for n in NUMBERS
    ]
    assert apply_rule(session, coercion.to_id, NUMBERS) == [
        brute_force.parse_integer(n) for n in NUMBERS
    ]
