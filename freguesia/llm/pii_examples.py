"""Labelled training data for the default PII model. All values are synthetic.

The texts mix PII with hard negatives: numbers, dates and names that only resemble it. Values with an unambiguous
format appear with and without a cue word. Ambiguous values are labelled as PII only when they follow a cue.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from freguesia.llm.filler import word, words
from freguesia.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    UNITS,
    iban_remainder,
    passes_luhn,
)
from freguesia.llm.spans import SPANS, Span

# Template placeholders: # is a digit, % a hex digit, ~ a word and ^ a name. {o} is an octet (up to 255), {d} a
# day, {m} and {M} a month and {y} a year. A trailing ! generates valid check digits.
_UNAMBIGUOUS_FORMATS = {
    "mailbox": [
        "~@~.com",
        "~.##@~#.~.org",
        "~é.~@~.~",
        "~ [at] ~ [dot] com",
        "~(at)~(dot)de",
        "~ at ~ dot org",
        "~.~[at]~.net",
        "~ AT ~ DOT com",
        "~ dot ~ at ~ dot edu",
        "~ @ ~.fr",
    ],
    "host_address": [
        "{o}.{o}.{o}.{o}",
        "{o}[.]{o}[.]{o}[.]{o}",
        "2%%%:%%%:%%%%:%:%%%%:%%%%:%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%::%",
    ],
    "card_number": [
        "4###############!",
        "5### #### #### ####!",
        "####-####-####-####!",
        "37## ###### #####!",
        "####.####.####.####!",
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ],
    "phone_number": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "(##) #####-####",
        "+###########",
        "+## ### #######",
    ],
    "national_id": ["###-##-####", "###.###.###-##"],
    "bank_account": [
        "DE00 #### #### #### #### ##!",
        "GB00ABCD##############!",
        "ES00 #### #### #### #### ####!",
    ],
    "street_address": ["{o} ^ Street", "{o}# ^ ^ Ave", "{d} ^ Road", "{o} ^ Lane"],
}
_MONTHS = "January February March April May June July August September October November December".split()
_DATE_FORMATS = [
    "{d}/{m}/{y}",
    "{y}-0#-1#",
    "{d}.{m}.{y}",
    "{d} {M} {y}",
    "{M} {d}, {y}",
]
_AMBIGUOUS_FORMATS = {
    "card_number": ["###############", "##################"],
    "phone_number": [
        "##########",
        "0## #######",
        "0# ## ## ## ##",
        "###-####",
        "0###/######",
        "### ### ####",
    ],
    "national_id": ["#########", "### ## ####"],
    "bank_account": ["FR## #### #### #### #### ###"],
    "birth_date": _DATE_FORMATS,
}
_HARD_NEGATIVE_FORMATS = [
    *(template for templates in _AMBIGUOUS_FORMATS.values() for template in templates),
    "978-#-###-#####-#",
    "1############",
    "{y}-{y}",
    "##.######",
    "# ### ###",
    "##.###.###",
    "1#:##:##",
    "%%:%%:%%:%%:%%:%%",
    "3##.{o}.4##.{o}",
    "~ at ~.~",
    "~ at ~.com",
    "~ at www.~.org",
    "0000 0000 0000 0000",
    "000-000-0000",
    "AB##############",
    "{o} {o} {o} {o} {o} {o} {o}",
    "{y} {y} {y} {y} {y} {y}",
    "########",
]
_PII_BY_DEFAULT_FORMATS = [
    "################",
    "###-###-####",
    "{d}.{m}.{d}.{o}",
    "###-##-####",
    "####-####-####-####",
]

_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS})


def _with_check_digits(value: str) -> str:
    if value[0].isalpha():
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    candidates = (f"{value[:-1]}{digit}" for digit in range(10))
    return next(
        number for number in candidates if passes_luhn(re.sub(r"\D", "", number))
    )


def _value(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "%": lambda: f"{rng.randrange(16):x}",
        "~": lambda: word(rng),
        "^": lambda: word(rng).title(),
        "{o}": lambda: rng.randrange(1, 256),
        "{d}": lambda: rng.randrange(1, 29),
        "{m}": lambda: rng.randrange(1, 13),
        "{M}": lambda: rng.choice(_MONTHS),
        "{y}": lambda: rng.randrange(1935, 2030),
    }
    value = re.sub(r"[#%~^]|\{.\}", lambda match: str(generators[match[0]]()), template)
    return _with_check_digits(value[:-1]) if value.endswith("!") else value


def _sample_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a prefix, a value template and a PII kind (``None`` for a negative example)."""

    def sample_cue(cues: str) -> str:
        cue = rng.choice([str.lower, str.title, str.upper])(rng.choice(cues.split()))
        return cue + rng.choice(
            [" ", ": ", " is ", " number ", " no. ", " on ", " me on "]
        )

    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
        return (
            rng.choice(["", "", sample_cue(CUES[kind])]),
            rng.choice(_UNAMBIGUOUS_FORMATS[kind]),
            kind,
        )
    if draw < 0.55:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        return sample_cue(CUES[kind]), rng.choice(_AMBIGUOUS_FORMATS[kind]), kind
    if draw < 0.63:
        return sample_cue(NON_PII_CUES), rng.choice(_PII_BY_DEFAULT_FORMATS), None
    unit = rng.choice(["", "", "", f" {rng.choice(UNITS.split())}"])
    return (
        rng.choice(["", "", "", "$", sample_cue(NON_PII_CUES)]),
        rng.choice(_HARD_NEGATIVE_FORMATS) + unit,
        None,
    )


def labelled_text(seed: int) -> tuple[str, list[Span]]:
    rng = random.Random(seed)
    text, spans = "", []
    for _ in range(rng.randrange(1, 5)):
        prefix, template, kind = _sample_mention(rng)
        text += f"{words(rng, 0, 12)} {prefix}".lstrip()
        value = _value(rng, template)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ". ", ", ", "\n"])
    return text + words(rng, 0, 8), spans


def generate_labelled_texts(
    spark: SparkSession, n_texts: int = 6_000, first_seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic ``text`` with ground-truth ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(labelled_text, batch["id"].to_pylist()))
            yield pa.record_batch([list(texts), list(spans)], schema=_SCHEMA)

    seeds_df = spark.range(
        first_seed, first_seed + n_texts, numPartitions=n_texts // 2_000 + 1
    )
    return seeds_df.mapInArrow(generate_batches, from_arrow_schema(_SCHEMA))
