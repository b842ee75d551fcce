"""Sample data and helpers for the corpus operator tests. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id item size row place word words spans signals kept block bucket piece ids offset score _0 count".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice("the of and to in is it on as by".split())
        word_id = rng.randrange(vocabulary)
        return "".join(
            "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )

    return " ".join(
        generate_word() + ("." if n % 11 == 10 else "") for n in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One",
    "  padded   twice\t\tand\r\n\r\nbroken  ",
    "no break   wide　   space\u0085 \x1c x",
    "ÉCOLE école Straße İstanbul ﬁ 漢字かな 🙂👍🏽 ▁marked▁ \x00 nul",
    "it's  they're <|endoftext|> 's\n\n <s> </s> <0x41>",
    "same same same same same same same same same same same same",
    "x" * 5000,
    generate_text(1, 30_000),
]


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_small_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def to_string_array(*texts: str) -> pa.Array:
    return pa.array(texts, pa.string())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]
