"""Match key normalisation and case conversion. These need Unicode tables that Spark SQL does not expose,
so they run as Python UDFs and should be applied to distinct values rather than to every row.
"""

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from freguesia.functions.text import WHITE_SPACE

_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_SEPARATOR = re.compile(f"[^a-z]{{2,}}|[^a-z{WHITE_SPACE}]")


def key_of(text: str | None) -> str:
    """Normalise ``text`` to a match key of lowercase ASCII words: 'Pré-Pago 50' becomes 'pre pago'.

    Each run of separators becomes one space, except that a single whitespace character is preserved.
    """
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    combining_marks = {
        ord(char): None for char in set(decomposed) if unicodedata.combining(char)
    }
    return _SEPARATOR.sub(" ", decomposed.translate(combining_marks)).strip()


def _to_display_case(text: str | None) -> str | None:
    return text and " ".join(map(str.capitalize, _WORD.findall(text)))


def _to_title_case(text: str | None) -> str | None:
    return text and text.title()


def _apply_string_udf(
    convert: Callable[[str | None], str | None], text: Column | str
) -> Column:
    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(convert, values.to_pylist()), pa.string())

    return F.arrow_udf(convert_batch, "string")(text)


def match_key(text: Column | str) -> Column:
    """Apply :func:`key_of` to a column; nulls become empty strings."""
    return _apply_string_udf(key_of, text)


def display_case(text: Column | str) -> Column:
    """Capitalise each word and collapse whitespace: d'OESTE becomes D'oeste."""
    return _apply_string_udf(_to_display_case, text)


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters, leaving other characters unchanged: d'oeste becomes D'Oeste."""
    return _apply_string_udf(_to_title_case, text)
