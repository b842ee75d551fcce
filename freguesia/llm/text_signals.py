"""Document-level text statistics used by quality heuristics.

Words are delimited by ASCII whitespace and lines by line feeds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from freguesia.llm.arrays import (
    flatten_binaries,
    list_sums,
    splitmix64,
    count_within_groups,
    lengths_to_parent_indices,
    ranges,
)
from freguesia.llm.batches import map_chunks, sanitize_text
from freguesia.llm.words import Words, split_words, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Signals that count the words matching a regex.
_WORD_PATTERNS = {
    "n_plain_words": r"""^[("'“‘«¿¡]*\pL[\pL\pM'’-]*[.,;:!?)"'”’»]?["”)]?$""",
    "n_short_words": r"^\pL{1,3}[.,;:!?]?$",
    "n_letterless_words": r"^\PL+$",
    "n_shouted_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>=~^_]{2}",
    "n_sentence_ends": r"""[\pL\pN)"”][.!?。]["”)]?$""",
}
SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of five that occurs more than once, its first occurrence included",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
    "n_stutters": "words that equal the word before",
    "n_plain_words": "words of letters with no more than the usual punctuation around them",
    "n_short_words": "plain words of up to three letters, which in many languages are the function words",
    "n_letterless_words": "words without a letter",
    "n_shouted_words": "words in capitals",
    "n_noisy_words": "words with a run of symbols or exclamation marks",
    "n_sentence_ends": "words that end a sentence",
}
_SCHEMA = pa.struct(dict.fromkeys(SIGNALS, pa.int64()))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast("binary").to_pylist()
    ]
    n_lines = np.array([len(lines) for lines in lines_per_text])
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - [len(set(lines)) for lines in lines_per_text],
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    n_windows = np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    starts = ranges(words.offsets[:-1], n_windows)
    window_hashes = hash_windows(splitmix64(words.codes), starts, REPEAT_WINDOW)
    repeated_starts = starts[
        count_within_groups(window_hashes, lengths_to_parent_indices(n_windows)) > 1
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return list_sums(is_repeated, words.offsets)


def _compute_word_stats(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.lengths)
    text_word_keys = lengths_to_parent_indices(words.lengths) << 32 | words.codes
    distinct_keys, counts = np.unique(text_word_keys, return_counts=True)
    n_top_word = np.zeros(n_texts, np.int64)
    np.maximum.at(n_top_word, distinct_keys >> 32, counts)
    return {
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=n_texts),
        "n_top_word": n_top_word,
        "n_stutters": list_sums(
            np.diff(text_word_keys, prepend=-1) == 0, words.offsets
        ),
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the signals for each text in a batch."""
    words = split_words(texts)
    data, offsets = flatten_binaries(words.vocabulary)
    per_word = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": list_sums(np.isin(np.arange(256), list(SYMBOLS))[data], offsets),
        **{
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    signals = {
        "n_words": words.lengths,
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: list_sums(np.asarray(counts)[words.codes], words.offsets)
            for name, counts in per_word.items()
        },
        **_compute_word_stats(words),
        **_count_lines(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(signals[name]) for name in SIGNALS], type=_SCHEMA
    )


def compute_text_signals(text_column: str) -> Column:
    """Return a struct column of the ``SIGNALS`` for each text. All fields are 0 for a null or blank text."""
    return map_chunks(lambda: measure, _SCHEMA, sanitize_text(text_column))
