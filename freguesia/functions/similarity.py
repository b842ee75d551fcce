"""Fuzzy string similarity between match keys, scored from 0 to 100.

The score tolerates typos, reordered words and abbreviations. It is the maximum of several weighted variants
of one ratio: twice the longest common subsequence (LCS) length over the combined length. Edit distance
is unsuitable because 'vale' has to match 'vale pre pago'.
"""

import bisect
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights for the token and partial ratios, and the length ratios at which each partial weight applies.
WORD_ORDER_WEIGHT = 0.95
FRAGMENT_FROM, FRAGMENT_WEIGHT = 1.5, 0.9
TINY_FRAGMENT_ABOVE, TINY_FRAGMENT_WEIGHT = 8, 0.6

_ROUNDING_TOLERANCE = 1e-5


def _build_match_masks(pattern: str, text: str) -> list[int]:
    """For each character of ``text``, return a bitmask of its positions in ``pattern``."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    return [char_masks.get(char, 0) for char in text]


def _lcs_length(match_masks: list[int], pattern_len: int) -> int:
    """Compute the bit-parallel LCS length (Hyyrö, 2004) from the output of :func:`_build_match_masks`."""
    row = all_ones = (1 << pattern_len) - 1
    for mask in match_masks:
        matched = row & mask
        row = (row + matched) | (row - matched)
    return (all_ones & ~row).bit_count()


def _whole(a: str, b: str) -> float:
    return 200 * _lcs_length(_build_match_masks(a, b), len(a)) / (len(a) + len(b))


def _sliding_window_ratio(pattern: str, text: str, cutoff: float) -> float:
    """Return the best ratio above ``cutoff`` as ``pattern`` slides over ``text``, including partial edge windows."""
    if pattern in text:
        return 100.0
    pattern_len = len(pattern)
    match_masks = _build_match_masks(pattern, text)
    best_score, lcs_bound = 0.0, 0
    for end, mask in enumerate(match_masks, start=1):
        # The LCS grows only when a matching character enters the window, and by at most one.
        if mask:
            window_len = pattern_len if end > pattern_len else end
            lcs_bound = lcs_bound + 1
            if 200 * lcs_bound > cutoff * (pattern_len + window_len):
                lcs_bound = _lcs_length(
                    match_masks[end - window_len : end], pattern_len
                )
                if 200 * lcs_bound > cutoff * (pattern_len + window_len):
                    best_score = cutoff = 200 * lcs_bound / (pattern_len + window_len)
    for window_len in range(pattern_len - 1, 0, -1):
        if match_masks[-window_len] and 200 * min(lcs_bound, window_len) > cutoff * (
            pattern_len + window_len
        ):
            lcs_bound = _lcs_length(match_masks[-window_len:], pattern_len)
            if 200 * lcs_bound > cutoff * (pattern_len + window_len):
                best_score = cutoff = 200 * lcs_bound / (pattern_len + window_len)
    return best_score


def _partial_ratio(a: str, b: str, cutoff: float) -> float:
    if cutoff >= 100:
        return 0.0
    if len(a) == len(b):
        return max(
            _sliding_window_ratio(a, b, cutoff), _sliding_window_ratio(b, a, cutoff)
        )
    return (
        _sliding_window_ratio(a, b, cutoff)
        if len(a) < len(b)
        else _sliding_window_ratio(b, a, cutoff)
    )


def _partial_ratio_weight(length_ratio: float) -> float:
    return (
        TINY_FRAGMENT_WEIGHT if length_ratio > TINY_FRAGMENT_ABOVE else FRAGMENT_WEIGHT
    )


def _join_sorted_tokens(*token_groups) -> str:
    return " ".join(token for tokens in token_groups for token in sorted(tokens))


def _token_ratio(tokens_a: list[str], tokens_b: list[str]) -> float:
    intersection = set(tokens_a) & set(tokens_b)
    diff_a = set(tokens_a) - intersection
    diff_b = set(tokens_b) - intersection
    if intersection and not (diff_a and diff_b):
        return 100
    common = _join_sorted_tokens(intersection)
    full_a = _join_sorted_tokens(intersection, diff_a)
    full_b = _join_sorted_tokens(intersection, diff_b)
    pairs = {
        (_join_sorted_tokens(tokens_a), _join_sorted_tokens(tokens_b)),
        (full_a, full_b),
    }
    intersection_score = (
        200 * len(common) / (len(common) + min(len(full_a), len(full_b)))
    )
    return max(intersection_score, *(_whole(a, b) for a, b in pairs))


def similarity_of(a: str, b: str, at_least: float = 0.0) -> float:
    """Return the similarity of two keys, rounded to six decimal places; only equal keys score 100.

    Scores of ``at_least`` or more are exact. Lower scores may be underestimated, which lets a
    search prune candidates that cannot reach the cutoff.
    """
    if not a or not b:
        return 0.0
    cutoff = at_least - _ROUNDING_TOLERANCE
    tokens_a, tokens_b = a.split(), b.split()
    has_multiple_tokens = len(tokens_a) + len(tokens_b) > 2
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < FRAGMENT_FROM:
        best_score = _whole(a, b)
        if has_multiple_tokens and max(best_score, cutoff) < WORD_ORDER_WEIGHT * 100:
            best_score = max(
                best_score, WORD_ORDER_WEIGHT * _token_ratio(tokens_a, tokens_b)
            )
        return round(best_score, 6)

    partial_weight = _partial_ratio_weight(length_ratio)
    best_score = 0.0
    pair_weights = {(a, b): partial_weight}
    if not set(tokens_a).isdisjoint(tokens_b):
        best_score = WORD_ORDER_WEIGHT * partial_weight * 100
    elif has_multiple_tokens:
        for left, right in ((tokens_a, tokens_b), (set(tokens_a), set(tokens_b))):
            pair_weights.setdefault(
                (_join_sorted_tokens(left), _join_sorted_tokens(right)),
                WORD_ORDER_WEIGHT * partial_weight,
            )
    for (left, right), weight in pair_weights.items():
        best_score = max(
            best_score,
            weight * _partial_ratio(left, right, max(best_score, cutoff) / weight),
        )
    if 200 / (1 + length_ratio) > max(best_score, cutoff):
        best_score = max(best_score, _whole(a, b))
    return round(best_score, 6)


class Outline(NamedTuple):
    """An order-independent signature of a key's tokens and characters, used to upper-bound its scores."""

    key: str
    words: frozenset[str]
    repeats_a_word: bool
    letters: int

    @classmethod
    def of(cls, key: str) -> "Outline":
        tokens = key.split()
        normalised_key = " ".join(tokens)
        # Encode character counts as a bitset: 32 bits for first occurrences, 32 for second, and so on.
        char_masks = (
            int.from_bytes(b"\0\0\0\1" * normalised_key.count(char)) << ord(char) % 32
            for char in set(normalised_key)
        )
        return cls(
            key, frozenset(tokens), len(set(tokens)) < len(tokens), sum(char_masks)
        )


def _score_upper_bound(a: Outline, b: Outline) -> float:
    """Return an upper bound on the score by assuming that all shared characters align."""
    min_len, max_len = sorted((len(a.key), len(b.key)))
    has_duplicate_tokens = a.repeats_a_word or b.repeats_a_word
    n_shared = min_len if has_duplicate_tokens else (a.letters & b.letters).bit_count()
    token_bound = (
        100 * WORD_ORDER_WEIGHT
        if has_duplicate_tokens or not a.words.isdisjoint(b.words)
        else 0
    )
    full_bound = 200 * n_shared / (min_len + max_len)
    if max_len < FRAGMENT_FROM * min_len:
        return max(full_bound, token_bound)
    return max(
        full_bound,
        _partial_ratio_weight(max_len / min_len)
        * max(200 * n_shared / (min_len + n_shared), token_bound),
    )


def find_best_matches(
    key: str,
    candidates: Sequence[Outline],
    top_k: int | None = None,
    at_least: float = 0.0,
) -> list[tuple[str, float]]:
    """Return candidates scoring ``at_least`` or more, optionally only the ``top_k``; input order breaks ties.

    The result is exact. Candidates are scored in descending order of upper bound until no more can qualify.
    """
    query = Outline.of(key)
    matches = []
    top_k = top_k or len(candidates)
    upper_bounds = (
        (_score_upper_bound(query, candidate), index)
        for index, candidate in enumerate(candidates)
    )
    for upper_bound, index in sorted(upper_bounds, reverse=True):
        if upper_bound < at_least - _ROUNDING_TOLERANCE:
            break
        if (score := similarity_of(key, candidates[index].key, at_least)) >= at_least:
            bisect.insort(matches, (-score, index))
            del matches[top_k:]
            if len(matches) == top_k:
                at_least = -matches[-1][0]
    return [(candidates[index].key, -negated_score) for negated_score, index in matches]


def similarity(left: Column | str, right: Column | str) -> Column:
    """Apply :func:`similarity_of` to two match key columns using an Arrow UDF."""

    def score_pairs(left_keys: pa.Array, right_keys: pa.Array) -> pa.Array:
        return pa.array(
            map(similarity_of, left_keys.to_pylist(), right_keys.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(score_pairs, "double")(left, right)
