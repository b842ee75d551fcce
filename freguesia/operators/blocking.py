"""Blocking for fuzzy matching: generate candidate pairs of match keys with equi-joins on shared tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.similarity import (
    FRAGMENT_FROM,
    TINY_FRAGMENT_ABOVE,
    similarity,
)
from freguesia.operators.cleaning import compute_once
from freguesia.operators.lookup import count_by
from freguesia.operators.tiles import find_closest_entries, join_in_tiles
from freguesia.runtime import checkpoint, repartition_by_row_count

# Two keys are candidates if they share at least this fraction of the smaller key's trigrams. Two typos
# in ten letters, roughly what the match threshold allows, leave four of ten trigrams intact.
MIN_SHARED_TRIGRAMS = 0.33

_SCORES_PER_TASK = 200_000


def _words(key: Column | str) -> Column:
    return F.array_distinct(F.split(key, "[^a-z]+"))


def _extract_trigrams(key: Column | str) -> Column:
    """Return the distinct trigrams of a key's words, padding each word with one space on both sides."""
    padded = F.concat(F.lit(" "), F.array_join(_words(key), " "), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(.[a-z].))"), 1))


def _compute_trigram_weights(entries: DataFrame) -> DataFrame:
    """Return each trigram in ``entries`` with its ``weight``, the inverse square root of its frequency.

    Keys use 26 letters and the space, so there are at most 27 × 26 × 27 trigrams to broadcast.
    """
    counts = count_by(
        entries.select(F.explode(_extract_trigrams("match_key")).alias("trigram")),
        "trigram",
    )
    return F.broadcast(counts.select("trigram", F.pow("n_rows", -0.5).alias("weight")))


def _build_postings(keys: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Return one row per key and trigram, limited to the trigrams in ``weights``.

    All are flagged as rare except the key's most frequent ones, which carry a small share of its total weight.
    """
    key_window = Window.partitionBy(key)
    weight_sum = F.sum("weight")
    cumulative_weight = weight_sum.over(key_window.orderBy("weight", "trigram"))
    return (
        keys.select(key, _extract_trigrams(key).alias("trigrams"))
        .select(
            key,
            F.array_size("trigrams").alias(f"{key}_size"),
            F.explode("trigrams").alias("trigram"),
        )
        .join(weights, "trigram")
        .withColumn(
            f"{key}_rare",
            cumulative_weight >= MIN_SHARED_TRIGRAMS * weight_sum.over(key_window),
        )
        .drop("weight")
    )


def _block_by_trigrams(values: DataFrame, entries: DataFrame) -> DataFrame:
    weights = _compute_trigram_weights(entries)
    value_postings = checkpoint(_build_postings(values, "value_key", weights))
    entry_postings = checkpoint(_build_postings(entries, "match_key", weights))
    # Weighted prefix filtering (Chaudhuri et al., 2006): the smaller key joins on its rare trigrams
    # only, so a leading word shared by thousands of names does not cause a join explosion.
    value_is_smaller = F.col("value_key_size") <= F.col("match_key_size")
    smaller_value_pairs = join_in_tiles(
        value_postings.filter("value_key_rare"), entry_postings, "trigram"
    )
    larger_value_pairs = join_in_tiles(
        value_postings, entry_postings.filter("match_key_rare"), "trigram"
    )
    n_shared = F.array_size(
        F.array_intersect(
            _extract_trigrams("value_key"), _extract_trigrams("match_key")
        )
    )
    return (
        smaller_value_pairs.filter(value_is_smaller)
        .unionByName(larger_value_pairs.filter(~value_is_smaller))
        .groupBy("value_key", "match_key")
        .agg(F.min(F.least("value_key_size", "match_key_size")).alias("smaller"))
        .filter(n_shared >= MIN_SHARED_TRIGRAMS * F.col("smaller"))
        .drop("smaller")
    )


def _block_by_word(values: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair keys of dissimilar length that share a word.

    The shared word gives such pairs a fixed score, so one representative entry is enough.
    """
    representatives = (
        entries.select("match_key", F.explode(_words("match_key")).alias("word"))
        .groupBy("word", F.length("match_key"))
        .agg(F.min("match_key").alias("match_key"))
        .select("word", "match_key")
    )
    lengths = F.length("value_key"), F.length("match_key")
    value_words = values.select(
        "value_key", F.explode(_words("value_key")).alias("word")
    )
    return (
        join_in_tiles(value_words, representatives, "word")
        .filter(
            (F.greatest(*lengths) / F.least(*lengths)).between(
                FRAGMENT_FROM, TINY_FRAGMENT_ABOVE
            )
        )
        .groupBy("value_key")
        .agg(F.min("match_key").alias("match_key"))
    )


def generate_candidate_pairs(values: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs of ``values.value_key`` and ``entries.match_key``."""
    return (
        _block_by_trigrams(values, entries)
        .unionByName(_block_by_word(values, entries))
        .distinct()
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add the similarity ``score`` of each ``value_key`` and ``match_key`` pair."""
    repartitioned = repartition_by_row_count(pairs, _SCORES_PER_TASK)
    return compute_once(repartitioned, {"score": similarity("value_key", "match_key")})


def find_similar_pairs(
    values: DataFrame, entries: DataFrame, min_score: float
) -> DataFrame:
    """Return all pairs of ``values.value_key`` and ``entries.match_key`` with ``score >= min_score``."""
    return find_closest_entries(values, entries.select("match_key"), at_least=min_score)


def hash_if_long(text: Column) -> Column:
    """Return a deterministic key of bounded length: the text itself, or its SHA-256 if over 64 bytes."""
    return F.when(F.octet_length(text) <= 64, text).otherwise(
        F.concat(F.lit("#"), F.sha2(text, 256))
    )


def build_one_edit_edges(keys: DataFrame, key: str) -> DataFrame:
    """Build edges that connect all keys at edit distance 1, without enumerating every pair.

    Nodes are :func:`hash_if_long` keys. Each key yields one pattern per wildcard substitution and
    one per wildcard insertion. Keys that share a pattern are one edit apart, so each is linked to the
    minimum node for that pattern. A pattern matches at most one key per alphabet character, plus one.
    """
    position = F.col("at")
    pattern = F.concat(
        F.substr(key, F.lit(1), position),
        F.lit("*"),
        F.substr(key, position + F.col("n_replaced") + 1),
    )
    return (
        keys.select(key, hash_if_long(F.col(key)).alias("node"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(key))))
        .withColumn("n_replaced", F.explode(F.lit([0, 1])))
        .select("node", hash_if_long(pattern).alias("pattern"))
        .select(
            "node", F.min("node").over(Window.partitionBy("pattern")).alias("linked_to")
        )
    )
