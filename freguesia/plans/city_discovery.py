"""City name discovery: spelling clusters, learned dictionary entries, and matching against large dictionaries.

Throughout this module, ``keys`` is the output of :func:`freguesia.operators.matching.count_keys`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.spelling import display_case, match_key
from freguesia.operators.blocking import (
    generate_candidate_pairs,
    hash_if_long,
    build_one_edit_edges,
    score_pairs,
    find_similar_pairs,
)
from freguesia.operators.components import connected_components
from freguesia.operators.lookup import Lookup, count_by
from freguesia.operators.matching import MATCH_THRESHOLD
from freguesia.operators.ranking import add_running_totals
from freguesia.runtime import checkpoint, checkpoint_with_metrics

# Minimum similarity score and name-to-key evidence ratio for a key to be a variant of a canonical name.
VARIANT_SCORE, VARIANT_DOMINANCE = 75, 12


def cluster_spellings(keys: DataFrame) -> DataFrame:
    """Cluster keys connected by single-character edits, labelling each cluster with its most frequent key."""
    keys = checkpoint(keys.select("value_key", "n_rows"))
    members = (
        keys.withColumn("node", hash_if_long(F.col("value_key")))
        .join(
            connected_components(build_one_edit_edges(keys, "value_key")),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min_by("value_key", F.struct(-F.col("n_rows"), "value_key")).alias(
            "family_key"
        ),
        F.count("*").alias("family_size"),
        F.sum("n_rows").alias("family_rows"),
    )
    cluster_columns = clusters.columns[1:]
    lookup = Lookup(clusters.withColumn("n_rows", F.col("family_size")), "component")
    return lookup.attach(members, *cluster_columns).select(
        "value_key", "n_rows", *cluster_columns
    )


class BlockingResult(NamedTuple):
    """Matches, with the number of scored candidate pairs and the number of possible pairs."""

    matches: DataFrame
    n_scored: int
    n_possible: int


def match_by_blocking(
    keys: DataFrame, entries: DataFrame, threshold: float = MATCH_THRESHOLD
) -> BlockingResult:
    """Match keys to ``entries.match_key``, scoring only the pairs that share trigrams or a word."""
    keys, key_count = checkpoint_with_metrics(
        keys.select("value_key", "n_rows"), n=F.count("*")
    )
    entries, entry_count = checkpoint_with_metrics(
        entries.select("match_key"), n=F.count("*")
    )
    exact = entries.select(
        F.col("match_key").alias("value_key"), "match_key", F.lit(100.0).alias("score")
    )
    inexact = keys.join(exact.select("value_key"), "value_key", "left_anti")
    scored, pair_count = checkpoint_with_metrics(
        score_pairs(generate_candidate_pairs(inexact, entries)), n=F.count("*")
    )
    best_matches = (
        scored.unionByName(exact)
        .filter(F.col("score") >= threshold)
        .groupBy("value_key")
        .agg(F.max(F.struct("score", "match_key")).alias("best"))
    )
    matches = keys.join(best_matches, "value_key", "left").select(
        *keys.columns, "best.match_key", "best.score"
    )
    return BlockingResult(matches, pair_count["n"], key_count["n"] * entry_count["n"])


def learn_canonical_names(keys: DataFrame) -> DataFrame:
    """Infer the canonical spelling of each key without a dictionary.

    A key's evidence is its row count times its number of distinct spellings. A real name is entered by many
    people, with varying case and accents, whereas even a frequent misspelling tends to come from one
    source in one form. Keys are resolved in bands of decreasing evidence: each maps to the most similar
    canonical name that meets ``VARIANT_SCORE`` and ``VARIANT_DOMINANCE``, or else becomes canonical itself.
    """
    keys, metrics = checkpoint_with_metrics(
        keys.select(
            "value_key",
            "n_rows",
            (F.col("n_rows") * F.col("n_spellings")).alias("evidence"),
        ),
        evidence=F.max("evidence"),
    )
    evidence = F.col("evidence")
    upper_bound = (metrics["evidence"] or 0) // VARIANT_DOMINANCE
    resolved = keys.filter(evidence > upper_bound).withColumn(
        "learned_key", F.col("value_key")
    )
    while upper_bound:
        band = keys.filter(
            evidence.between(upper_bound // VARIANT_DOMINANCE + 1, upper_bound)
        )
        canonical_names = resolved.filter(
            F.col("learned_key") == F.col("value_key")
        ).select(F.col("value_key").alias("match_key"), evidence.alias("name_evidence"))
        best_matches = (
            find_similar_pairs(band, canonical_names, VARIANT_SCORE)
            .join(canonical_names, "match_key")
            .join(band, "value_key")
            .filter(F.col("name_evidence") >= evidence * VARIANT_DOMINANCE)
            .groupBy("value_key")
            .agg(
                F.max(F.struct("score", "name_evidence", "match_key"))[
                    "match_key"
                ].alias("learned_key")
            )
        )
        resolved_band = band.join(best_matches, "value_key", "left").withColumn(
            "learned_key", F.coalesce("learned_key", "value_key")
        )
        resolved = resolved.unionByName(checkpoint(resolved_band))
        upper_bound //= VARIANT_DOMINANCE
    return resolved.drop("evidence")


def build_learned_dictionary(learned: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the learned names as dictionary lines, most frequent first, each in its most common spelling."""
    spellings = (
        count_by(customers, "cidade")
        .groupBy(match_key("cidade").alias("learned_key"))
        .agg(F.max_by("cidade", F.struct("n_rows", "cidade")).alias("spelling"))
    )
    name_counts = learned.groupBy("learned_key").agg(F.sum("n_rows").alias("n_rows"))
    ranked = add_running_totals(
        name_counts.join(spellings, "learned_key"),
        [],
        [F.desc("n_rows"), "learned_key"],
        {"names": F.lit(1)},
    )
    return ranked.select(
        F.col("running_names").alias("line_no"),
        display_case("spelling").alias("line_text"),
        "n_rows",
    )
