"""City name standardisation and reports for manually reviewing the matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio, sum_counts
from freguesia.functions.spelling import display_case
from freguesia.operators.cleaning import require_columns
from freguesia.operators.lookup import Lookup, count_by
from freguesia.operators.matching import (
    MATCH_THRESHOLD,
    Dictionary,
    match_spellings,
    get_most_frequent_names,
    rank_entries_by_key,
)
from freguesia.runtime import checkpoint

MATCH_COLUMNS = ("cidade_padronizada", "city_match_key", "city_match_score")
N_INFERRED_NAMES = 5
NEAR_MISS_THRESHOLD = 70
COVERAGE_THRESHOLDS = (70, 75, 80, 85, 90, 95, 100)


def infer_city_names(customers: DataFrame, top_n: int = N_INFERRED_NAMES) -> DataFrame:
    """Return the most frequent city names. These may include common misspellings."""
    require_columns(customers, "cidade")
    return get_most_frequent_names(customers, "cidade", top_n).withColumnRenamed(
        "name", "city_name"
    )


def city_mapping(
    customers: DataFrame,
    dictionary: Dictionary | None,
    threshold: float = MATCH_THRESHOLD,
) -> Lookup:
    """Map each spelling of ``cidade`` to its normalised key, standard name, matched entry and score.

    An unmatched value keeps its own spelling, in display case, and its best score. Names are
    inferred from the customer data only when no dictionary is given.
    """
    require_columns(customers, "cidade")
    if dictionary is None:
        names = infer_city_names(customers).select("rank_no", "city_name")
        dictionary = Dictionary.from_lines(names.toDF("line_no", "line_text"))
    mapping = match_spellings(customers, "cidade", dictionary, threshold).select(
        "cidade",
        "n_rows",
        F.col("value_key").alias("cidade_normalizada"),
        display_case("standard_name").alias("cidade_padronizada"),
        F.when(F.col("matched"), F.col("match_key"))
        .otherwise("")
        .alias("city_match_key"),
        F.col("score").alias("city_match_score"),
    )
    return Lookup(mapping, "cidade")


def with_city(customers: DataFrame, mapping: Lookup) -> DataFrame:
    """Add the normalised key and the three match columns from a :func:`city_mapping`."""
    return mapping.attach(customers, "cidade_normalizada", *MATCH_COLUMNS)


def audit_mapping(mapping: Lookup) -> DataFrame:
    """Return every spelling with its match result, sorted by standard name and spelling."""
    return mapping.table.select("cidade", *MATCH_COLUMNS).orderBy(
        F.asc_nulls_last("cidade_padronizada"), F.asc_nulls_last("cidade")
    )


def compute_coverage(
    scored: DataFrame, thresholds: Sequence[float], *group_by: str
) -> DataFrame:
    """Compute the percentage of rows matched at each threshold, from scored spellings with ``n_rows``."""
    is_matched = F.col("city_match_score") >= F.col("threshold")
    n_rows = sum_counts("n_rows")
    n_matched = sum_counts("n_rows", is_matched)
    return (
        scored.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy(*group_by, "threshold")
        .agg(
            n_rows.alias("n_rows"),
            n_matched.alias("n_matched"),
            ratio(100 * n_matched, n_rows).alias("coverage_pct"),
            F.count_if(~is_matched & F.col("cidade").isNotNull()).alias(
                "n_unmatched_spellings"
            ),
        )
    )


def compute_coverage_by_snapshot(
    customers: DataFrame,
    dictionary: Dictionary,
    thresholds: Sequence[int] = COVERAGE_THRESHOLDS,
) -> DataFrame:
    """Run :func:`compute_coverage` per snapshot, scoring each spelling only once across all snapshots."""
    spellings = checkpoint(count_by(customers, "ingest_date", "cidade"))
    scored = city_mapping(spellings, dictionary).attach(spellings, "city_match_score")
    return compute_coverage(scored, thresholds, "ingest_date")


def score_all_pairs(customers: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Score every distinct city key against every dictionary entry."""
    ranked = rank_entries_by_key(customers, "cidade", dictionary)
    return ranked.select("value_key", "match_key", "score")


def find_uncertain_matches(
    customers: DataFrame,
    dictionary: Dictionary,
    threshold: float = MATCH_THRESHOLD,
    near_miss_threshold: float = NEAR_MISS_THRESHOLD,
) -> DataFrame:
    """Find city keys that score just below the threshold, or meet it for two entries with no perfect match."""
    best_score = F.col("best_score")
    second_score = F.col("second_score")
    reason = F.when(
        (best_score >= near_miss_threshold) & (best_score < threshold), "near_miss"
    ).when((best_score < 100) & (second_score >= threshold), "ambiguous")
    top_matches = {
        f"{label}_{name}": F.max(F.when(F.col("place") == rank, F.col(source)))
        for rank, label in ((1, "best"), (2, "second"))
        for name, source in (("key", "match_key"), ("score", "score"))
    }
    return (
        rank_entries_by_key(customers, "cidade", dictionary, keep=2)
        .groupBy("value_key", "n_rows")
        .agg(*(value.alias(name) for name, value in top_matches.items()))
        .select("value_key", reason.alias("reason"), *top_matches, "n_rows")
        .filter(F.col("reason").isNotNull())
    )
