"""Propose new dictionary entries from unmatched values."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import sum_counts
from freguesia.functions.similarity import similarity_of
from freguesia.operators.expand import expand_rows
from freguesia.operators.matching import MATCH_THRESHOLD
from freguesia.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_df,
    repartition_by_row_count,
)

_LEADERS_PER_PASS = 500
_KEYS_PER_TASK = 20_000
_PROPOSAL_SCHEMA = """
    round_no int, proposed_key string, own_rows bigint, keys_gained bigint, rows_gained bigint,
    rows_left bigint
"""


def _find_first_match(
    key: str, proposals: Sequence[str], threshold: float
) -> str | None:
    return next(
        (p for p in proposals if similarity_of(key, p, threshold) >= threshold), None
    )


def _assign_keys_to_proposals(
    unmatched: DataFrame, proposals: Sequence[str], threshold: float
) -> DataFrame:
    def match_proposal(key: str) -> Iterator[tuple[str | None]]:
        yield (_find_first_match(key, proposals, threshold),)

    repartitioned = repartition_by_row_count(unmatched, _KEYS_PER_TASK)
    return checkpoint(
        expand_rows(repartitioned, match_proposal, ["value_key"], "claimed_by string")
    )


def propose_entries(
    matches: DataFrame, n_entries: int = 20, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Propose dictionary entries greedily, picking the most frequent unmatched key each round.

    ``matches`` is the output of :func:`freguesia.operators.matching.match_spellings`. Whether a key is
    proposed depends only on higher-ranked keys, so each iteration selects many proposals from a bounded
    batch of top keys, then removes the keys they match in a single pass.
    """
    unmatched, metrics = checkpoint_with_metrics(
        matches.filter(~F.col("matched") & (F.col("value_key") != ""))
        .groupBy("value_key")
        .agg(F.sum("n_rows").alias("n_rows")),
        n_rows=sum_counts("n_rows"),
    )
    report, rows_left = [], metrics["n_rows"]
    while rows_left and len(report) < n_entries:
        proposals: dict[str, int] = {}
        for key, n_rows in unmatched.orderBy(F.desc("n_rows"), "value_key").take(
            _LEADERS_PER_PASS
        ):
            is_below_limit = len(report) + len(proposals) < n_entries
            if (
                is_below_limit
                and _find_first_match(key, list(proposals), threshold) is None
            ):
                proposals[key] = n_rows
        assignments = _assign_keys_to_proposals(unmatched, list(proposals), threshold)
        match_counts = (
            assignments.groupBy("claimed_by")
            .agg(F.count("*"), F.sum("n_rows"))
            .collect()
        )
        counts_by_proposal = {key: counts for key, *counts in match_counts}
        for key, own_rows in proposals.items():
            rows_left -= counts_by_proposal[key][1]
            report.append(
                (len(report) + 1, key, own_rows, *counts_by_proposal[key], rows_left)
            )
        unmatched = assignments.filter(F.col("claimed_by").isNull()).drop("claimed_by")
    return create_small_df(unmatched.sparkSession, report, _PROPOSAL_SCHEMA)
