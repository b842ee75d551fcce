"""Estimate the accuracy of heuristic rules from their agreement, without labels (Dawid and Skene, 1979).

Each rule labels a text as good or junk, or abstains, and has a separate accuracy for each class. Most rules
detect a single kind of junk and pass everything else, so a negative vote carries more weight than a positive
one. Expectation-maximisation (EM) estimates these accuracies and the proportion of good texts.

Spark aggregates the rows into a count for each combination of votes. EM runs on those counts, of which there
are at most ``3 ** len(rules)``.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.llm.arrays import sigmoid

logger = logging.getLogger(__name__)

GOOD, ABSTAIN, JUNK = 1, 0, -1
MAX_RULES = 12

# Priors as (probability, pseudo-count of texts). On a small or clean corpus, they prevent the model from
# classifying a harmless minority of texts as junk.
_PRIOR_GOOD_SHARE = (0.8, 10)
_PRIOR_ON_GOOD = (0.99, 50)
_PRIOR_ON_JUNK = (0.4, 20)
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """A labelling rule based on the ratio of the signals ``count`` and ``per``.

    Votes ``GOOD`` if the ratio is within ``usual`` and ``JUNK`` if it is outside ``tolerated``. Abstains in
    between, and on texts with fewer than ``min_words`` words.
    """

    count: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]
    per: str = "n_words"
    min_words: int = 10

    def vote(self, signals: Column) -> Column:
        ratio = F.when(
            signals["n_words"] >= self.min_words,
            F.try_divide(signals[self.count], signals[self.per]),
        )
        votes = F.when(ratio.between(*self.usual), GOOD).when(
            ~ratio.between(*self.tolerated), JUNK
        )
        return votes.otherwise(ABSTAIN)


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    probability, pseudo_count = prior
    return (successes + probability * pseudo_count) / (trials + pseudo_count)


@dataclass(frozen=True)
class Accuracies:
    """The proportion of good texts, and each rule's accuracy on good texts and on junk."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and per-rule log-likelihood ratios for good and junk votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.on_good / (1 - self.on_junk)),
            np.log((1 - self.on_good) / self.on_junk),
        )

    @classmethod
    def estimate(
        cls, votes: np.ndarray, n_texts: np.ndarray, max_iterations: int = 10_000
    ) -> "Accuracies":
        """Run EM on the rows of ``votes``, weighted by ``n_texts``. Log a warning if it does not converge."""
        is_positive = votes == GOOD
        is_negative = votes == JUNK
        p_good = np.where(is_negative.sum(axis=1) < 2, 0.99, 0.01)
        previous_p_good = np.inf
        for _ in range(max_iterations):
            n_good = n_texts * p_good
            n_junk = n_texts * (1 - p_good)
            good_accuracy = _smooth_rate(
                n_good @ is_positive,
                n_good @ (is_positive | is_negative),
                _PRIOR_ON_GOOD,
            )
            junk_accuracy = _smooth_rate(
                n_junk @ is_negative,
                n_junk @ (is_positive | is_negative),
                _PRIOR_ON_JUNK,
            )
            good_share = float(
                _smooth_rate(n_good.sum(), n_texts.sum(), _PRIOR_GOOD_SHARE)
            )
            # Constrain each rule to be no worse than chance, which prevents label switching.
            estimate = cls(
                good_share, good_accuracy, np.maximum(junk_accuracy, 1 - good_accuracy)
            )
            if np.abs(p_good - previous_p_good).max(initial=0) < _CONVERGENCE_TOLERANCE:
                return estimate
            prior, pos_weights, neg_weights = estimate.log_odds()
            p_good, previous_p_good = (
                sigmoid(prior + is_positive @ pos_weights + is_negative @ neg_weights),
                p_good,
            )
        logger.warning(
            "The accuracies had not settled after %d iterations.", max_iterations
        )
        return estimate


@dataclass(frozen=True)
class LabelModel:
    rules: tuple[Rule, ...]
    accuracies: Accuracies

    @classmethod
    def fit(cls, df: DataFrame, signals: Column, rules: Sequence[Rule]) -> "LabelModel":
        """Estimate the rules' accuracies from their votes on all rows of ``df``."""
        if not 1 <= len(rules) <= MAX_RULES:
            raise ValueError(f"A label model takes from 1 to {MAX_RULES} rules.")
        votes = [
            rule.vote(F.col("signals")).alias(f"vote_{n}")
            for n, rule in enumerate(rules)
        ]
        vote_counts = (
            df.select(signals.alias("signals")).groupBy(*votes).count().toArrow()
        )
        table = np.unique(
            np.column_stack([column.to_numpy() for column in vote_counts.columns]),
            axis=0,
        )
        return cls(tuple(rules), Accuracies.estimate(table[:, :-1], table[:, -1]))

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a text is good."""
        prior, pos_weights, neg_weights = self.accuracies.log_odds()
        log_odds = F.lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds += F.lit([neg_weight, 0.0, pos_weight])[rule.vote(signals) - JUNK]
        return 1 / (1 + F.exp(-log_odds))
