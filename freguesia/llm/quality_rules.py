"""Rule-based text quality filtering by weighted vote.

The rules are standard heuristics for web text. A label model weights their votes by accuracies estimated
from the corpus itself, so a text that fails only one unreliable rule is kept. Two base rules apply
regardless of the vote: a text needs at least ten words, and at most 20% of them may be in repeated passages.

Each row is evaluated on its text alone, even if its id is null or duplicated. Null or blank text has no words
and therefore fails the base rules.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.llm.frames import materialise, where_derived
from freguesia.llm.label_model import JUNK, LabelModel, Rule
from freguesia.llm.text_signals import compute_text_signals

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
RULES = (
    Rule("word_chars", usual=(3.5, 7), tolerated=(2.5, 12)),
    Rule("n_symbols", usual=(0, 0.03), tolerated=(0, 0.15)),
    Rule("n_dup_lines", usual=(0, 0.15), tolerated=(0, 0.4), per="n_lines"),
    Rule("n_repeat_words", usual=(0, 0.1), tolerated=(0, 0.5)),
    Rule("n_stutters", usual=(0, 0.05), tolerated=(0, 0.3)),
    Rule("n_top_word", usual=(0, 0.12), tolerated=(0, 0.25), min_words=30),
    Rule("n_plain_words", usual=(0.85, 1), tolerated=(0.6, 1), min_words=30),
    Rule("n_short_words", usual=(0.2, 1), tolerated=(0.1, 1), min_words=30),
    Rule("n_letterless_words", usual=(0, 0.1), tolerated=(0, 0.3), min_words=30),
    Rule("n_shouted_words", usual=(0, 0.1), tolerated=(0, 0.4)),
    Rule("n_noisy_words", usual=(0, 0.02), tolerated=(0, 0.15)),
    Rule(
        "n_sentence_ends",
        usual=(0.025, math.inf),
        tolerated=(0.008, math.inf),
        min_words=100,
    ),
)
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _fails_base_rules(signals: Column) -> Column:
    too_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * signals["n_words"]
    )
    return (signals["n_words"] < MIN_WORDS) | too_repetitive


def _passes_quality_filter(
    signals: Column, model: LabelModel, min_probability: float
) -> Column:
    return ~_fails_base_rules(signals) & (model.probability(signals) >= min_probability)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, main signals, ``base_failed``, ``kept``, ``quality_probability`` and ``objections``.

    ``objections`` lists the rules that voted against the text. The input is scanned once.
    """
    signals_df = materialise(
        docs.select(
            F.col(id_column).alias("id"),
            compute_text_signals(text_column).alias("signals"),
        )
    )
    signals = F.col("signals")
    model = LabelModel.fit(signals_df, signals, rules)
    failed_rules = F.array(
        *(F.when(rule.vote(signals) == JUNK, rule.count) for rule in rules)
    )
    return signals_df.select(
        F.col("id").alias(id_column),
        *(signals[name].alias(name) for name in REPORTED_SIGNALS),
        _fails_base_rules(signals).alias("base_failed"),
        _passes_quality_filter(signals, model, min_probability).alias("kept"),
        model.probability(signals).alias("quality_probability"),
        F.array_join(failed_rules, ",").alias("objections"),
    )


def keep_good(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged. Texts are scanned twice and never shuffled."""
    model = LabelModel.fit(docs, compute_text_signals(text_column), rules)
    return where_derived(
        docs,
        compute_text_signals(text_column),
        lambda signals: _passes_quality_filter(signals, model, min_probability),
    )
