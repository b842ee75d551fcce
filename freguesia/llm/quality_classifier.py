"""A text quality classifier trained with weak supervision (data programming; Ratner et al., 2016).

1. Overlapping heuristic labelling rules vote on every document, and a label model estimates their accuracies.
2. Its posterior probabilities are the soft labels for a logistic regression on hashed features: the
   frequencies of words, word shapes and shape bigrams.
3. Only the linear model is used to score documents, including those on which the rules abstain.

The regression is fitted on shards of a bounded sample, one per task, and the shards' weights are averaged.
A row's score depends only on its text. Null or blank text scores 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.llm.arrays import splitmix64, lengths_to_parent_indices, sigmoid
from freguesia.llm.batches import (
    CHUNK_BYTES,
    iter_chunk_slices,
    map_chunks,
    sanitize_text,
)
from freguesia.llm.descent import minimise_with_adam
from freguesia.llm.frames import (
    hash_partition_id,
    repartition_and_group,
    count_partitions,
    deterministic_sample,
)
from freguesia.llm.label_model import LabelModel, Rule
from freguesia.llm.text_signals import compute_text_signals
from freguesia.llm.words import Words, hash_strings, split_words

N_FEATURES = 1 << 16
MAX_TRAINING_DOCS = 16_000
SHARD_DOCS = 2_000
MIN_SCORE = 0.5
LABELLING_RULES = (
    Rule("n_plain_words", usual=(0.9, 1), tolerated=(0.7, 1), min_words=20),
    Rule("n_short_words", usual=(0.2, 0.7), tolerated=(0.12, 0.85), min_words=30),
    Rule("n_symbols", usual=(0, 0.02), tolerated=(0, 0.1)),
    Rule("n_noisy_words", usual=(0, 0.02), tolerated=(0, 0.1)),
    Rule("n_letterless_words", usual=(0, 0.1), tolerated=(0, 0.25), min_words=20),
    Rule("n_shouted_words", usual=(0, 0.1), tolerated=(0, 0.3)),
    Rule("n_stutters", usual=(0, 0.05), tolerated=(0, 0.2)),
    Rule("n_top_word", usual=(0, 0.12), tolerated=(0, 0.22), min_words=30),
    Rule("n_distinct_words", usual=(0.3, 1), tolerated=(0.15, 1)),
    Rule("n_repeat_words", usual=(0, 0.2), tolerated=(0, 0.6)),
)

# A word shape collapses each run of lowercase letters, uppercase letters or digits to one character.
_WORD_SHAPE_PATTERNS = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
# Smoothing term added to the word count when computing frequencies, so that very short texts give weak evidence.
_DAMPING_WORDS = 10
_BIAS_INDEX = N_FEATURES
_PENALTY = 1e-5


def _extract_word_features(words: Words) -> list[np.ndarray]:
    """Return three hashed feature indices per word: the lowercased word, its shape and its shape bigram."""
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = splitmix64(hash_strings(shapes))[words.codes]
    prev_shapes = np.where(
        word_hashes == np.roll(word_hashes, 1), np.uint64(1), np.roll(shapes, 1)
    )
    prev_shapes[words.offsets[:-1][words.lengths > 0]] = 0
    bigrams = splitmix64(splitmix64(prev_shapes) + shapes)
    return [
        (hashes % np.uint64(N_FEATURES)).view(np.int64)
        for hashes in (word_hashes, shapes, bigrams)
    ]


def _build_feature_matrix(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Build the sparse feature matrix in COO format (rows, columns, values), with a constant bias column."""
    n_texts = len(texts)
    parts = [(np.arange(n_texts), np.full(n_texts, _BIAS_INDEX), np.ones(n_texts))]
    for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
        words = split_words(texts[chunk])
        for features in _extract_word_features(words):
            flat_indices, counts = np.unique(
                lengths_to_parent_indices(words.lengths) * N_FEATURES + features,
                return_counts=True,
            )
            rows, columns = np.divmod(flat_indices, N_FEATURES)
            parts.append(
                (
                    rows + chunk.start,
                    columns,
                    counts / (words.lengths[rows] + _DAMPING_WORDS),
                )
            )
    return tuple(map(np.concatenate, zip(*parts)))


def _fit_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("text")
    rows, columns, values = _build_feature_matrix(shard["text"].combine_chunks())
    labels = shard["label"].to_numpy()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (sigmoid(np.bincount(rows, weights[columns] * values)) - labels) / len(
            labels
        )
        return np.bincount(columns, errors[rows] * values) + _PENALTY * np.append(
            weights[:_BIAS_INDEX], 0
        )

    weights = minimise_with_adam(
        gradient, np.zeros(N_FEATURES + 1), n_steps=120, step_size=0.5
    )
    return pa.table({"feature": np.arange(len(weights)), "weight": weights})


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights (one per hashed feature, then the bias) and the label model used to train them."""

    weights: np.ndarray
    teacher: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = LABELLING_RULES,
        max_training_docs: int = MAX_TRAINING_DOCS,
        text_column: str = "text",
    ) -> "QualityClassifier":
        """Fit the label model on all rows, and the classifier on up to about ``max_training_docs`` distinct texts."""
        label_model = LabelModel.fit(docs, compute_text_signals(text_column), rules)
        texts_df = docs.select(sanitize_text(text_column).alias("text"))
        sample_df, n_sampled = deterministic_sample(texts_df, max_training_docs, "text")
        signals_df = (
            sample_df.distinct()
            .withColumn("signals", compute_text_signals("text"))
            .filter("signals.n_words > 0")
        )
        n_shards = count_partitions(n_sampled, SHARD_DOCS)
        labelled_df = signals_df.select(
            "text",
            label_model.probability(F.col("signals")).alias("label"),
            hash_partition_id(n_shards, "text").alias("shard"),
        )
        shard_weights_df = repartition_and_group(
            labelled_df, n_shards, "shard"
        ).applyInArrow(_fit_shard, "feature long, weight double")
        avg_weights = (
            shard_weights_df.groupBy("feature")
            .agg(F.avg("weight").alias("weight"))
            .toArrow()
        )
        weights = np.zeros(N_FEATURES + 1, np.float32)
        weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
        return cls(weights, label_model)

    def score(self, text_column: str = "text") -> Column:
        """Return a column with the probability that the text is high quality."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            word_scores = sum(
                weights[features] for features in _extract_word_features(words)
            )
            means = np.bincount(
                lengths_to_parent_indices(words.lengths), word_scores, len(texts)
            ) / (words.lengths + _DAMPING_WORDS)
            return pa.array(
                np.where(words.lengths > 0, sigmoid(means + weights[_BIAS_INDEX]), 0.0)
            )

        return map_chunks(lambda: score_texts, pa.float64(), sanitize_text(text_column))

    def classify(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Add or replace the ``quality_score`` and ``kept`` columns."""
        scored_df = docs.withColumn("quality_score", self.score(text_column))
        return scored_df.withColumn("kept", F.col("quality_score") >= min_score)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self.score(text_column) >= min_score)
