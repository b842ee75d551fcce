"""Score documents with a Stupid Backoff n-gram model (Brants et al., 2007).

A word's score is ``count(n-gram) / count(its first n - 1 words)`` for the longest known n-gram ending in that
word, multiplied by ``backoff`` for each context word dropped. A unigram's score is its relative frequency in
the corpus. An out-of-vocabulary word backs off once more and is treated as having a count of 1.

Counts are stored in hash-partitioned tables and joined to the exploded n-grams; the log scores are then
summed per document. Nothing is pruned or broadcast, so the model grows with the corpus. See ``key_counts``.

Text is split on ASCII whitespace, ASCII letters are lowercased, and the initial context is padded with start
markers. Every input row produces one output row, even if its integer id is null or duplicated:

==============  ==================================================================
``n_words``     0 for a null or blank text
``n_backoffs``  number of words whose highest-order n-gram is unseen
``n_unknown``   number of out-of-vocabulary words
``log_score``   sum of the natural logs of the scores; 0 if there are no words
``perplexity``  ``exp(-log_score / n_words)``; null if there are no words
==============  ==================================================================
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.arrays import (
    KeyGroups,
    list_sums,
    splitmix64,
    count_within_groups,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from freguesia.llm.frames import materialise
from freguesia.llm.key_counts import (
    KEYS_PER_BUCKET,
    Block,
    KeyCounts,
    WordBlocks,
    hashes_to_keys,
)
from freguesia.runtime import create_small_df

ORDER = 3
BACKOFF = 0.4

_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(("id", "n_words", "n_backoffs", "n_unknown"), pa.int64())
    | {"log_score": pa.float64()}
)


def _ngram_keys(block: Block, order: int) -> np.ndarray:
    """Return a matrix whose row ``n - 1`` holds the key of the n-gram ending at each position.

    The first position of each document is its start marker.
    """
    marker_positions = lengths_to_offsets(block.lengths + 1)[:-1]
    words = np.insert(block.words, lengths_to_offsets(block.lengths)[:-1], 0)
    keys = np.empty((order, len(words)), np.int64)
    hashes = np.zeros_like(words)
    for n in range(order):
        hashes = np.roll(hashes, 1)
        hashes[marker_positions] = n
        hashes = splitmix64(hashes + words)
        keys[n] = hashes_to_keys(hashes)
    return keys


@dataclass(frozen=True)
class _Scorer:
    order: int
    backoff: float
    corpus_words: int
    leave_own_out: bool

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.backoff <= 1:
            raise ValueError(
                "The order must be at least 1, and the backoff factor above 0 and at most 1."
            )

    def explode(self, block: Block) -> np.ndarray:
        return _ngram_keys(block, self.order).ravel()

    def sum_per_document(self, block: Block, joined_counts: np.ndarray) -> pa.Table:
        keys = _ngram_keys(block, self.order)
        counts = KeyGroups(keys.ravel()).spread(joined_counts).reshape(keys.shape)
        offsets = lengths_to_offsets(block.lengths + 1)
        doc_indices = lengths_to_parent_indices(block.lengths + 1)
        context_counts = np.full(len(doc_indices), self.corpus_words)
        if self.leave_own_out:
            context_counts -= block.lengths[doc_indices]
            for n in range(self.order):
                counts[n] -= count_within_groups(keys[n], doc_indices)

        relative_freqs = 1 / np.maximum(context_counts, 1)
        backoff_steps = np.full(len(doc_indices), self.order)
        for n in range(self.order):
            is_known = (counts[n] > 0) & (counts[n] <= context_counts)
            np.divide(counts[n], context_counts, out=relative_freqs, where=is_known)
            backoff_steps[is_known] = self.order - 1 - n
            context_counts = np.roll(counts[n], 1)
        relative_freqs[offsets[:-1]], backoff_steps[offsets[:-1]] = 1, 0

        log_scores = np.bincount(
            doc_indices, np.log(relative_freqs) + backoff_steps * math.log(self.backoff)
        )
        n_backoffs = list_sums(backoff_steps > 0, offsets)
        n_unknown = list_sums(backoff_steps == self.order, offsets)
        return pa.table(
            [block.ids, block.lengths, n_backoffs, n_unknown, log_scores],
            schema=_SCORES_SCHEMA,
        )

    def scores(
        self, blocks: WordBlocks, joined_counts: DataFrame, id_column: str
    ) -> DataFrame:
        doc_scores = blocks.finish(joined_counts, self.sum_per_document, _SCORES_SCHEMA)
        perplexity = F.exp(-F.try_divide("log_score", "n_words"))
        return doc_scores.withColumn("perplexity", perplexity).withColumnRenamed(
            "id", id_column
        )


@dataclass(frozen=True)
class NgramModel:
    """The counts of all n-grams of up to ``order`` words in a corpus of ``n_words`` words."""

    counts: KeyCounts
    order: int
    n_words: int

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        order: int = ORDER,
        id_column: str = "doc_id",
        text_column: str = "text",
        keys_per_bucket: int = KEYS_PER_BUCKET,
    ) -> "NgramModel":
        blocks = WordBlocks(corpus, id_column, text_column)
        n_buckets = blocks.buckets_for(order, keys_per_bucket)
        counts = blocks.count(
            lambda block: _ngram_keys(block, order).ravel(), n_buckets
        ).added_up()
        return cls(
            KeyCounts(materialise(counts.slices), n_buckets), order, blocks.n_words
        )

    def score(
        self,
        docs: DataFrame,
        backoff: float = BACKOFF,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each document's id and scores, for example to compare a crawl with a trusted corpus."""
        scorer = _Scorer(self.order, backoff, self.n_words, leave_own_out=False)
        blocks = WordBlocks(docs, id_column, text_column)
        ngrams = blocks.count(scorer.explode, self.counts.n_buckets)
        return scorer.scores(blocks, ngrams.joined_to(self.counts), id_column)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.slices.write.parquet(f"{path}/counts")
        settings = [(self.counts.n_buckets, self.order, self.n_words)]
        schema = "n_buckets long, `order` int, n_words long"
        create_small_df(
            self.counts.slices.sparkSession, settings, schema
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        n_buckets, order, n_words = spark.read.parquet(f"{path}/settings").first()
        return cls(
            KeyCounts(spark.read.parquet(f"{path}/counts"), n_buckets), order, n_words
        )


def score_leave_one_out(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    id_column: str = "doc_id",
    text_column: str = "text",
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Return each document's id and scores under a model fitted on all other rows.

    A document's own n-grams are subtracted from the counts. Otherwise all of them would be known, and rare
    gibberish would get the best scores.
    """
    blocks = WordBlocks(docs, id_column, text_column)
    scorer = _Scorer(order, backoff, blocks.n_words, leave_own_out=True)
    ngrams = blocks.count(scorer.explode, blocks.buckets_for(order, keys_per_bucket))
    return scorer.scores(blocks, ngrams.joined_to_itself(), id_column)
