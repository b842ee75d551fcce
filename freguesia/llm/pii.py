"""Detect and redact personally identifiable information (PII).

Strict patterns and validation detect four base kinds: ``email``, ``ip``, ``card`` and ``phone``. A classifier
catches what these miss, such as obfuscated email addresses, mistyped card numbers and local phone numbers:

1. High-recall generators propose overlapping candidate spans for the ``LEARNED_KINDS``.
2. Gradient-boosted trees score each candidate from its format and context words.
3. Scores are calibrated per kind on held-out texts. Spans that meet the threshold are accepted, highest score
   first where they overlap.

Personal names are not detected. Each row is scanned in full using only its own text, and a null or empty text
has no findings.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freguesia.llm import pii_examples
from freguesia.llm.batches import sanitize_text
from freguesia.llm.boosting import BoostedTrees, calibrated_threshold
from freguesia.llm.pii_candidates import (
    BASE_KINDS,
    LEARNED_KINDS,
    N_FEATURES,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidates,
    features,
)
from freguesia.llm.spans import Span, SpanFinder, covered_by, scan_matching_texts

KINDS = (*BASE_KINDS, *LEARNED_KINDS)
MIN_PROBABILITY = 0.4
MAX_TRAINING_CANDIDATES = 50_000

_HOLDOUT_MODULUS = 4
_CANDIDATES_PER_BATCH = 5_000
_EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float64()),
        "label": pa.bool_(),
    }
)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for text_hash, text, true_spans in (row.values() for row in batch.to_pylist()):
            positives = {
                (span["kind"], span["start"], span["end"])
                for span in true_spans or ()
                if span
            }
            for span in find_candidates(text):
                vector = np.array(features(text, span), float)
                examples.append(
                    {
                        "draw": text_hash,
                        "kind": span.kind,
                        "features": vector,
                        "label": span in positives,
                    }
                )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def _drop_covered_spans(scored_spans: list[tuple[float, Span]]) -> Iterator[Span]:
    """Yield spans by descending score, skipping any that are fully covered by higher-ranked spans."""
    is_covered = np.zeros(max((span.end for _, span in scored_spans), default=0), bool)
    for _, span in sorted(scored_spans, reverse=True):
        if not is_covered[span.start : span.end].all():
            is_covered[span.start : span.end] = True
            yield span


@dataclass(frozen=True)
class PersonalDataFinder(SpanFinder):
    """PII detector with gradient-boosted trees and a margin threshold for each learned kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> "PersonalDataFinder":
        """Train on up to ``max_candidates`` candidates from a DataFrame of ``text`` and ground-truth ``spans``.

        A quarter of the texts are held out for calibration. ``min_probability`` is below 0.5 by default
        because a false negative costs more than an unnecessary redaction.
        """
        texts = labelled.select(
            F.xxhash64("text").alias("draw"),
            sanitize_text("text").alias("text"),
            "spans",
        )
        # Without the shuffle, texts generated in Python would need a second worker process per task.
        examples = texts.repartition("draw").mapInArrow(
            _label_candidates, from_arrow_schema(_EXAMPLE_SCHEMA)
        )
        sample = (
            examples.orderBy(*_EXAMPLE_SCHEMA.names).limit(max_candidates).toArrow()
        )
        vectors = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FEATURES)
        )
        labels = sample["label"].to_numpy()
        kinds = sample["kind"].to_numpy()
        is_holdout = sample["draw"].to_numpy() % _HOLDOUT_MODULUS == 0
        if is_holdout.all():
            raise ValueError(
                "The labelled texts hold too few candidates to learn from."
            )

        trees = BoostedTrees.fit(vectors[~is_holdout], labels[~is_holdout])
        thresholds = {}
        for kind in LEARNED_KINDS:
            mask = is_holdout & (kinds == kind)
            thresholds[kind] = calibrated_threshold(
                trees.margins(vectors[mask]), labels[mask], min_probability
            )
        return cls(trees, thresholds)

    @classmethod
    def standard(cls, spark: SparkSession) -> "PersonalDataFinder":
        """Train a detector on the built-in synthetic examples, for use when no labelled data is available."""
        return cls.train(pii_examples.generate_labelled_texts(spark))

    def _scan(self, texts: list[str]) -> Iterator[list[Span]]:
        base_spans_by_row = [list(find_base_spans(text)) for text in texts]
        candidates = (
            (row, span)
            for row, (text, is_covered) in enumerate(
                zip(texts, map(covered_by, base_spans_by_row))
            )
            for span in find_candidates(text)
            if not is_covered(span.start, span.end)
        )
        accepted = [[] for _ in texts]
        while batch := list(itertools.islice(candidates, _CANDIDATES_PER_BATCH)):
            margins = self.trees.margins(
                np.array([features(texts[row], span) for row, span in batch], float)
            )
            for (row, span), margin in zip(batch, margins):
                if margin >= self.thresholds[span.kind]:
                    accepted[row].append((margin - self.thresholds[span.kind], span))
        for base_spans, scored_spans in zip(base_spans_by_row, accepted):
            spans = [*base_spans, *_drop_covered_spans(scored_spans)]
            yield sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text in a batch, sorted in ``KINDS`` order and then by start offset."""
        return scan_matching_texts(texts, PREFILTER_PATTERN, self._scan)
