"""Detected text spans: representation, formatting and redaction."""

import itertools
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.llm.batches import map_chunks, sanitize_text

SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def covered_by(spans: Iterable[Span]) -> Callable[[int, int], bool]:
    """Return a predicate that checks whether a range is fully contained in one of ``spans``."""
    intervals = sorted((span.start, span.end) for span in spans)
    starts = [start for start, _ in intervals]
    max_ends = list(itertools.accumulate((end for _, end in intervals), max, initial=0))
    return lambda start, end: max_ends[bisect_right(starts, start)] >= end


def scan_matching_texts(
    texts: pa.Array, prefilter: str, scan: Callable[[list[str]], Iterable[list[Span]]]
) -> list[list[Span]]:
    """Return the spans of each text, running ``scan`` only on texts that match the ``prefilter`` regex.

    ``prefilter`` must match every text that contains a span.
    """
    indices = np.flatnonzero(pc.match_substring_regex(texts, prefilter))
    spans_per_text = [[] for _ in range(len(texts))]
    for index, spans in zip(indices, scan(texts.take(indices).to_pylist())):
        spans_per_text[index] = spans
    return spans_per_text


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the earliest one."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


class SpanFinder(ABC):
    """Base class for span detectors that run on a DataFrame without a shuffle."""

    @abstractmethod
    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans detected in each text of a batch."""

    def find(
        self, docs: DataFrame, text_column: str = "text", into: str = "spans"
    ) -> DataFrame:
        """Add or replace column ``into`` with an array of ``(kind, start, end)``, empty for a null text."""

        def find_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.spans(texts), SPANS)

        return docs.withColumn(
            into, map_chunks(lambda: find_batch, SPANS, sanitize_text(text_column))
        )

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Redact the detected spans. Texts without spans, null texts and all other columns are unchanged."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            pairs = zip(texts, self.spans(texts))
            return pa.array(
                [
                    redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in pairs
                ],
                pa.string(),
            )

        redacted = map_chunks(
            lambda: redact_batch, pa.string(), sanitize_text(text_column)
        )
        return docs.withColumn(text_column, F.coalesce(redacted, F.col(text_column)))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
