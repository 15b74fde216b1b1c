"""Distinguish inherently toxic words from words that also appear in clean texts.

Labelled documents in which the classifier flags exactly one span vote on other such texts. A span
is exempt if documents with similar spans were labelled clean more often, by a clear margin.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, xxhash64

from isotherm.llm.string_kernel import NystromFeatureMap

# Minimum normalized kernel value for two spans to count as similar.
MIN_SIMILARITY = 0.5
# Required margin of clean over toxic votes, so a single mislabelled text cannot exempt a span.
MIN_VOTE_MARGIN = 2


@dataclass(frozen=True)
class SpanVotes:
    """Spans that were a text's only flagged span, with their vote margins (clean minus toxic)."""

    spans: tuple[bytes, ...] = ()
    leads: tuple[int, ...] = ()

    def excuse(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of spans that are not toxic on their own. Unmatched spans stay toxic."""
        if not self.spans:
            return np.zeros(len(spans), bool)
        return (self._landmarks.kernel(spans) >= MIN_SIMILARITY) @ np.array(
            self.leads
        ) >= MIN_VOTE_MARGIN

    @cached_property
    def _landmarks(self) -> NystromFeatureMap:
        return NystromFeatureMap(pa.array(self.spans, pa.binary()))


def count_span_votes(examples: DataFrame, max_spans: int) -> SpanVotes:
    """Count votes for the most frequent spans, given ``text``, ``toxic`` and a nullable ``span``.

    Duplicate texts are counted once.
    """
    examples = examples.select("span", "toxic", xxhash64("text")).distinct()
    vote_margin = F.sum(1 - 2 * col("toxic")).alias("lead")
    span_stats = examples.groupBy("span").agg(vote_margin, count("*").alias("texts"))
    # Drop nulls on the driver: a filter would be pushed down and evaluate the span twice.
    top_spans = span_stats.orderBy(isnull("span"), desc("texts"), "span").take(
        max_spans
    )
    top_spans = [row for row in top_spans if row.span is not None]
    return SpanVotes(
        tuple(bytes(row.span) for row in top_spans),
        tuple(row.lead for row in top_spans),
    )
