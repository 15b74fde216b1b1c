"""Exact document length statistics, computed from a histogram and its suffix sums."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    when,
)

from isotherm.llm.bpe import Tokenizer, count_tokens
from isotherm.sources.scratch import materialize

# Lengths are summed in ranges of this width. Texts have under 2^31 tokens, bounding the range count.
RANGE_WIDTH = 4096


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths in tokens.

    ``table`` has one row per observed ``length``, with its ``n_docs``, the next ``shorter`` observed
    length (-1 if none), and the suffix sums ``docs_from`` and ``tokens_from`` over all documents of
    at least that length. All methods query this table without rescanning the corpus.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int
    longest: int

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return, for each ``share``, the smallest ``length`` covering that fraction of documents."""
        return self.table.select(
            explode(self._reached(probabilities)).alias("share"), "length"
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Return ``truncated_docs`` and ``tokens_kept`` after truncating at each ``context_limit``."""
        if any(limit < 0 for limit in limits):
            raise ValueError("a context limit cannot be negative")

        def is_in_row_interval(limit: Column) -> Column:
            capped = least(limit, lit(self.longest))
            return (capped > col("shorter")) & (capped <= col("length"))

        row_limits = F.filter(
            lit(list(limits)).cast("array<bigint>"), is_in_row_interval
        )
        return self.table.withColumn("context_limit", explode(row_limits)).select(
            *self._truncation()
        )

    def every_limit(self, probabilities: Sequence[float] = ()) -> DataFrame:
        """Return ``truncated_totals`` for every limit from 0 to the maximum length.

        ``n_docs`` counts the documents of exactly that length, and ``quantiles`` lists the
        probabilities whose quantile equals it.
        """
        starts = expr(f"explode(sequence(shorter + 1, length, {RANGE_WIDTH}L))")
        range_limits = expr(
            f"explode(sequence(start, least(start + {RANGE_WIDTH - 1}, length)))"
        )
        limits_df = self.table.withColumn("start", starts).withColumn(
            "context_limit", range_limits
        )
        is_observed = col("context_limit") == col("length")
        return limits_df.select(
            *self._truncation(),
            when(is_observed, col("n_docs")).otherwise(0).alias("n_docs"),
            when(is_observed, self._reached(probabilities))
            .otherwise(array())
            .alias("quantiles"),
        )

    def _truncation(self) -> list[Column]:
        limit = col("context_limit")
        length = col("length")
        docs_from = col("docs_from")
        truncated_docs = docs_from - when(limit >= length, col("n_docs")).otherwise(0)
        tokens_kept = (
            self.total_tokens - col("tokens_from") + least(limit, length) * docs_from
        )
        return [
            limit,
            truncated_docs.alias("truncated_docs"),
            tokens_kept.alias("tokens_kept"),
        ]

    def _reached(self, probabilities: Sequence[float]) -> Column:
        """Return an array of the probabilities whose quantile equals the row's length."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("a share must lie between 0 and 1")
        shorter_docs = self.total_docs - col("docs_from")
        matches = []
        for p in probabilities:
            rank = lit(max(1, ceil(Fraction(str(p)) * self.total_docs)))
            matches.append(
                when(rank.between(shorter_docs + 1, shorter_docs + col("n_docs")), p)
            )
        return array_compact(array(*matches).cast("array<double>"))


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> LengthHistogram:
    """Tokenize each full text once and count documents by length.

    All rows are counted, including duplicates and null ids. A null or empty text has length 0.
    For empty input, the totals are 0 and all queries return no rows.
    """
    lengths = count_tokens(documents.select("text"), tokenizer)
    counts = lengths.groupBy(col("n_tokens").alias("length")).agg(
        count("*").alias("n_docs")
    )
    return _with_suffix_sums(materialize(counts))


def _with_suffix_sums(counts: DataFrame) -> LengthHistogram:
    """Compute suffix sums within each length range, then add the totals of all later ranges."""
    counts = counts.withColumn("range", expr(f"length DIV {RANGE_WIDTH}"))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(col("n_docs") * col("length"))
    summary = (
        counts.groupBy("range")
        .agg(doc_sum, token_sum, F.max("length"))
        .toArrow()
        .sort_by("range")
    )
    ranges, range_docs, range_tokens, max_lengths = (
        column.to_numpy() for column in summary.columns
    )
    max_lengths = np.append(-1, max_lengths)
    range_offsets = {
        "range": ranges,
        "later_docs": range_docs.sum() - range_docs.cumsum(),
        "later_tokens": range_tokens.sum() - range_tokens.cumsum(),
        "longest_before": max_lengths[:-1],
    }
    range_offsets = broadcast(
        counts.sparkSession.createDataFrame(pa.table(range_offsets))
    )
    desc_window = Window.partitionBy("range").orderBy(desc("length"))
    table = counts.join(range_offsets, "range").select(
        "length",
        "n_docs",
        coalesce(lead("length").over(desc_window), "longest_before").alias("shorter"),
        (doc_sum.over(desc_window) + col("later_docs")).alias("docs_from"),
        (token_sum.over(desc_window) + col("later_tokens")).alias("tokens_from"),
    )
    return LengthHistogram(
        table, int(range_docs.sum()), int(range_tokens.sum()), int(max_lengths[-1])
    )
