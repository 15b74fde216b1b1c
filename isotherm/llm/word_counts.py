"""Corpus word counts, used to score words that map to the same token.

Counts of the most frequent words are broadcast, so most lookups avoid a shuffle. The rest are
resolved with a join. The broadcast size affects performance only, never the scores.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log, monotonically_increasing_id

from isotherm.llm.arrays import SortedHashMap
from isotherm.sources.scratch import MaterializationScope, materialize

BROADCAST_WORDS = 1_000_000


@dataclass(frozen=True)
class WordCounts:
    """Broadcast counts of ``common`` words by key, and a table of ``others`` seen more than once.

    Words missing from both default to a count of 1.
    """

    common: Broadcast
    others: DataFrame

    def settle(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``rare`` keys with their summed ``log_counts`` and materialize the result."""
        with MaterializationScope(df.sparkSession) as scope:
            df = scope.store(df.withColumn("row", monotonically_increasing_id()))
            rare_keys = df.select("row", explode("rare").alias("key"))
            # Use sort-merge joins: both sides grow with the corpus, so neither is safe to broadcast.
            rare_counts = rare_keys.join(self.others.hint("merge"), "key")
            log_counts = rare_counts.groupBy("row").agg(
                F.sum(log("count")).alias("log_counts")
            )
            result = df.drop("rare").join(log_counts.hint("merge"), "row", "left")
            return materialize(result.drop("row").fillna({"log_counts": 0.0}))


def broadcast_word_counts(word_counts: DataFrame, capacity: int) -> WordCounts:
    """Split materialized ``key`` and ``count`` rows, broadcasting at most ``capacity`` of them."""
    cutoff = 1
    for count, num_words in sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= num_words
        if capacity < 0:
            cutoff = count
            break
    common = word_counts.filter(col("count") > cutoff).toArrow()
    broadcast_counts = word_counts.sparkSession.sparkContext.broadcast(
        SortedHashMap(*map(np.asarray, common))
    )
    return WordCounts(
        broadcast_counts, word_counts.filter(col("count").between(2, cutoff))
    )
