"""Top-k queries over large joins that avoid computing the full join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from isotherm.operators.joins import lookup_join
from isotherm.sources.scratch import materialize

# Number of extreme readings a top-k search tries before falling back to all readings.
SEARCH_DEPTH = 1_000


@dataclass(frozen=True)
class Ranking:
    """The top ``count`` rows ordered by ``columns``. Only the first column can sort descending."""

    columns: tuple[str, ...]
    count: int
    descending: bool = False

    def first(self, df: DataFrame) -> DataFrame:
        """Return the top rows in order. Null sorts as the smallest value."""
        ascending = [not self.descending] + [True] * (len(self.columns) - 1)
        return df.orderBy(list(self.columns), ascending=ascending).limit(self.count)


def top_k_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Return the top-k rows of an inner join without computing all matching pairs.

    ``right`` must contain the join keys and one double column. The ranking must cover every column
    of both sides and sort that column ascending. A left row's best match is then the minimum right
    value, so only rows whose best match ranks in the top k can appear in the result.
    """
    (value_col,) = (column for column in right.columns if column not in keys)
    nulls_first = coalesce(value_col, lit(float("-inf")))
    min_per_key = right.groupBy(*keys).agg(F.min(nulls_first).alias(value_col))
    top_rows = ranking.first(lookup_join(left, min_per_key, keys)).drop(value_col)
    return ranking.first(right.join(broadcast(top_rows), list(keys)))


def find_top_k_candidates(
    readings: DataFrame,
    column: str,
    ranking: Ranking,
    build_report: Callable[[Column], DataFrame],
    *,
    depth: int = SEARCH_DEPTH,
) -> DataFrame:
    """Return a superset of an expensive report's top-k rows, including all ties on value.

    ``build_report`` takes a predicate on ``column`` and returns the rows derived from the matching
    readings. The ranking must sort by that value first. If the most extreme readings yield at least
    k rows, no other reading can rank and the search costs only scans. Otherwise it falls back to
    all readings.
    """
    values = readings.select(column).filter(col(column).isNotNull())
    extremes = Ranking((column,), depth, ranking.descending).first(values).collect()
    if len(extremes) == depth:
        threshold = extremes[-1][column]
        is_extreme = (
            col(column) >= threshold if ranking.descending else col(column) <= threshold
        )
        candidates = materialize(build_report(is_extreme))
        if candidates.count() >= ranking.count:
            return candidates
    return build_report(lit(True))
