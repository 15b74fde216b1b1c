"""Merge-on-read tables that support inserts, updates and deletes without a full rewrite.

Plain Parquet has no MERGE, so this is a minimal implementation for the upsert and streaming jobs.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from isotherm.operators.grouping import last_per_key
from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import conform_to_schema, union_dataframes
from isotherm.sources import files
from isotherm.sources.parts import (
    CHANGES,
    FOLD,
    Part,
    compaction_span,
    list_active_change_parts,
    write_part_if_absent,
)

# Changes up to this size are broadcast, so the base table is not shuffled at all.
SMALL_CHANGES_BYTES = 2 << 20

_PERIOD = "period"


@dataclass(frozen=True)
class KeyedLayout:
    """The schema, partitioning and conflict resolution rules of a keyed table.

    The latest row by ``recency`` is kept for each ``key``, so merges are idempotent and
    order-independent. A row with a null in the ``value`` column is a tombstone. It is hidden from
    reads but retained, so that a late-arriving older change cannot restore the deleted key.

    ``period`` is a SQL expression for a key's partition: a calendar-based, low-cardinality integer.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    recency: tuple[str, ...]
    value: str
    period: str = "0"


class KeyedTable:
    """A log of merged changes, stored as Parquet partitioned by period.

    Each merge atomically writes only its own changes. Tiered compaction combines every eight merges
    into one part, and every eight such parts in turn, which limits both the number of active parts
    and write amplification. The first merge, which holds any backfill, is never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: KeyedLayout) -> None:
        self.layout = layout
        self._spark = spark
        self._folder = folder

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first. Each has one row per key."""
        return list_active_change_parts(self._spark, self._folder)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge changes and return the stored rows. Recency columns must be non-null.

        A streaming query passes its ``batch_id`` so that replaying a batch is idempotent. It must
        then be the table's only writer.
        """
        part_number = batch_id
        if part_number is None:
            part_number = max((part.number + 1 for part in self.parts()), default=0)
        written_part = self._write(
            conform_to_schema(changes, self.layout.schema), CHANGES, part_number
        )
        if compaction_span(part_number) > 1:
            to_compact = [
                part
                for part in self.parts()
                if part.number > part_number - compaction_span(part_number)
            ]
            self._write(self._scan(to_compact), FOLD, part_number)
        return self._scan([written_part])

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            period
            for (period,) in df.selectExpr(self.layout.period).distinct().collect()
        }

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self.winners().filter(col(self.layout.value).isNotNull())

    def winners(
        self,
        periods: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key, including tombstones, optionally limited to ``periods``.

        ``key_filter`` runs before deduplication and must keep or drop all rows of a key. The oldest
        part is never fully re-aggregated, only joined to newer keys in partitions that have any.
        """
        parts, key = self.parts(), self.layout.key
        periods = set(self._partitions(parts).values() if periods is None else periods)
        changed_periods = periods & set(self._partitions(parts[1:]).values())
        unchanged_df = key_filter(self._scan(parts[:1], periods - changed_periods))
        if not changed_periods:
            return unchanged_df
        base_df, updates_df = (
            key_filter(self._scan(subset, changed_periods))
            for subset in (parts[:1], parts[1:])
        )
        matched_df = lookup_join(
            base_df, updates_df.select(*key), key, "left_semi", match_nulls=True
        )
        unmatched_df = lookup_join(
            base_df, updates_df.select(*key), key, "left_anti", match_nulls=True
        )
        return union_dataframes(
            [unchanged_df, unmatched_df, self._latest(matched_df.union(updates_df))]
        )

    def applied_to(self, built: DataFrame) -> DataFrame:
        """Apply the changes to the base table ``built``, replacing all rows with matching keys.

        The recency columns are added, and are null for unchanged rows.
        """
        return self._spark.sql(
            self.overlay_query(), built=built, changes=self._scan(self.parts())
        )

    def overlay_query(self) -> str:
        """Return the SQL for ``applied_to`` and views, templated on ``{built}`` and ``{changes}``.

        Unless the changes are broadcast, only changed periods are joined; the rest skip the shuffle.
        """
        layout, parts = self.layout, self.parts()
        data_cols = ", ".join(
            name for name in layout.schema.names if name not in layout.recency
        )
        key_cols = ", ".join(layout.key)
        recency_cols = ", ".join(layout.recency)
        null_recency_cols = ", ".join(f"NULL AS {name}" for name in layout.recency)
        period_filter = "true"
        hint = ""
        join_clause = f"{{changes}} USING ({key_cols})"
        if (
            sum(files.size_in_bytes(self._spark, part.path) for part in parts)
            > SMALL_CHANGES_BYTES
        ):
            periods = ", ".join(map(str, sorted(set(self._partitions(parts).values()))))
            period_filter = f"({layout.period}) IN ({periods})"
            hint = "/*+ SHUFFLE_HASH(changed) */"
            join_clause = self._changed_keys()
        return f"""
            SELECT {data_cols}, {null_recency_cols} FROM {{built}} WHERE ({period_filter}) IS NOT TRUE
            UNION ALL
            SELECT {hint} {data_cols}, {null_recency_cols}
            FROM {{built}} AS built LEFT ANTI JOIN {join_clause} WHERE {period_filter}
            UNION ALL
            SELECT {data_cols}, {recency_cols} FROM (
                SELECT winner.* FROM (
                    SELECT max(struct({recency_cols}, {data_cols})) AS winner FROM {{changes}} GROUP BY {key_cols}
                )
            ) WHERE {layout.value} IS NOT NULL
        """

    def _changed_keys(self) -> str:
        """Return the SQL clause joining ``built`` to the changed keys, grouped by series and period.

        This keeps the rows of a series co-located, so they compress well, and avoids a sort.
        """
        (*series_cols, date_col), period_expr = self.layout.key, self.layout.period
        group_cols = ", ".join([*series_cols, f"{period_expr} AS _period"])
        join_conditions = [f"built.{name} = changed.{name}" for name in series_cols]
        # As in ``lookup_join``, the hash lets Spark split a skewed key.
        join_conditions += [
            f"({period_expr}) = _period",
            f"hash({period_expr}) = hash(_period)",
        ]
        return f"""
            (SELECT {group_cols}, collect_set({date_col}) AS _days FROM {{changes}} GROUP BY ALL) AS changed
            ON {" AND ".join(join_conditions)} AND array_contains(_days, {date_col})
        """

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.layout.key, self.layout.recency)

    def _write(self, df: DataFrame, kind: str, part_number: int) -> Part:
        latest_df = self._latest(df).withColumn(_PERIOD, expr(self.layout.period))
        sorted_df = latest_df.sortWithinPartitions(_PERIOD, *self.layout.key)
        return write_part_if_absent(
            sorted_df, self._folder, kind, part_number, partition_by=[_PERIOD]
        )

    def _partitions(self, parts: list[Part]) -> dict[str, int]:
        paths_per_part = (
            files.glob(self._spark, f"{part.path}/{_PERIOD}=*") for part in parts
        )
        return {
            path: int(path.rpartition("=")[2])
            for paths in paths_per_part
            for path in paths
        }

    def _scan(
        self, parts: list[Part], periods: Collection[int] | None = None
    ) -> DataFrame:
        paths = [part.path for part in parts]
        if periods is not None and set(
            (partitions := self._partitions(parts)).values()
        ) - set(periods):
            paths = [path for path, period in partitions.items() if period in periods]
        reader = self._spark.read.schema(self.layout.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)
