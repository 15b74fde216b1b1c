"""Small helpers for filtering, labeling and unioning DataFrames."""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit, struct
from pyspark.sql.types import StructType

from isotherm.session import get_shuffle_partitions


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once, in generated code.

    A generator prevents Spark from inlining their expressions into later filters and aggregates.
    """
    optimizer_barrier = inline_outer(array(struct(*columns)))
    return rows.withColumns(columns).select(*rows.columns, optimizer_barrier)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism, as Spark would coalesce small but expensive partitions."""
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *keys)


def thin_out_copies(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Unlike a batch ``distinct``, streaming deduplication sends every duplicate of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def prepend_literal_columns(rows: DataFrame, **literals: str) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *[lit(value).alias(name) for name, value in literals.items()], "*"
    )


def union_dataframes(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
