"""Key uniqueness and referential integrity checks. Violations are reported, never raised."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    grouping,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
    year,
)

from isotherm.operators.rows import (
    with_columns_evaluated_once,
    prepend_literal_columns,
    union_dataframes,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


class ForeignKey(NamedTuple):
    """Constraint that every value in a child table's column exists in the same parent column."""

    child: str
    column_name: str
    parent: str


def key_counts(
    df: DataFrame, key: Sequence[str], *, monthly: bool = False, **conditions: Column
) -> DataFrame:
    """Return one row with ``row_count``, ``key_count`` and ``repeated_keys``, including null keys.

    The same scan also counts the rows matching each named condition. With ``monthly``, keys that
    differ only in the month of ``dt`` are pivoted into one row. The result is the same, but monthly
    series produce a twelfth as many intermediate rows.
    """
    group_keys, predicates = list(key), ["true"]
    if monthly:
        df = df.withColumn("_month", F.expr("coalesce(month(dt), 1)"))
        group_keys = [
            *[name for name in key if name != "dt"],
            year("dt"),
            dayofmonth("dt"),
        ]
        predicates = [f"_month = {month}" for month in range(1, 13)]
    key_filters = {
        f"_size_{i}": F.expr(predicate) for i, predicate in enumerate(predicates)
    }
    count_exprs = [
        count_if(condition).alias(name)
        for name, condition in (key_filters | conditions).items()
    ]

    def build_sum_sql(template: str) -> str:
        return f"coalesce(sum({' + '.join(map(template.format, key_filters))}), 0)"

    counts = df.groupBy(*group_keys).agg(*count_exprs)
    return counts.selectExpr(
        f"{build_sum_sql('{}')} AS row_count",
        f"{build_sum_sql('int({} > 0)')} AS key_count",
        f"{build_sum_sql('int({} > 1)')} AS repeated_keys",
        *[f"coalesce(sum({name}), 0) AS {name}" for name in conditions],
    )


def unmatched_counts(
    load_table: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count child rows (``row_count``) and orphan rows (``unmatched_count``) per foreign key.

    ``load_table`` resolves a table name to a DataFrame. Nulls always count as unmatched. Each child
    is scanned once, and both sides are reduced to one row per value before the join, so frequent
    values cause neither fan-out nor skew.
    """
    child_columns = defaultdict(set)
    for child, column, _ in foreign_keys:
        child_columns[child].add(column)
    counts = union_dataframes(
        prepend_literal_columns(
            _value_counts(load_table(name), sorted(child_columns[name])), child=name
        )
        for name in child_columns
    )
    parent_values = union_dataframes(
        load_table(parent)
        .select(column)
        .distinct()
        .select(lit(parent), lit(column), col(column).cast("string"), lit(True))
        .toDF("parent", "column_name", "value", "known")
        for parent, column in sorted(
            {(parent, column) for _, column, parent in foreign_keys}
        )
    )
    # Include a row per constraint so that empty child tables still appear in the result.
    constraints = counts.sparkSession.tvf.explode(
        lit([list(fk) for fk in foreign_keys])
    ).select(*[col("col")[i].alias(name) for i, name in enumerate(ForeignKey._fields)])
    child_values = counts.join(constraints, ["child", "column_name"])
    return (
        child_values.join(parent_values, ["parent", "column_name", "value"], "left")
        .unionByName(constraints, allowMissingColumns=True)
        .groupBy(*ForeignKey._fields)
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE known IS NULL), 0) AS unmatched_count"
            ),
        )
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per ``column_name`` and ``value``, with values cast to string."""
    column_name = coalesce(*[when(grouping(column) == 0, column) for column in columns])
    value = coalesce(*[col(column).cast("string") for column in columns])
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("column_name"), count("*").alias("count")
    )
    return counts.select("column_name", value.alias("value"), "count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct and null counts, and whether it is a candidate key."""
    profiles_sql = ", ".join(
        f"struct('{name}' AS column_name, count(DISTINCT `{name}`) AS distinct_count, "
        f"count(`{name}`) AS filled)"
        for name in df.columns
    )
    summary = df.selectExpr(
        "count(*) AS row_count", f"array({profiles_sql}) AS profiles"
    )
    return summary.select("row_count", inline("profiles")).selectExpr(
        "column_name",
        "row_count",
        "distinct_count",
        "row_count - filled AS null_count",
        "distinct_count = row_count AS is_key",
    )


def estimate_cardinalities(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each column (excluding nulls) and each named composite key.

    Runs in a single pass and shuffles only the HyperLogLog sketches.
    """
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in df.columns}
    hashes |= {label: xxhash64(*key) for label, key in keys.items()}
    estimates_sql = ", ".join(
        f"struct('{name}' AS column_name, "
        f"hll_sketch_estimate(hll_sketch_agg(`hash_{name}`, {_SKETCH_BITS})) AS distinct_estimate)"
        for name in hashes
    )
    hashed = with_columns_evaluated_once(
        df, **{f"hash_{name}": expr for name, expr in hashes.items()}
    )
    summary = hashed.selectExpr(
        "count(*) AS row_count", f"array({estimates_sql}) AS estimates"
    )
    return summary.select("row_count", inline("estimates")).select(
        "column_name", "row_count", "distinct_estimate"
    )
