"""Filtering indicators by topic and reshaping them between wide, nested and long formats.

Expressions that span all the year columns are written as SQL strings, which Spark parses in one
call instead of hundreds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
)

from isotherm.metrics import TOPIC_CODES
from isotherm.operators.rows import drop_null_rows
from isotherm.schemas import INDICATOR_LABELS, INDICATOR_SERIES_KEY, YEAR_COLUMNS


def filter_by_topic(indicators: DataFrame, topic: str) -> DataFrame:
    """Keep rows whose metric code belongs to ``topic``. Accepts wide, nested or long format."""
    return indicators.filter(col("metric_code").isin(*TOPIC_CODES[topic]))


def _get_label_columns(wide_df: DataFrame) -> list[str]:
    return [column for column in wide_df.columns if column in INDICATOR_LABELS]


def _get_year_columns(wide_df: DataFrame) -> dict[int, str]:
    existing_cols = set(wide_df.columns)
    return {
        year: column for year, column in YEAR_COLUMNS.items() if column in existing_cols
    }


def year_values_array() -> Column:
    """Return all year columns of a wide row as one array, including nulls."""
    return expr(f"array({', '.join(YEAR_COLUMNS.values())})")


def unpivot_years(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null value, dated 1 January, without a shuffle. Zeros are kept."""
    label_cols = _get_label_columns(wide_df)
    year_cols = _get_year_columns(wide_df)
    dates = ", ".join(f"DATE '{year}-01-01'" for year in year_cols)
    exploded = wide_df.selectExpr(
        *label_cols,
        f"posexplode(array({', '.join(year_cols.values())})) AS (position, statistic)",
    )
    return drop_null_rows(exploded, "statistic").selectExpr(
        f"array({dates})[position] AS dt", *label_cols, "statistic"
    )


def nest_years(wide_df: DataFrame) -> DataFrame:
    """Replace the year columns with ``records``, an ordered array of non-null (dt, statistic)."""
    structs = ", ".join(
        f"named_struct('dt', DATE '{year}-01-01', 'statistic', {column})"
        for year, column in _get_year_columns(wide_df).items()
    )
    records = expr(f"filter(array({structs}), cell -> cell.statistic IS NOT NULL)")
    return wide_df.select(*_get_label_columns(wide_df), records.alias("records"))


def aggregate_by_series(wide_df: DataFrame, agg_func: str = "avg") -> DataFrame:
    """Aggregate each year column by country and metric code, using a SQL aggregate function.

    Aggregating before unpivoting shuffles one row per series instead of one per yearly value.
    Rows with a null name or code are dropped.
    """
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name in _get_year_columns(wide_df).values()
    ]
    return (
        drop_null_rows(wide_df, *INDICATOR_SERIES_KEY)
        .groupBy(*INDICATOR_SERIES_KEY)
        .agg(*agg_exprs)
    )


def interpolate_years(wide_df: DataFrame) -> DataFrame:
    """Unpivot each row from its first to its last non-null year, linearly interpolating gaps."""
    nested = nest_years(wide_df)
    next_records = F.slice("records", 2, len(YEAR_COLUMNS)).alias("following")
    intervals = nested.select(
        *INDICATOR_SERIES_KEY, inline(arrays_zip("records", next_records))
    ).select(
        *INDICATOR_SERIES_KEY,
        F.year("records.dt").alias("start"),
        coalesce(F.year("following.dt") - F.year("records.dt"), lit(1)).alias("length"),
        col("records.statistic").alias("known"),
        (col("following.statistic") - col("records.statistic")).alias("rise"),
    )
    exploded = intervals.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    )
    return exploded.selectExpr(
        *INDICATOR_SERIES_KEY,
        "start + step AS yr",
        "if(step = 0, known, known + rise * step / length) AS statistic",
        "step > 0 AS is_filled",
    )
