"""Measurement sites and the spatial grid indexes used to search them.

Each grid cell stores a bounding box and a sample point, which give lower and upper bounds on the
distance to it. Searches use these bounds to accept or prune entire cells, avoiding an all-pairs
comparison in dense areas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from isotherm.functions import geo
from isotherm.operators.rows import with_columns_evaluated_once, drop_null_rows
from isotherm.sources.scratch import materialize

SITE_KEY = ("city", "country", "latitude", "longitude")
POSITION_COLUMNS = ("north", "east")

# Each grid level splits its parent cells into 4 x 4 x 4. A power of two ensures exact nesting.
GRID_SPLIT = 4


def with_decimal_degrees(df: DataFrame) -> DataFrame:
    """Add ``north`` and ``east`` in decimal degrees, dropping rows with invalid coordinates."""
    latitude = geo.parse_degrees(col("latitude"), "N", "S")
    longitude = geo.parse_degrees(col("longitude"), "E", "W")
    parsed_df = with_columns_evaluated_once(df, north=latitude, east=longitude)
    return parsed_df.filter("abs(north) <= 90 AND abs(east) <= 180")


def with_normalized_position(df: DataFrame) -> DataFrame:
    """Apply ``with_decimal_degrees`` and normalize longitude: 0 at poles, -180 at the date line."""
    longitude = expr(
        "CASE WHEN abs(north) = 90 THEN 0D WHEN east = 180 THEN -180D ELSE east END"
    )
    return with_decimal_degrees(df).withColumn("east", longitude)


def get_distinct_sites(readings: DataFrame) -> DataFrame:
    """Return distinct sites with non-null keys and valid coordinates, parsed after deduplication."""
    return materialize(
        with_normalized_position(
            drop_null_rows(readings, *SITE_KEY).select(*SITE_KEY).distinct()
        )
    )


def position_to_cartesian() -> Column:
    """Convert the ``north`` and ``east`` columns to a 3D Cartesian point."""
    return geo.to_cartesian(col("north"), col("east"))


def aggregate_grid_cells(
    points: DataFrame, cell_size_km: Column | float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate points into grid cells with a ``parent``, ``size``, bounding box and ``sample``."""
    point = col("point")
    bbox_min, bbox_max = (
        struct(*[agg_func(point[axis]).alias(axis) for axis in geo.AXES])
        for agg_func in (F.min, F.max)
    )
    cells = points.groupBy(
        *group_cols,
        geo.grid_cell(point, cell_size_km * GRID_SPLIT).alias("parent"),
        geo.grid_cell(point, cell_size_km).alias("cell"),
    )
    sample = F.min(point).alias("sample")
    size = count("*").alias("size")
    return cells.agg(bbox_min.alias("low"), bbox_max.alias("high"), sample, size)
