"""Coordinates, distances and grids on a spherical Earth.

Spatial searches use 3D Cartesian coordinates in kilometres. Chord distance is monotonic in
great-circle distance, and neither the poles nor the antimeridian need special handling.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    left,
    length,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def parse_degrees(text: Column, pos_suffix: str, neg_suffix: str) -> Column:
    """Parse text with a hemisphere suffix (``12.40S``) as signed degrees; null if malformed."""
    is_valid = text.rlike(rf"\A[0-9]++(?:\.[0-9]++)?[{pos_suffix}{neg_suffix}]\z")
    magnitude = left(text, length(text) - 1).try_cast("double")
    return when(is_valid, when(text.endswith(neg_suffix), -1).otherwise(1) * magnitude)


def to_cartesian(lat_deg: Column, lon_deg: Column) -> Column:
    """Convert to non-negative (x, y, z), measured from a corner of the Earth's bounding cube."""
    lat_rad = radians(lat_deg)
    lon_rad = radians(lon_deg)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return struct(
        *[((unit_vector[axis] + 1) * EARTH_RADIUS_KM).alias(axis) for axis in AXES]
    )


def _length(component: Callable[[str], Column]) -> Column:
    x, y, z = (component(axis) for axis in AXES)
    return sqrt(x * x + y * y + z * z)


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean (chord) distance between two points."""
    return _length(lambda axis: a[axis] - b[axis])


def box_distance_km(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two axis-aligned bounding boxes."""
    return _length(
        lambda axis: greatest(
            min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], lit(0.0)
        )
    )


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(when(chord > diameter, 1.0).otherwise(chord / diameter))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the (x, y, z) index of the cubic grid cell that contains a point."""
    return struct(*[floor(point[axis] / cell_size_km).alias(axis) for axis in AXES])
