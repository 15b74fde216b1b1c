"""Single-linkage clustering of geographic sites by distance."""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from isotherm.functions import geo
from isotherm.operators.components import connected_components
from isotherm.operators.rows import union_dataframes
from isotherm.operators.sites import (
    GRID_SPLIT,
    aggregate_grid_cells,
    position_to_cartesian,
)
from isotherm.sources.scratch import materialize

# A cell's three coordinates are packed into one bigint with this many bits each.
_ID_BITS = 21


def cluster_by_proximity(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add ``group``, a cluster ID shared by sites connected by hops of at most ``radius_km``.

    Grid cells are small enough that all points in a cell are linked. Only the cells need to be
    connected, and their number is bounded regardless of the number of sites.
    """
    max_chord = geo.arc_to_chord(radius_km)
    cell_size = max_chord / math.sqrt(3) * (1 - 1e-9)
    if cell_size * 2 ** (_ID_BITS - 1) < 2 * geo.EARTH_RADIUS_KM:
        raise ValueError(
            f"a radius of {radius_km} km needs a finer grid than cell ids can number"
        )
    points = sites.select(position_to_cartesian().alias("point"))
    components = connected_components(_find_linked_cells(points, cell_size, max_chord))
    with_cell_ids = sites.withColumn(
        "node", _encode_cell_id(geo.grid_cell(position_to_cartesian(), cell_size))
    )
    return with_cell_ids.join(components, "node", "left").select(
        *sites.columns, coalesce("component", "node").alias("group")
    )


def _encode_cell_id(cell: Column | dict[str, int]) -> Column | int:
    """Pack a cell's coordinates into one integer. Adding IDs is equivalent to adding coordinates."""
    return (cell["x"] * 2**_ID_BITS + cell["y"]) * 2**_ID_BITS + cell["z"]


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return the cell ID pairs (``a``, ``b``) that have points within ``max_chord`` of each other.

    A pair is linked if its sample points are in range, and pruned if its bounding boxes are not.
    Other pairs are refined on finer grids until a link is found or only single points remain.
    """
    box_distance = geo.box_distance_km(
        col("one.low"), col("one.high"), col("two.low"), col("two.high")
    )
    is_linked = geo.chord_km(col("one.sample"), col("two.sample")) <= max_chord
    edge_dfs = []
    unresolved = None
    for level in count():
        cells = aggregate_grid_cells(points, cell_size / GRID_SPLIT**level)
        pairs = (
            _find_neighbouring_cells(cells)
            if unresolved is None
            else _expand_to_child_pairs(unresolved, cells)
        )
        candidates = materialize(
            pairs.filter(box_distance <= max_chord)
            .withColumn("linked", is_linked)
            .selectExpr(
                "a", "b", "one.cell AS cell_one", "two.cell AS cell_two", "linked"
            )
        )
        edge_dfs.append(candidates.filter("linked").select("a", "b"))
        unresolved = candidates.filter("NOT linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_dataframes(edge_dfs)


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return the unique cell pairs at most two steps apart per axis. All others are out of range."""
    offsets = [
        dict(zip(geo.AXES, offset, strict=True))
        for offset in product(range(-2, 3), repeat=3)
    ]
    positive_offsets = ", ".join(
        f"{_encode_cell_id(offset)}L"
        for offset in offsets
        if _encode_cell_id(offset) > 0
    )
    boxes = cells.select(
        _encode_cell_id(col("cell")), struct("cell", "low", "high", "sample")
    )
    exploded = boxes.toDF("a", "one").selectExpr(
        "*", f"explode(array({positive_offsets})) AS step"
    )
    return exploded.selectExpr("a", "one", "a + step AS b").join(
        boxes.toDF("b", "two"), "b"
    )


def _expand_to_child_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each cell pair into pairs of non-empty child cells, with at most 64 per parent."""
    boxes = cells.select("parent", struct("cell", "low", "high", "sample"))
    left_expanded = pairs.join(boxes.toDF("cell_one", "one"), "cell_one")
    return left_expanded.join(boxes.toDF("cell_two", "two"), "cell_two")
