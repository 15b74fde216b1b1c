"""Exact k-nearest-neighbour search on the globe, using k-d tree tiles of a few hundred targets.

Each query is first compared with the targets in its own tile to bound its search radius, then with
every tile within that radius. Distances are compared locally in each task, so only candidate
nearest pairs are shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    nth_value,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from isotherm.functions import geo
from isotherm.operators.rows import repartition_for_parallelism, drop_null_rows
from isotherm.operators.sites import POSITION_COLUMNS, position_to_cartesian
from isotherm.shipping import ship_library
from isotherm.sources.scratch import materialize

TARGET_POSITION = ("target_north", "target_east")

# Tile boundaries are computed from a sample of the targets. They do not affect the results.
_SAMPLED_PER_TILE = 16
_MAX_SAMPLED = 1_000_000
# Number of queries per tile replica. Tiles with more queries are salted.
_QUERIES_PER_COPY = 50_000
# Number of pairs a task compares at a time.
_BLOCK_PAIRS = 100_000
# Tolerance well above any rounding difference between NumPy's distances and Spark's final ones.
_ROUNDING_KM = 1e-7


class _Border(NamedTuple):
    """A k-d tree node's splitting plane. Each child is another node, or None for a leaf tile."""

    axis: int
    at: float
    below: "_Border | None"
    above: "_Border | None"


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    *,
    neighbours: int = 1,
    slack_km: float = 0.0,
    within: Sequence[str] = (),
    leaf_size: int = 512,
) -> DataFrame:
    """Find the nearest distinct target positions for each distinct query position, at any distance.

    Returns the ``within`` columns, on which query and target must match, both positions and
    ``distance_km``. In addition to the nearest ``neighbours``, the result includes every target at
    most ``slack_km`` farther than the last of them, so that callers can break ties.
    """
    spark = queries.sparkSession
    query_cols = [*within, *POSITION_COLUMNS]
    ship_library(spark)
    initial_cols = {
        "_tiling": xxhash64(lit(0), *within),
        "_tile": lit(1),
        "_reach": lit(0.0),
    }
    queries, targets = (
        drop_null_rows(df, *query_cols)
        .select(*query_cols)
        .distinct()
        .withColumns(initial_cols)
        for df in (queries, targets)
    )
    targets = materialize(targets)
    tile_trees = spark.sparkContext.broadcast(
        _build_tile_trees(targets, max(leaf_size, 2 * neighbours))
    )

    def assign_containing_tile(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (_assign_to_tiles(batch, tile_trees.value) for batch in batches)

    def assign_tiles_in_radius(
        query_pdf: pd.DataFrame, target_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        blocks = _iter_distance_blocks(query_pdf, target_pdf, neighbours, slack_km)
        radii = np.concatenate([np.empty(0), *[radii for _, _, radii in blocks]])
        return _assign_to_tiles(query_pdf.assign(_reach=radii), tile_trees.value)

    def find_candidate_pairs(
        query_pdf: pd.DataFrame, target_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        max_radii = query_pdf["_reach"].to_numpy()
        pairs = [np.empty((0, 2), np.int64)]
        for block, chords, radii in _iter_distance_blocks(
            query_pdf, target_pdf, neighbours, slack_km
        ):
            is_candidate = chords <= np.minimum(radii, max_radii[block])[:, None]
            pairs.append(np.argwhere(is_candidate) + (block.start, 0))
        query_idx, target_idx = np.concatenate(pairs).T
        target_coords = target_pdf[list(POSITION_COLUMNS)].to_numpy()[target_idx].T
        return (
            query_pdf[query_cols]
            .take(query_idx)
            .assign(**dict(zip(TARGET_POSITION, target_coords, strict=True)))
        )

    tile_keys = [*within, "_tile"]
    schema = targets.schema
    if tile_trees.value:
        targets = materialize(targets.mapInPandas(assign_containing_tile, schema))
        queries = queries.mapInPandas(assign_containing_tile, schema)
        queries = _apply_per_tile(
            queries, targets, tile_keys, assign_tiles_in_radius, schema
        )
    else:
        queries = queries.withColumn("_reach", lit(math.inf))
    pair_schema = (
        targets.select(*query_cols, *POSITION_COLUMNS)
        .toDF(*query_cols, *TARGET_POSITION)
        .schema
    )
    pairs = _apply_per_tile(
        queries, targets, tile_keys, find_candidate_pairs, pair_schema
    )

    def prune(candidates: DataFrame, distance: Column) -> DataFrame:
        """Drop candidates more than ``slack_km`` farther than the k-th nearest neighbour."""
        distance_window = Window.partitionBy("query_hash", *query_cols).orderBy(
            "distance_km"
        )
        full_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        radius = nth_value("distance_km", neighbours).over(full_window) + slack_km
        with_distances = candidates.withColumn("distance_km", distance).withColumn(
            "reach", radius
        )
        return with_distances.where("reach IS NULL OR distance_km <= reach")

    pairs = repartition_for_parallelism(
        pairs.withColumn("query_hash", xxhash64(*POSITION_COLUMNS)), "query_hash"
    )
    nearest_by_chord = prune(
        pairs,
        geo.chord_km(
            position_to_cartesian(), geo.to_cartesian(*map(col, TARGET_POSITION))
        ),
    )
    nearest = prune(nearest_by_chord, geo.chord_to_arc(col("distance_km")))
    return nearest.select(*query_cols, *TARGET_POSITION, "distance_km")


def _apply_per_tile(
    queries: DataFrame,
    targets: DataFrame,
    tile_keys: list[str],
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each tile's cogrouped queries and targets, salting skewed tiles."""
    queries = materialize(queries)
    replica_counts = queries.groupBy(*tile_keys).agg(
        ceil(count("*") / _QUERIES_PER_COPY).alias("_copies")
    )
    skewed_tiles = broadcast(replica_counts.where("_copies > 1"))
    num_replicas = coalesce("_copies", lit(1))

    def group_by_salted_tile(df: DataFrame, salt: Column):
        salted = df.join(skewed_tiles, tile_keys, "left").select(
            *df.columns, salt.alias("_copy")
        )
        return repartition_for_parallelism(salted, *tile_keys, "_copy").groupBy(
            *tile_keys, "_copy"
        )

    query_groups = group_by_salted_tile(
        queries, pmod(xxhash64(*POSITION_COLUMNS), num_replicas)
    )
    target_groups = group_by_salted_tile(
        targets, explode(sequence(lit(0).cast("long"), num_replicas - 1))
    )
    return query_groups.cogroup(target_groups).applyInPandas(
        lambda query_pdf, target_pdf: func(query_pdf, target_pdf)[schema.names], schema
    )


def _build_tile_trees(targets: DataFrame, tile_size: int) -> dict[int, _Border]:
    """Build a k-d tree for each group of targets that needs more than one tile."""
    num_targets = targets.count()
    if num_targets < 2 * tile_size:
        return {}
    fraction = min(_SAMPLED_PER_TILE / tile_size, _MAX_SAMPLED / num_targets, 1.0)
    sample = (
        targets.select("_tiling", *POSITION_COLUMNS)
        .sample(fraction, seed=0)
        .toArrow()
        .to_pandas()
    )
    trees = {
        key: _build_kd_tree(_to_cartesian(pdf))
        for key, pdf in sample.groupby("_tiling")
    }
    return {key: tree for key, tree in trees.items() if tree}


def _build_kd_tree(points: np.ndarray) -> _Border | None:
    mid = len(points) // 2
    if mid < _SAMPLED_PER_TILE:
        return None
    axis = int(np.ptp(points, axis=0).argmax())
    points = points[points[:, axis].argsort()]
    return _Border(
        axis,
        float(points[mid, axis]),
        _build_kd_tree(points[:mid]),
        _build_kd_tree(points[mid:]),
    )


def _assign_to_tiles(pdf: pd.DataFrame, tile_trees: dict[int, _Border]) -> pd.DataFrame:
    """Replicate each row to every tile in its search radius. A zero radius matches exactly one."""
    points = _to_cartesian(pdf)
    radii = pdf["_reach"].to_numpy()
    row_indices = [np.empty(0, np.int64)]
    tile_ids = [np.empty(0, np.int32)]

    def traverse(node: _Border | None, indices: np.ndarray, tile_id: int) -> None:
        if node is None:
            row_indices.append(indices)
            tile_ids.append(np.full(len(indices), tile_id, np.int32))
        elif len(indices):
            signed_distance = points[indices, node.axis] - node.at
            traverse(node.below, indices[signed_distance < radii[indices]], 2 * tile_id)
            traverse(
                node.above, indices[signed_distance >= -radii[indices]], 2 * tile_id + 1
            )

    for key, indices in pdf.groupby("_tiling").indices.items():
        traverse(tile_trees.get(key), indices, 1)
    return pdf.take(np.concatenate(row_indices)).assign(_tile=np.concatenate(tile_ids))


def _iter_distance_blocks(
    query_pdf: pd.DataFrame, target_pdf: pd.DataFrame, neighbours: int, slack_km: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query block's slice, chord distances to all targets, and resulting search radii.

    Chord distances are cheaper than arc distances, and two chords differ by no more than their arcs.
    """
    query_points = _to_cartesian(query_pdf)
    target_points = _to_cartesian(target_pdf)
    block_size = 1 + _BLOCK_PAIRS // max(len(target_points), 1)
    for start in range(0, len(query_points), block_size):
        block = slice(start, start + block_size)
        chords = np.sqrt(
            sum(
                (query_points[block, axis, None] - target_points[:, axis]) ** 2
                for axis in range(3)
            )
        )
        kth_distance = np.full(len(chords), np.inf)
        if len(target_points) >= neighbours:
            kth_distance = np.partition(chords, neighbours - 1)[:, neighbours - 1]
        yield block, chords, kth_distance + slack_km + _ROUNDING_KM


def _to_cartesian(pdf: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(pdf[list(POSITION_COLUMNS)].to_numpy(float)).T
    unit_vectors = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    return np.column_stack(unit_vectors) * geo.EARTH_RADIUS_KM
