"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints within a given radius share a bit-flipped variant within half that radius of both.
Each fingerprint therefore emits all its variants, which are partitioned into ranges by bit prefix.

A fingerprint's variants in one range are shuffled as a single row holding the prefix and the number
of remaining bit flips, and the receiving task expands them. Oversized ranges are first split on a
longer prefix, so neither corpus size nor skew from a large cluster of similar documents overloads
a task.
"""

from functools import lru_cache
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from isotherm.llm.arrays import run_starts
from isotherm.llm.joins import broadcast_if_small
from isotherm.operators.rows import repartition_for_parallelism, union_dataframes
from isotherm.shipping import ship_library
from isotherm.sources.scratch import MaterializationScope, materialize

BITS = 64
MAX_RADIUS = 6

# A task needs about 50 bytes of memory per variant in the range it is processing.
VARIANTS_PER_RANGE = 2_000_000

# Prefix bits added per split. A cluster shares most bits, so a smaller step would barely split it.
_MIN_STEP, _MAX_STEP = 8, 24


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, variants_per_range: int = VARIANTS_PER_RANGE
) -> DataFrame:
    """Return edges ``a``, ``b`` between nearby values of the bigint column ``fingerprint``.

    Each edge joins two distinct values within Hamming distance ``radius``, and all such pairs are
    connected, directly or transitively. Redundant edges are omitted, so the edge count grows
    linearly rather than quadratically with cluster size.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    spark = fingerprints.sparkSession
    flips = ceil(radius / 2)
    ship_library(spark)
    with MaterializationScope(spark) as scope:
        distinct = scope.store(fingerprints.select("fingerprint").distinct())
        balls = distinct.selectExpr("fingerprint", "0L AS lead", f"{flips} AS flips")
        depth, max_load, range_dfs = (
            0,
            max(1, distinct.count()) * _ball_size(BITS, flips),
            [],
        )
        while max_load:
            step = min(
                max(ceil(log2(1.5 * max_load / variants_per_range)), _MIN_STEP),
                _MAX_STEP,
            )
            step = min(step, BITS - depth)
            balls = _split_by_prefix(
                repartition_for_parallelism(balls, "fingerprint"), depth, step, flips
            )
            depth += step
            loads = balls.groupBy("lead").agg(
                F.sum(_variant_count(depth, flips)).alias("load")
            )
            # A full-depth range is a single variant, so its load is at most one Hamming ball.
            oversized = scope.store(
                loads.filter(f"load > {variants_per_range} AND {depth} < {BITS}")
            )
            max_load = oversized.agg(F.max("load")).first()[0]
            within_limit = balls
            if max_load:
                oversized = broadcast_if_small(oversized)
                within_limit = balls.join(oversized, "lead", "left_anti")
                balls = scope.store(balls.join(oversized, "lead", "left_semi"))
            range_dfs.append(within_limit.withColumn("depth", lit(depth)))

        ranges = repartition_for_parallelism(
            union_dataframes(range_dfs), "depth", "lead"
        )
        edges = ranges.groupBy("depth", "lead").applyInArrow(
            lambda group: _find_edges_in_range(group, radius), "a bigint, b bigint"
        )
        return materialize(edges.distinct())


def _ball_size(bits: int, flips: int) -> int:
    return sum(comb(bits, count) for count in range(flips + 1))


def _variant_count(depth: int, max_flips: int) -> Column:
    sizes = [_ball_size(BITS - depth, flips) for flips in range(max_flips + 1)]
    return get(lit(sizes), "flips")


@lru_cache(maxsize=64)
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``flips`` of the lowest ``bits`` bits."""
    choices = (
        choice for n in range(flips + 1) for choice in combinations(range(bits), n)
    )
    return np.array([sum(1 << bit for bit in choice) for choice in choices], np.uint64)


def _split_by_prefix(
    balls: DataFrame, depth: int, step: int, max_flips: int
) -> DataFrame:
    """Extend each prefix by ``step`` bits, emitting one row per reachable prefix."""
    mask_lists = (
        ",".join(map(str, _flip_masks(step, flips))) for flips in range(max_flips + 1)
    )
    masks_sql = f"array({','.join(f'array({masks})' for masks in mask_lists)})[flips]"
    next_bits_sql = (
        f"shiftrightunsigned(fingerprint, {BITS - depth - step}) & {(1 << step) - 1}"
    )
    return balls.selectExpr("*", f"explode({masks_sql}) AS mask").selectExpr(
        "fingerprint",
        f"shiftleft(lead, {step}) | (({next_bits_sql}) ^ mask) AS lead",
        "flips - bit_count(mask) AS flips",
    )


def _find_edges_in_range(group: pa.Table, radius: int) -> pa.Table:
    """Expand a range's variants and return edges between fingerprints that share one."""
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    flips = group["flips"].to_numpy()
    suffix_bits = BITS - group["depth"][0].as_py()
    suffixes = fingerprints & np.uint64((1 << suffix_bits) - 1)
    variants, source_rows = [], []
    for count in np.unique(flips).tolist():
        row_indices = np.flatnonzero(flips == count)
        masks = _flip_masks(suffix_bits, count)
        variants.append((suffixes[row_indices, None] ^ masks).ravel())
        source_rows.append(np.repeat(row_indices.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)
    candidates = _find_duplicate_candidates(variants)
    variants = variants[candidates]
    source_rows = source_rows[candidates]

    # The fingerprint nearest a variant is within the radius of all that rely on it for a match.
    remaining_flips = flips[source_rows] - np.bitwise_count(
        variants ^ suffixes[source_rows]
    )
    order = np.lexsort((-remaining_flips, variants))
    source_rows = source_rows[order]
    is_nearest = run_starts(variants[order])
    nearest = source_rows[is_nearest][np.cumsum(is_nearest) - 1]
    within_radius = (
        np.bitwise_count(fingerprints[source_rows] ^ fingerprints[nearest]) <= radius
    )
    a, b = spanning_forest(
        source_rows[within_radius], nearest[within_radius], len(fingerprints)
    )
    a = fingerprints[a].view(np.int64)
    b = fingerprints[b].view(np.int64)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, plus some false positives."""
    sorted_values = np.sort(values)
    bucket_mask = np.uint64((1 << 20) - 1)
    has_duplicate = np.zeros(int(bucket_mask) + 1, bool)
    has_duplicate[
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]] & bucket_mask
    ] = True
    return np.flatnonzero(has_duplicate[(values & bucket_mask).view(np.int64)])


def spanning_forest(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the given edges, using Boruvka's algorithm."""
    component = np.arange(num_nodes)
    selected = np.zeros(len(a), bool)
    cross_edges = np.flatnonzero(a != b)
    while len(cross_edges):
        first_edge = np.full(num_nodes, len(a))
        np.minimum.at(first_edge, component[a[cross_edges]], cross_edges)
        np.minimum.at(first_edge, component[b[cross_edges]], cross_edges)
        merging = np.flatnonzero(first_edge < len(a))
        edges = first_edge[merging]
        selected[edges] = True
        parent = np.arange(num_nodes)
        parent[merging] = component[a[edges]] + component[b[edges]] - merging
        roots = merging[
            (parent[parent[merging]] == merging) & (merging < parent[merging])
        ]
        parent[roots] = roots
        while (parent != parent[parent]).any():
            parent = parent[parent]
        component = parent[component]
        cross_edges = cross_edges[
            component[a[cross_edges]] != component[b[cross_edges]]
        ]
    return a[selected], b[selected]
