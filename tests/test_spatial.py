import math
import random

from isotherm.operators import neighbours
from isotherm.operators.components import connected_components
from isotherm.operators.neighbours import find_nearest_neighbours
from isotherm.operators.sites import with_decimal_degrees
from isotherm.plans import geography, geography_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    month,
    reading,
    recorded_writes,
    write_tables,
)

# (latitude, longitude, spread) in degrees, covering the antimeridian, a pole and a mid-latitude site.
CLUSTERS = [
    (0.0, 180.0, 2.5),
    (89.8, 0.0, 1.5),
    (48.0, 11.0, 2.0),
    (48.0, 11.0, 0.0005),
]


def generate_clustered_points(
    seed: int, points_per_cluster: int
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    points = []
    for centre_lat, centre_lon, spread in CLUSTERS:
        lon_spread = min(spread / math.cos(math.radians(centre_lat)), 180)
        for _ in range(points_per_cluster):
            lon = (centre_lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
            points.append((min(centre_lat + rng.uniform(-spread, spread), 89.999), lon))
    return points


def make_city_readings(points) -> list[tuple]:
    def format_coordinate(degrees, hemispheres):
        return f"{abs(degrees):.6f}{hemispheres[degrees < 0]}"

    return [
        reading(
            month(2000),
            1.0,
            city=f"city {n}",
            at=(format_coordinate(lat, "NS"), format_coordinate(lon, "EW")),
        )
        for n, (lat, lon) in enumerate(points)
    ]


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def test_coordinates_must_be_well_formed_and_in_range(spark):
    valid = {("12.40N", "180W"): (12.4, -180.0), ("90S", "007E"): (-90.0, 7.0)}
    # Synthetic edge cases that closely resemble valid coordinates.
    invalid_latitudes = [
        "90.01N",
        "12.4n",
        "12.4E",
        "-1N",
        ".5N",
        "5.N",
        " 1N",
        "N",
        "1e1N",
        "",
        None,
    ]
    invalid = [
        ("1N", "180.01E"),
        ("1N", "1N"),
        *[(latitude, "1E") for latitude in invalid_latitudes],
    ]
    coordinates_df = spark.createDataFrame(
        [*valid, *invalid], "latitude string, longitude string"
    )
    assert_same_rows(
        with_decimal_degrees(coordinates_df),
        [(*raw, *parsed) for raw, parsed in valid.items()],
    )


def test_nearest_neighbours_match_brute_force_search(spark):
    queries = [*generate_clustered_points(1, 15), (-60.0, -70.0)]
    targets = generate_clustered_points(2, 60)
    input_dfs = [
        spark.createDataFrame(p, "north double, east double")
        for p in (queries, targets)
    ]
    expected = [
        (*query, *target, distance)
        for query in queries
        for distance, target in sorted((haversine_km(query, t), t) for t in targets)[:3]
    ]
    assert_same_rows(
        find_nearest_neighbours(*input_dfs, neighbours=3), expected, tolerance=1e-6
    )


def test_multi_tile_search_is_exact_with_bounded_write_amplification(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_COPY", 5, raising=False)
    groups = {
        1: generate_clustered_points(6, 100),
        2: generate_clustered_points(7, 30),
        3: [(5.0, 5.0), (6.0, 6.0)],
        4: [],
    }
    queries = [
        (group, *point)
        for group in groups
        for point in [*generate_clustered_points(8, 8), (-60.0, -70.0)]
    ]
    targets = [(group, *point) for group, points in groups.items() for point in points]
    schema = "era int, north double, east double"
    input_dfs = [spark.createDataFrame(rows, schema) for rows in (queries, targets)]
    expected = [
        (group, *query, *target, distance)
        for group, *query in queries
        for distance, target in sorted(
            (haversine_km(query, t), t) for t in groups[group]
        )[:3]
    ]
    with recorded_writes() as written_paths:
        nearest_df = find_nearest_neighbours(
            *input_dfs, neighbours=3, within=["era"], leaf_size=16
        )
    assert_same_rows(nearest_df, expected, tolerance=1e-6)
    assert sum(spark.read.parquet(path).count() for path in written_paths) < 4 * len(
        queries + targets
    )


def test_nearest_major_city_matches_sql_in_dense_clusters(spark, tmp_path):
    cities = make_city_readings(generate_clustered_points(3, 40))
    major_cities = make_city_readings(generate_clustered_points(4, 80))
    data_dir = write_tables(
        tmp_path, city_temps=cities + major_cities[:5], major_city_temps=major_cities
    )
    nearest_df = geography.nearest_major_city(spark, data_dir)
    assert_matches_sql(
        nearest_df, data_dir, geography_sql.NEAREST_MAJOR_CITY, tolerance=1e-6
    )


def test_nearest_major_city_is_null_without_major_cities(spark, tmp_path):
    data_dir = write_tables(tmp_path, city_temps=[reading(None, None)])
    expected = [("Ash", "Arden", "10.00N", "20.00E", None, None, None)]
    assert_same_rows(geography.nearest_major_city(spark, data_dir), expected)


def test_proximity_groups_match_all_pairs_reference(spark, tmp_path):
    threshold_deg = math.degrees(30 / 6371)
    linked_points = [(-50 + n * threshold_deg * 0.9999, 60.0) for n in range(60)]
    isolated_points = [(-50 + n * threshold_deg * 1.0001, 70.0) for n in range(5)]
    data_dir = write_tables(
        tmp_path,
        city_temps=make_city_readings(
            generate_clustered_points(5, 120) + linked_points + isolated_points
        ),
    )
    groups_df = geography.city_proximity_groups(spark, data_dir)
    assert_matches_sql(groups_df, data_dir, geography_sql.CITY_PROXIMITY_GROUPS)


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain_edges_df = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    star_edges_df = spark.range(10_000, 15_000).selectExpr("id AS a", "9999L AS b")
    components_df = connected_components(chain_edges_df.union(star_edges_df))
    assert_same_rows(
        components_df.groupBy("component").count().select("count"), [(3001,), (5001,)]
    )
