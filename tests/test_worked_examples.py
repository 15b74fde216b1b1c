"""Test the more complex jobs on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from isotherm.jobs import JOBS
from isotherm.operators import correlation
from isotherm.plans import places
from tests.support import (
    assert_same_rows,
    make_indicator_row,
    make_timestamp,
    month,
    reading,
    write_tables,
)

JANUARY, FEBRUARY = month(2000, 1), month(2000, 2)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *args, **tables):
        return JOBS[job_name](spark, write_tables(tmp_path / "raw", **tables), *args)

    return run_job


def make_revision(revision_id, offset_hours, statistic, year=2000, code="A"):
    return (
        revision_id,
        make_timestamp(offset_hours),
        date(year, 1, 1),
        "Arden",
        "XXX",
        "label",
        code,
        statistic,
    )


def make_full_year_readings(country, temps_by_year: dict[int, float]) -> list[tuple]:
    return [
        (month(year, n), value, 0.1, country)
        for year, value in temps_by_year.items()
        for n in range(1, 13)
    ]


def test_value_history_creates_version_only_when_value_changes(run):
    changes = [
        (1, 0, 1.0),
        (2, 0, 2.0),
        (3, 1, 2.0),
        (4, 2, None),
        (5, 3, None),
        (6, 4, 2.0),
    ]
    rows = [make_revision(*change) for change in changes] + [
        make_revision(7, 9, 9.0, code=None)
    ]
    history_df = run("indicator_value_history", indicator_revisions=rows)
    expected = [
        (2.0, make_timestamp(0), make_timestamp(2)),
        (None, make_timestamp(2), make_timestamp(4)),
        (2.0, make_timestamp(4), None),
    ]
    assert_same_rows(history_df.select("statistic", "valid_from", "valid_to"), expected)


def test_as_of_snapshot_ignores_later_revisions(run):
    cutoff_hours = 24 * 731
    snapshot_df = run(
        "indicator_values_as_of",
        indicators=[
            make_indicator_row("Arden", "A", {2000: 1.0, 2001: 2.0, 2002: n})
            for n in (3.0, 4.0)
        ],
        indicator_revisions=[
            make_revision(1, cutoff_hours - 1, 5.0),
            make_revision(2, cutoff_hours, 6.0),
            make_revision(3, 0, None, year=2001),
        ],
    )
    expected = [(month(2000), 5.0, 1), (month(2002), 4.0, None)]
    assert_same_rows(snapshot_df.select("dt", "statistic", "revision_id"), expected)


def test_type_inference_skips_malformed_lines_and_wrong_field_counts(run):
    lines = [
        'day,"n",x,text,none',
        "2000-02-29,-1,1,1,",
        ',"22",2e3, 2,',
        "cut,off",
        '"open,,,,',
    ]
    types_df = run(
        "infer_csv_types",
        city_csv_lines=[(n, "f", n, line) for n, line in enumerate(lines, 1)],
    )
    expected = [("day", 1, "date"), ("n", 2, "bigint"), ("x", 2, "double")]
    expected += [("text", 2, "string"), ("none", 0, "string")]
    assert_same_rows(
        types_df, [("f", n, *column) for n, column in enumerate(expected, 1)]
    )


def test_grid_cells_are_weighted_by_latitude(run):
    near_equator = [
        (10.0, ("0N", "180E")),
        (10.0, ("0N", "180E")),
        (20.0, ("4.9N", "176W")),
    ]
    polar_edge_cases = [(-30.0, ("90N", "0E")), (99.0, ("91N", "0E"))]
    grid_df = run(
        "gridded_land_temperature",
        city_temps=[
            reading(JANUARY, value, at=coords)
            for value, coords in near_equator + polar_edge_cases
        ],
        globe_temps=[(JANUARY, 8.0, 0.1, *[None] * 6)],
    )
    equator_weight = math.cos(math.radians(2.5))
    pole_weight = math.cos(math.radians(87.5))
    assert_same_rows(
        grid_df,
        [
            (
                JANUARY,
                2,
                (15 * equator_weight - 30 * pole_weight)
                / (equator_weight + pole_weight),
                8.0,
            )
        ],
    )


def test_rollup_weights_curated_readings_equally(run):
    rows = [
        reading(JANUARY, 1.0),
        reading(month(2009), 2.0),
        reading(JANUARY, 9.0, None),
    ]
    rows += [reading(JANUARY, 50.0, country="Borland"), reading(month(1755, 9), 50.0)]
    assert_same_rows(
        run("temperature_rollup", city_temps=rows),
        [
            ("city", "Arden", "Ash", 2000, 2, 1.5, 1.0, 2.0),
            ("city", "Arden", None, 2000, 1, 9.0, 9.0, 9.0),
            ("country", "Arden", None, 2000, 3, 4.0, 1.0, 9.0),
            ("world", None, None, 2000, 3, 4.0, 1.0, 9.0),
        ],
    )


def test_state_is_compared_with_all_country_rows_in_same_month(run):
    states = [
        (dt, value, 0.1, "Ohio", "Arden")
        for dt, value in [(JANUARY, 4.0), (JANUARY, None), (None, 1.0)]
    ]
    countries = [
        (JANUARY, value, 0.1, "Borland") for value in (1.0, 1.0, 4.0, 6.0, None)
    ]
    comparison_df = run(
        "state_vs_all_countries",
        state_temps=states,
        country_temps=[*countries, (None, 0.0, 0.1, "C")],
    )
    assert_same_rows(
        comparison_df,
        [(JANUARY, "Ohio", 4.0, 4, 3.0, 2), (JANUARY, "Ohio", None, 4, 3.0, None)],
    )


def test_low_uncertainty_city_readings_join_full_country_history(run):
    cities = [
        reading(None, None, margin=uncertainty) for uncertainty in (0.2, 0.4, 1.0, None)
    ]
    cities += [
        reading(None, None, country=name, margin=0.5) for name in ("Nowhere", None)
    ]
    history = [
        (JANUARY, None, uncertainty, "Arden") for uncertainty in (1.0, 3.0, None)
    ]
    comparison_df = run(
        "precise_cities_vs_country_history", city_temps=cities, country_temps=history
    )
    assert_same_rows(
        comparison_df, [("Ash", "Arden", 6, 0.3, 2.0), ("Ash", None, 2, 0.5, None)]
    )


def test_state_reading_is_counted_once_per_join_match(run):
    states = [
        (JANUARY, value, 0.1, "Ohio", country)
        for value, country in [(3.0, "A"), (3.0, "A"), (9.0, "B"), (0.0, "C")]
    ]
    countries = [
        (JANUARY, value, 0.1, country)
        for value, country in [(1.0, "A"), (2.0, "A"), (6.0, "B")]
    ]
    means_df = run("state_country_means", state_temps=states, country_temps=countries)
    assert_same_rows(means_df, [(JANUARY, "Ohio", 5.0, 3.0)])


def test_sources_agree_when_major_city_readings_are_subset_of_city_readings(run):
    def make_readings(**temps_by_city):
        return [
            reading(JANUARY, value, city)
            for city, temps in temps_by_city.items()
            for value in temps
        ]

    reconciliation_df = run(
        "reconcile_major_cities",
        city_temps=make_readings(Ash=[1.0, 2.0, None], Elm=[1.0], Oak=[1.0]),
        major_city_temps=make_readings(Ash=[1.0, None], Elm=[1.0, 2.0], Yew=[1.0])
        + [reading(None, 1.0)],
    )
    expected = [("Ash", 3, 2, "agree"), ("Elm", 1, 2, "differ")]
    expected += [("Oak", 1, 0, "city_only"), ("Yew", 0, 1, "major_only")]
    assert_same_rows(reconciliation_df.drop("dt"), expected)


def test_gaps_are_linearly_interpolated_between_yearly_means(run):
    rows = [
        make_indicator_row("Arden", "A", {2000: 0.0, 2003: 7.0}),
        make_indicator_row("Arden", "A", {2000: 2.0}),
    ]
    filled_df = run(
        "fill_indicator_gaps", indicators=[*rows, make_indicator_row("Arden", "B", {})]
    )
    expected = [
        (2000, 1.0, False),
        (2001, 3.0, True),
        (2002, 5.0, True),
        (2003, 7.0, False),
    ]
    assert_same_rows(filled_df.select("yr", "statistic", "is_filled"), expected)


def test_temperature_correlation_is_numerically_stable(run):
    linear_trend = {2000 + n: float(n) for n in range(10)}
    series_by_code = {
        "huge": {year: -1e160 * value for year, value in linear_trend.items()},
        "zigzag": {year: value % 2 for year, value in linear_trend.items()}
        | {2010: 99.0},
        "flat": dict.fromkeys(linear_trend, 0.1),
        "short": {year + 1: value for year, value in linear_trend.items()},
    }
    correlations_df = run(
        "indicator_temperature_correlation",
        indicators=[
            make_indicator_row("Arden", code, values)
            for code, values in series_by_code.items()
        ],
        country_temps=[
            *make_full_year_readings("Arden", linear_trend),
            (month(2010), 5.0, 0.1, "Arden"),
        ],
    )
    expected = [
        ("huge", 10, -1.0),
        ("zigzag", 10, 1 / math.sqrt(33)),
        ("flat", 10, None),
    ]
    assert_same_rows(correlations_df.drop("country"), expected)


@pytest.mark.parametrize("tile_series", [1, 256])
def test_each_indicator_pair_is_correlated_once_over_common_years(
    run, monkeypatch, tile_series
):
    monkeypatch.setattr(correlation, "TILE_SERIES", tile_series)
    growth_code = "SP.URB.GROW"
    death_rate_code = "SP.DYN.CDRT.IN"
    rows = [
        make_indicator_row(
            "Arden",
            growth_code,
            {2000 + n: 1e-200 * n for n in range(10)} | {1990: 1e300},
        ),
        make_indicator_row(
            "Arden", death_rate_code, {2000 + n: -1e200 * (n % 2) for n in range(12)}
        ),
        make_indicator_row("Arden", "flat", {2000 + n: 1e12 + n for n in range(11)}),
        make_indicator_row(
            "Borland", growth_code, {2000 + n: float(n) for n in range(10)}
        ),
    ]
    expected = [
        (death_rate_code, growth_code, 10, -1 / math.sqrt(33)),
        (death_rate_code, "flat", 11, None),
        (growth_code, "flat", 10, None),
    ]
    assert_same_rows(
        run("indicator_pair_correlation", indicators=rows).drop("country"), expected
    )


def test_infill_uses_monthly_normal_and_other_cities_anomaly(run):
    ash_temps = {2000: 1e12, 2002: 12.0, 2003: 14.0}
    elm_temps = {2000: 0.0, 2001: 6.0, 2002: 3.0}
    rows = [
        reading(month(year), value, city)
        for city, temps_by_year in [("Ash", ash_temps), ("Elm", elm_temps)]
        for year, value in temps_by_year.items()
    ]
    infilled_df = run(
        "infill_city_months",
        city_temps=[*rows, rows[1], reading(month(2001), 9.0, country=None)],
    )
    assert infilled_df.count() == 37 + 25
    expected = [(2000, 1e12, 13 - 4.5), (2001, None, (1e12 + 26) / 3 + 4.5)]
    expected += [(2002, 12.0, (1e12 + 14) / 2), (2003, 14.0, (1e12 + 12) / 2)]
    estimates_df = infilled_df.filter("city = 'Ash' AND estimate IS NOT NULL")
    assert_same_rows(
        estimates_df.selectExpr("year(dt)", "temperature", "estimate"), expected
    )


def test_indicator_build_reports_failed_rows_by_check_and_country(run, warehouse):
    rows = [
        make_indicator_row("Arden", "SP.URB.GROW", values)
        for values in ({2000: 1.0, 2001: 1.0}, {2001: 2.0})
    ]
    rows += [
        make_indicator_row("Arden", "SP.POP.TOTL", {}),
        make_indicator_row(None, "SP.POP.TOTL", {2000: 1.0}),
    ]
    temperatures = [(JANUARY, 1.0, 0.1, "Arden")]
    assert_same_rows(
        run(
            "audited_indicator_build",
            warehouse,
            indicators=rows,
            country_temps=temperatures,
        ),
        [
            ("modeled", "urban", "key", "Arden", 2),
            ("modeled", "population", "country", None, 1),
            ("curated", "urban", "key", "Arden", 2),
            ("curated", "urban", "population", "Arden", 3),
            ("curated", "population", "country", None, 1),
        ],
    )
    expected_counts = [
        ("health", 0, 0, 0),
        ("life", 0, 0, 0),
        ("population", 1, 1, None),
        ("urban", 3, 2, 3),
    ]
    assert_same_rows(
        warehouse.table("audit.curated_indicators").drop("layer"), expected_counts
    )


def test_hierarchy_links_places_to_countries_and_readings_to_places(run, warehouse):
    cities = [
        reading(JANUARY, 1.0),
        reading(JANUARY, 1.0),
        reading(JANUARY, 2.0),
        reading(FEBRUARY, 3.0),
    ]
    cities += [
        reading(JANUARY, 4.0, at=(None, "?")),
        reading(None, 5.0),
        reading(JANUARY, None, "Elm"),
    ]
    places_df = run(
        "build_place_hierarchy",
        warehouse,
        city_temps=cities,
        major_city_temps=[reading(FEBRUARY, None, country="Elsewhere")],
        state_temps=[
            (JANUARY, 6.0, 0.1, "Ash", "Borland"),
            (JANUARY, 7.0, 0.1, None, "Corve"),
        ],
        country_temps=[(FEBRUARY, 8.0, 0.1, "Borland")],
    )
    assert_same_rows(
        places_df.drop("place_id", "parent_id"),
        [
            ("city", "Ash", "Arden", "10.00N", "20.00E", 1, 3, JANUARY, FEBRUARY),
            ("city", "Ash", "Arden", None, "?", None, 1, JANUARY, JANUARY),
            ("state", "Ash", "Borland", None, None, None, 1, JANUARY, JANUARY),
            ("country", "Arden", "Arden", None, None, None, 0, None, None),
            ("country", "Borland", "Borland", None, None, None, 1, FEBRUARY, FEBRUARY),
        ],
    )
    places_by_id = {row.place_id: row for row in places_df.collect()}
    parents = [
        (
            row.place_kind,
            row.parent_id is not None and places_by_id[row.parent_id].place,
        )
        for row in places_by_id.values()
    ]
    assert_same_rows(
        parents,
        [("city", "Arden")] * 2 + [("state", "Borland")] + [("country", False)] * 2,
    )
    assert_same_rows(
        warehouse.table("rejected.readings").select("average_temperature"),
        [(5.0,), (7.0,)],
    )
    with pytest.raises(places.BrokenHierarchyError):
        places.validate_referential_integrity(
            places_df.filter("place <> 'Arden'"), warehouse.table("normalized.readings")
        )
