import random
import statistics

import pytest

from isotherm.operators import series
from isotherm.operators.combining import combine_series
from isotherm.operators.outliers import clip_outliers
from isotherm.plans.climate_sql import COMBINE_CITY_SERIES
from isotherm.plans.quality_sql import CLIP_OUTLIER_READINGS
from isotherm.schemas import CITY_SERIES_KEY
from isotherm.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    month,
    reading,
    collect_rows,
)


def make_city_series(spark, temperatures: dict[int, float | None]):
    """Build a city_temps DataFrame from temperatures keyed by month index (1 = January 1990)."""
    return make_df(
        spark,
        "city_temps",
        [reading(month(1990, n), v) for n, v in temperatures.items()],
    )


def test_gaps_span_years_and_include_null_readings(spark):
    city_df = make_city_series(
        spark, {1: None, 2: 1.0, 3: None, 4: 1.0, 11: 1.0, 12: 1.0, 13: 1.0, 49: 1.0}
    )
    gaps = [(3, 3, 1), (5, 10, 6), (14, 48, 35)]
    expected = [
        ("Ash", "Arden", month(1990, start), month(1990, end), n)
        for start, end, n in gaps
    ]
    assert_same_rows(series.find_gaps(city_df, CITY_SERIES_KEY), expected)


@pytest.mark.parametrize("span", [1, 2, 10])
def test_moving_averages_use_calendar_month_windows(spark, span):
    rng = random.Random(span)
    values = {
        n: rng.random()
        for n in [*range(1, 150), *range(300, 340)]
        if rng.random() < 0.8
    }
    values[1] = 1e18
    windows = {
        n: [v for m, v in values.items() if n - 12 * span < m <= n] for n in values
    }
    expected = [
        (
            "Ash",
            "Arden",
            month(1990, n),
            values[n],
            len(window),
            statistics.fmean(window),
        )
        for n, window in windows.items()
    ]
    pivoted_df = series.pivot_monthly_temperatures(make_city_series(spark, values))
    assert_same_rows(
        series.compute_moving_averages(pivoted_df, CITY_SERIES_KEY, span), expected
    )


def test_hot_spell_crosses_year_boundary_and_ends_at_missing_month(spark):
    values = dict.fromkeys(range(1, 241), 10.0) | {
        24: 12.0,
        25: 13.0,
        26: None,
        27: 14.0,
    }
    hot_months_df = series.find_hot_months(
        series.pivot_monthly_temperatures(make_city_series(spark, values)),
        CITY_SERIES_KEY,
        90,
    )
    spells = [(24, 25, 2, 13.0), (27, 27, 1, 14.0)]
    expected = [
        ("Ash", "Arden", month(1990, start), month(1990, end), *stats)
        for start, end, *stats in spells
    ]
    assert_same_rows(series.find_spells(hot_months_df, CITY_SERIES_KEY), expected)


def test_late_starting_warm_city_does_not_bias_country_trend(spark):
    cold_rows = [("Ash", "Arden", year, 5.0) for year in range(2000, 2010)]
    warm_rows = [("Elm", "Arden", year, 25.0) for year in range(2005, 2010)]
    yearly_df = spark.createDataFrame(
        cold_rows + warm_rows, "city string, country string, yr int, value double"
    )
    combined_rows = combine_series(
        yearly_df.withColumnRenamed("value", "temperature"), 10
    ).collect()
    assert {row["plain_temp"] for row in combined_rows} == {5.0, 15.0}
    assert [row["combined_temp"] for row in combined_rows] == pytest.approx(
        [35 / 3] * 10, abs=1e-3
    )


@pytest.mark.parametrize("task_limit", [0, 150])
def test_combine_series_matches_sql_for_large_countries(spark, sample_dir, task_limit):
    yearly_df = series.aggregate_complete_years(
        read_raw(spark, sample_dir, "city_temps")
    )
    combined_df = combine_series(yearly_df, 10, task_limit=task_limit)
    assert_matches_sql(combined_df, sample_dir, COMBINE_CITY_SERIES)


@pytest.mark.parametrize("list_limit", [0, 1000])
def test_clip_outliers_removes_masked_outlier_in_second_iteration(spark, list_limit):
    january_temps = {1 + 12 * n: float(n % 2) for n in range(40)} | {
        481: 1000.0,
        493: 20.0,
    }
    outliers_df = clip_outliers(
        make_city_series(spark, january_temps), list_limit=list_limit
    )
    assert_same_rows(
        outliers_df.select("average_temperature", "round_no"), [(1000.0, 1), (20.0, 2)]
    )


@pytest.mark.parametrize("list_limit", [0, 1000])
def test_small_or_constant_samples_have_no_outliers(spark, list_limit):
    january_temps = {1 + 12 * n: 0.0 for n in range(9)} | {109: 1e6}
    february_temps = {2 + 12 * n: 0.1 for n in range(30)}
    city_df = make_city_series(spark, january_temps | february_temps)
    duplicated_df = city_df.union(city_df).union(make_city_series(spark, {1: -0.0}))
    assert collect_rows(clip_outliers(duplicated_df, list_limit=list_limit)) == []


def test_clip_outliers_matches_sql_for_large_series(spark, sample_dir):
    outliers_df = clip_outliers(
        read_raw(spark, sample_dir, "city_temps"), list_limit=400
    )
    assert_matches_sql(outliers_df, sample_dir, CLIP_OUTLIER_READINGS)
