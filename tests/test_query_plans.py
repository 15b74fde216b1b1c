"""Check physical plans for what drives cost at scale: shuffles, predicate pushdown and pruning."""

import re
from unittest.mock import patch

import pytest

from isotherm.jobs import JOBS
from isotherm.plans.layers import open_dataset
from tests.support import physical_plan, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("unpivot_years", 0),
        ("indicator_year_records", 0),
        ("validate_city_csv", 0),
        ("raw_state_vs_globe", 0),
        ("fill_indicator_gaps", 1),
        ("approx_temperature_quantiles", 1),
        ("city_temperature_anomalies", 2),
        ("city_hot_spells", 2),
        ("city_series_gaps", 2),
        ("country_moving_average", 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, shuffles):
    with settings(spark, NO_BROADCASTS):
        plan = physical_plan(JOBS[job](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_curating_raw_cities_shuffles_each_source_once(spark, sample_dir):
    with settings(spark, NO_BROADCASTS):
        plan = physical_plan(open_dataset(spark, sample_dir).table("curated.city"))
    assert len(re.findall(r"\bExchange ", plan)) == 2


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("north_america_city_means", "In(country"),
        ("state_max_since_2000", "GreaterThanOrEqual(dt,2000-01-01)"),
        ("precise_cities", "LessThan(average_temperature_uncertainty,1.0)"),
        ("india_population_vs_temp", "EqualTo(country,India)"),
        ("urban_growth_vs_mortality", "GreaterThanOrEqual(dt,1960-01-01)"),
        ("hotter_than_india_max", "GreaterThan(average_temperature,"),
    ],
)
def test_predicates_are_pushed_down_through_layers(spark, sample_dir, job, pushed):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "toArrow", autospec=True, side_effect=df_class.toArrow
    ) as to_arrow_spy:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            dfs = [
                JOBS[job](spark, sample_dir),
                *[call.args[0] for call in to_arrow_spy.mock_calls],
            ]
            assert any(pushed in physical_plan(df) for df in dfs)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("fertility_1972", "yr_1973"),
        ("city_warming_trends", "latitude"),
        ("precise_cities", "major_city_temps"),
        ("temperature_rollup", "major_city_temps"),
    ],
)
def test_unused_columns_and_tables_are_pruned(spark, sample_dir, job, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert unread not in physical_plan(JOBS[job](spark, sample_dir))
